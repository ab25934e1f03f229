"""Inventory reports: reordering, dead stock and stock health."""

from tillwise.inventory.dead_stock import (
    dead_stock_threshold,
    dead_stock_value,
    never_sold_in_region,
    product_sales_slowdown,
    slow_movers,
)
from tillwise.inventory.health import (
    inventory_health,
    inventory_turnover,
    revenue_at_risk,
    sales_inventory_discrepancies,
)
from tillwise.inventory.movements import month_end_stock_value, stock_movement_ledger
from tillwise.inventory.reorder import (
    days_of_cover,
    reorder_alerts_view,
    reorder_calculator,
    reorder_quantities,
    stockout_risk,
    supplier_order_plan,
)
from tillwise.inventory.shortages import (
    reorder_level_review,
    stock_transfer_plan,
    stockout_episodes,
)
from tillwise.inventory.suppliers import (
    lead_time_stockout_correlation,
    supplier_dependence,
    supplier_stockouts,
)

__all__ = [
    "days_of_cover",
    "dead_stock_threshold",
    "dead_stock_value",
    "inventory_health",
    "inventory_turnover",
    "lead_time_stockout_correlation",
    "month_end_stock_value",
    "never_sold_in_region",
    "product_sales_slowdown",
    "reorder_alerts_view",
    "reorder_calculator",
    "reorder_level_review",
    "reorder_quantities",
    "revenue_at_risk",
    "sales_inventory_discrepancies",
    "slow_movers",
    "stock_movement_ledger",
    "stock_transfer_plan",
    "stockout_episodes",
    "stockout_risk",
    "supplier_dependence",
    "supplier_order_plan",
    "supplier_stockouts",
]
