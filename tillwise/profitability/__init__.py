"""Profitability reports: margins, prices and discounts."""

from tillwise.profitability.changes import profit_change_drivers
from tillwise.profitability.discounts import (
    discount_depth_response,
    discount_effect_model,
    discount_impact,
    discount_margin_erosion,
)
from tillwise.profitability.margins import (
    product_profitability_view,
    store_performance_view,
    store_scorecard,
    store_type_profitability,
    top_margin_products,
)
from tillwise.profitability.pricing import price_variance, regional_price_index
from tillwise.profitability.quarter import (
    category_profitability,
    quarter_extract,
    regional_summary,
    totals_reconciliation,
)

__all__ = [
    "category_profitability",
    "discount_depth_response",
    "discount_effect_model",
    "discount_impact",
    "discount_margin_erosion",
    "price_variance",
    "product_profitability_view",
    "profit_change_drivers",
    "quarter_extract",
    "regional_price_index",
    "regional_summary",
    "store_performance_view",
    "store_scorecard",
    "store_type_profitability",
    "top_margin_products",
    "totals_reconciliation",
]
