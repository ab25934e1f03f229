"""Sales reports: trends, rankings, period comparisons and data marts."""

from tillwise.sales.activity import approx_distinct_activity, store_cohort_activity
from tillwise.sales.marts import (
    category_bridge,
    category_summary_mart,
    daily_sales_mart,
    enriched_sales,
    store_summary_mart,
)
from tillwise.sales.periods import (
    festive_season_lift,
    like_for_like_growth,
    monthly_store_report,
    region_annual_revenue,
    region_sales_between,
    weekend_performance,
)
from tillwise.sales.rankings import (
    abc_classification,
    dashboard_kpi_rollup,
    product_rank_in_store,
    product_revenue_quartiles,
    store_pair_revenue,
    store_revenue_quartiles,
    top_products_by_category_region,
)
from tillwise.sales.trends import (
    date_sequence_revenue,
    month_over_month_growth,
    moving_avg_daily_revenue,
    seasonal_demand,
    store_running_revenue,
)

__all__ = [
    "abc_classification",
    "approx_distinct_activity",
    "category_bridge",
    "category_summary_mart",
    "daily_sales_mart",
    "dashboard_kpi_rollup",
    "date_sequence_revenue",
    "enriched_sales",
    "festive_season_lift",
    "like_for_like_growth",
    "month_over_month_growth",
    "monthly_store_report",
    "moving_avg_daily_revenue",
    "product_rank_in_store",
    "product_revenue_quartiles",
    "region_annual_revenue",
    "region_sales_between",
    "seasonal_demand",
    "store_cohort_activity",
    "store_pair_revenue",
    "store_revenue_quartiles",
    "store_running_revenue",
    "store_summary_mart",
    "top_products_by_category_region",
    "weekend_performance",
]
