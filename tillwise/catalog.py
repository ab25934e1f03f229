"""Registry of reports and jobs by name, with the sort order used to display their results.

Jobs return unordered results, since sorting a large result requires a shuffle that most users do not need.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tillwise import (
    forecasting,
    ingest,
    inventory,
    plans,
    profitability,
    quality,
    sales,
    streaming,
)

JOB_MODULES = (
    plans,
    ingest,
    streaming,
    sales,
    inventory,
    profitability,
    quality,
    forecasting,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}

# Leading sort keys per job; a "-" prefix means descending. Unlisted jobs sort by all columns, left to right.
DISPLAY_ORDER = {
    "abc_classification": ["-total_revenue"],
    "category_summary_mart": ["-total_revenue"],
    "dashboard_kpi_rollup": ["level", "revenue_rank"],
    "days_of_cover": ["days_of_cover"],
    "dead_stock_value": ["-dead_stock_value"],
    "inventory_turnover": ["-turnover_ratio"],
    "monthly_store_report": ["-monthly_revenue"],
    "price_variance": ["-pct_variance"],
    "product_rank_in_store": ["store_id", "revenue_rank"],
    "product_revenue_quartiles": ["-total_revenue"],
    "product_sales_slowdown": ["pct_of_usual"],
    "reorder_alerts_view": ["-date_id", "-units_short"],
    "reorder_quantities": ["store_id", "product_id", "date_id"],
    "reorder_level_review": ["-level_gap"],
    "revenue_at_risk": ["-revenue_at_risk"],
    "revenue_outliers": ["-revenue"],
    "seasonal_demand": ["month", "-total_units"],
    "slow_movers": ["units_sold"],
    "stock_transfer_plan": ["-units"],
    "stockout_episodes": ["-days_short"],
    "stockout_risk": ["stock_coverage_ratio"],
    "store_pair_revenue": ["-revenue_diff"],
    "store_revenue_quartiles": ["-total_revenue"],
    "store_scorecard": ["-total_revenue"],
    "store_type_profitability": ["-total_revenue"],
    "supplier_dependence": ["-total_revenue"],
    "supplier_stockouts": ["-stockout_rate_pct"],
    "top_margin_products": ["-margin_pct"],
    "top_products_by_category_region": ["category", "region", "rnk"],
}


def get_top_rows(df: DataFrame, job_name: str, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows in the job's display order. Each task keeps only its top rows, avoiding a full sort."""
    sort_exprs = []
    for sort_key in [*DISPLAY_ORDER.get(job_name, []), *df.columns]:
        base_name = sort_key.removeprefix("-")
        # Fall back to a prefix match, since some column names end in a parameter such as the window length.
        name = (
            base_name
            if base_name in df.columns
            else next(name for name in df.columns if name.startswith(base_name))
        )
        sort_exprs.append(
            desc_nulls_last(name) if sort_key.startswith("-") else asc_nulls_last(name)
        )
    return df.orderBy(*sort_exprs).limit(num_rows)
