"""Data quality checks for nulls, key constraints, derived amounts and outliers."""

from tillwise.quality.amounts import product_catalog_audit, sales_measure_audit
from tillwise.quality.keys import (
    enforce_sales_keys,
    foreign_key_audit,
    primary_key_audit,
)
from tillwise.quality.outliers import (
    approx_revenue_fences,
    outliers_by_category,
    revenue_outliers,
)
from tillwise.quality.profile import member_activity, null_profile

__all__ = [
    "approx_revenue_fences",
    "enforce_sales_keys",
    "foreign_key_audit",
    "member_activity",
    "null_profile",
    "outliers_by_category",
    "primary_key_audit",
    "product_catalog_audit",
    "revenue_outliers",
    "sales_measure_audit",
]
