"""Multi-step pipelines that publish sets of tables: warehouse refreshes, reports and dashboards."""

from tillwise.plans.dashboard import dashboard_refresh
from tillwise.plans.exploration import eda_report
from tillwise.plans.nightly import nightly_warehouse_update
from tillwise.plans.publishing import publish_bi_exports, publish_catalog
from tillwise.plans.quarter_report import executive_summary
from tillwise.plans.refresh import refresh_warehouse

__all__ = [
    "dashboard_refresh",
    "eda_report",
    "executive_summary",
    "nightly_warehouse_update",
    "publish_bi_exports",
    "publish_catalog",
    "refresh_warehouse",
]
