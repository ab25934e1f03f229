"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from tests.samples import make_sale
from tests.support import get_physical_plan
from tillwise.catalog import JOBS, DISPLAY_ORDER, get_top_rows
from tillwise.cli import main
from tillwise.session import QUERY_DEFAULTS, build_session


@pytest.fixture(scope="module")
def folder(spark, make_tables):
    march = date(2023, 3, 1)
    return make_tables(
        fact_sales=[
            make_sale(1, date_id=march),
            make_sale(2, date_id=march, store_id=2, revenue=77),
            make_sale(3),
        ]
    )


def test_every_job_has_subcommand_with_help(capsys):
    for args in [[], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit) as exc_info:
            main([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--safety-rate" in capsys.readouterr().out


def test_report_accepts_parameters_and_prints_top_rows(folder, capsys):
    assert (
        main(
            [
                "monthly_store_report",
                folder,
                "--year",
                "2023",
                "--month",
                "3",
                "--top",
                "1",
            ]
        )
        == 0
    )
    output = capsys.readouterr().out
    assert "77.00" in output and "Store 1" not in output


def test_sql_command_queries_tables_and_views(folder, capsys):
    statement = "SELECT sum(total_revenue) FROM vw_store_performance JOIN dim_store USING (store_id)"
    assert main(["sql", folder, statement]) == 0
    assert "97.00" in capsys.readouterr().out


def test_exports_published_table_as_csv(folder, warehouse, tmp_path):
    assert main(["store_summary_mart", folder, "--target", warehouse.root]) == 0
    export_args = ["--where", "store_id = 2", "--csv", str(tmp_path / "out")]
    assert main(["table", warehouse.root, "store_summary", *export_args]) == 0
    (csv_file,) = (tmp_path / "out").glob("*.csv")
    assert csv_file.read_text().splitlines()[1:] == [
        "2,Store 2,North,Mall,77.00,69.00,1"
    ]


def test_user_settings_override_session_defaults(spark, settings):
    assert all(spark.conf.get(name) == value for name, value in QUERY_DEFAULTS.items())
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert build_session().conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_failed_job_returns_nonzero_exit_code(spark, warehouse, tmp_path):
    assert (
        main(
            ["refresh_warehouse", str(tmp_path / "missing"), "--target", warehouse.root]
        )
        == 1
    )
    assert warehouse.read("run_log").first().status == "failed"


@pytest.mark.parametrize("name", DISPLAY_ORDER)
def test_get_top_rows_avoids_global_sort(spark, folder, name):
    plan = get_physical_plan(get_top_rows(JOBS[name](spark, folder), name, 5))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
