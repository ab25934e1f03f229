"""Forecast tests, evaluated on holdout data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.samples import date_range, make_product, make_sale, make_stock_count
from tests.support import (
    DEFINITIONS,
    assert_matches_definition,
    assert_same_rows,
    collect_as_dict,
    collect_sorted_rows,
    run_sql,
)
from tillwise import forecasting
from tillwise.forecasting import regression
from tillwise.forecasting.backtest import ACCURACY_REPORT, FORECAST_ACCURACY
from tillwise.forecasting.regression import fit_by_raking, fit_seasonal_curve
from tillwise.sources.tables import Tables, open_tables

DAILY_KEY_COLUMNS = ["category", "date_id"]
INTERVAL_COLUMNS = ["forecast_lower", "forecast_revenue", "forecast_upper"]


def load_daily_series(folder: str) -> pd.DataFrame:
    """Load the daily series from its SQL definition, adding revenue lagged by 52 weeks as ``year_ago``."""
    series = (
        run_sql(folder, DEFINITIONS["category_daily_series"])
        .to_pandas()
        .astype({"revenue": float})
    )
    lagged = series[DAILY_KEY_COLUMNS].assign(
        date_id=series.date_id + timedelta(364), year_ago=series.revenue
    )
    return series.merge(lagged, how="left").fillna({"year_ago": 0})


def with_transformed_sales(tables: Tables, transform) -> Tables:
    return tables.replacing(fact_sales=transform(tables.sales))


def relative_mae_vs_seasonal_naive(forecast: pd.DataFrame) -> float:
    return (forecast.revenue - forecast.forecast_revenue).abs().sum() / (
        forecast.revenue - forecast.year_ago
    ).abs().sum()


def assert_interval_contains_forecast(forecast: pd.DataFrame) -> None:
    assert np.isfinite(forecast[INTERVAL_COLUMNS]).all(axis=None)
    assert (np.diff(forecast[INTERVAL_COLUMNS], axis=1) >= 0).all()


def test_curve_recovers_trend_weekday_and_season():
    days = np.arange(19000, 20000)
    expected = (
        100
        * 1.1 ** ((days - 19000) / 365)
        * np.where(days % 7 == 2, 1.5, 1)
        * np.exp(0.4 * np.sin(days / 58.13))
    )
    noisy = expected * np.random.default_rng(1).lognormal(0, 0.05, len(days))
    assert fit_seasonal_curve(days[:-90], noisy[:-90], days[-90:]) == pytest.approx(
        expected[-90:], rel=0.05
    )


def test_curve_recovers_quarterly_total_with_recurring_three_day_peak():
    days = np.arange(1_090)
    actual = np.where((days % 365 >= 320) & (days % 365 < 323), 3_000.0, 100.0)
    assert actual[-90:].sum() == 17_700
    assert fit_seasonal_curve(
        days[:-90], actual[:-90], days[-90:]
    ).sum() == pytest.approx(17_700, rel=0.1)


def test_curve_does_not_clip_outliers_or_negative_revenue():
    days, actual = np.arange(800), np.full(800, 100.0)
    actual[[450, 600]] = 40_000, -3_000
    assert fit_seasonal_curve(days, actual, days).sum() == pytest.approx(actual.sum())


def test_fit_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(regression, "_MAX_NEWTON_STEPS", 1)
    monkeypatch.setattr(regression, "_MAX_RAKING_PASSES", 1)
    days = np.arange(800)
    with pytest.raises(ArithmeticError):
        fit_seasonal_curve(days, 1.01**days, days)
    with pytest.raises(ArithmeticError):
        fit_by_raking(days + 1.0, [days % 7, days // 30])


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.integers(-3_000, 3_000),
        st.floats(-1e12, 1e12).map(lambda value: round(value, 2)),
        min_size=1,
    )
)
def test_curve_is_finite_for_any_series(series):
    days = np.array(list(series))
    actual = np.array(list(series.values()))
    assert np.isfinite(
        fit_seasonal_curve(days, actual, days.max() + np.arange(90))
    ).all()


@pytest.mark.parametrize("days", [[0, 1], [0, 20_000], [-700_000, 3]])
@pytest.mark.parametrize("actual", [[0, 0], [-5, -1], [0.01, 1e15], [1e15, -3], [7, 7]])
def test_curve_is_bounded_with_two_observations(days, actual):
    curve = fit_seasonal_curve(
        np.array(days), np.array(actual, float), days[-1] + np.arange(1, 91)
    )
    assert (curve >= 0).all() and (curve <= 3 * max(0, *actual)).all()


def test_trend_is_not_extrapolated_to_mistyped_year():
    days = np.arange(800)
    assert (
        fit_seasonal_curve(days, 100 * 1.2 ** (days / 365), np.array([3_000_000])) < 300
    )


def test_raking_recovers_exact_multiplicative_model():
    rows = np.array([0, 0, 1, 1, 2])
    columns = np.array([0, 1, 0, 1, 1])
    actual = np.array([1.0, 20.0, 300.0])[rows] * np.array([2.0, 3.0])[columns]
    assert fit_by_raking(actual, [rows, columns]) == pytest.approx(actual)


@pytest.mark.parametrize("tables", ["tiny", "small", "medium"])
def test_backtest_beats_seasonal_naive_and_has_expected_interval_coverage(
    spark, request, warehouse, tables
):
    folder = request.getfixturevalue(tables)
    forecast = forecasting.category_forecast(spark, folder, warehouse.root)
    assert_matches_definition(
        forecast.select(*DAILY_KEY_COLUMNS), "forecast_days", folder
    )
    assert_interval_contains_forecast(forecast.toPandas())

    daily = load_daily_series(folder).merge(forecast.toPandas())
    long_series = daily[
        (daily.split == "train").groupby(daily.category).transform("sum") >= 365
    ]
    training = long_series[long_series.split == "train"]
    in_interval = training.revenue.between(
        training.forecast_lower, training.forecast_upper
    )
    assert in_interval.mean() == pytest.approx(0.8, abs=0.02)
    assert (
        relative_mae_vs_seasonal_naive(long_series[long_series.split == "test"]) < 0.8
    )

    scored = daily[(daily.split == "test") & (daily.revenue != 0)]
    errors = (100 * (scored.forecast_revenue / scored.revenue - 1).abs()).groupby(
        scored.category
    )
    accuracy = warehouse.read(FORECAST_ACCURACY).toPandas().set_index("category")
    assert accuracy.scored_days.to_dict() == errors.size().to_dict()
    assert accuracy.mape.to_dict() == pytest.approx(errors.mean().to_dict(), abs=0.005)
    assert accuracy.average_mape.to_numpy() == pytest.approx(
        accuracy.mape.mean(), abs=0.0051
    )
    report = [line.value for line in warehouse.read(ACCURACY_REPORT).collect()]
    assert (
        len(report) == len(accuracy) + 1
        and f"{accuracy.average_mape.iloc[0]:.2f}" in report[0]
    )


def test_rolling_folds_beat_seasonal_naive_and_latest_matches_backtest(spark, medium):
    folds = forecasting.rolling_forecast_accuracy(spark, medium).toPandas()
    latest = folds.sort_values("origin").groupby("category").last()
    backtest = collect_as_dict(
        forecasting.forecast_accuracy(spark, medium), "category", "mape"
    )
    assert latest.mape.to_dict() == pytest.approx(backtest, abs=0.005)

    series = load_daily_series(medium).query("revenue != 0")
    for fold in folds.itertuples():
        in_horizon = series.date_id.between(
            fold.origin + timedelta(1), fold.origin + timedelta(90)
        )
        holdout = series[in_horizon & (series.category == fold.category)]
        assert fold.scored_days == len(holdout)
        assert fold.baseline_mape == pytest.approx(
            100 * (holdout.year_ago / holdout.revenue - 1).abs().mean()
        )

    dense_metrics = (
        folds[folds.scored_days > 85]
        .groupby("origin")[["mape", "baseline_mape", "bias_pct"]]
        .mean()
    )
    assert len(dense_metrics) == 4
    assert (dense_metrics.mape < 0.8 * dense_metrics.baseline_mape).all() and (
        dense_metrics.bias_pct.abs() < 5
    ).all()


def test_folds_require_training_data_and_do_not_leak_future_data(spark, make_tables):
    days = date_range(date(2024, 1, 1), 31)
    rows = [
        make_sale(date_id=day, revenue=10 if day <= days[20] else 20) for day in days
    ]
    folder = make_tables(
        fact_sales=[
            *rows,
            make_sale(date_id=None),
            make_sale(date_id=days[3], revenue=None),
        ]
    )
    folds = collect_sorted_rows(
        forecasting.rolling_forecast_accuracy(spark, folder, folds=5, horizon_days=10)
    )
    assert [fold[:3] for fold in folds] == [
        ("Toys", days[10], 10),
        ("Toys", days[20], 10),
    ]
    assert np.allclose([fold[3:] for fold in folds], [(0, 100, 0), (50, 100, -50)])


def test_backtest_does_not_leak_holdout_data(spark, tiny):
    tables = open_tables(spark, tiny)
    tripled = when(col("date_id") > tables.last_sale_date - timedelta(90), 3).otherwise(
        1
    ) * col("revenue")
    modified_tables = with_transformed_sales(
        tables, lambda sales: sales.withColumn("revenue", tripled)
    )
    assert_same_rows(
        forecasting.category_forecast(spark, modified_tables),
        forecasting.category_forecast(spark, tables),
    )


def test_forecast_vs_actual_joins_actuals_and_forecast(spark, awkward):
    forecast = forecasting.category_forecast(spark, awkward)
    assert_matches_definition(
        forecast.select(*DAILY_KEY_COLUMNS), "forecast_days", awkward
    )
    assert_interval_contains_forecast(forecast.toPandas())

    comparison = forecasting.forecast_vs_actual(spark, awkward)
    assert_same_rows(
        comparison.where("has_forecast").select(*forecast.columns), forecast
    )
    series = run_sql(awkward, DEFINITIONS["category_daily_series"]).to_pylist()
    actuals = {(row["category"], row["date_id"]): row["revenue"] for row in series}
    split_dates = {row["category"]: row["split_date"] for row in series}
    for row in comparison.collect():
        assert row.actual_revenue == actuals.pop((row.category, row.date_id), None)
        assert row.is_holdout == (row.date_id > split_dates[row.category])
        comparable = row.has_forecast and row.actual_revenue is not None
        in_interval = (
            row.forecast_lower <= float(row.actual_revenue) <= row.forecast_upper
            if comparable
            else None
        )
        assert row.within_band == in_interval
    assert not actuals


def test_mape_is_null_without_scored_days(spark, make_tables):
    days = [date(2023, 1, 1), date(2023, 1, 2), date(2024, 6, 1)]
    folder = make_tables(fact_sales=[make_sale(date_id=day) for day in days])
    assert [
        tuple(row) for row in forecasting.forecast_accuracy(spark, folder).collect()
    ] == [("Toys", 0, None, None)]


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_forward_forecast_beats_seasonal_naive(spark, request, tables):
    folder = request.getfixturevalue(tables)
    cutoff = open_tables(spark, folder).last_sale_date - timedelta(90)
    training_tables = with_transformed_sales(
        open_tables(spark, folder), lambda sales: sales.where(col("date_id") <= cutoff)
    )
    forecast = forecasting.forecast_next_quarter(spark, training_tables).toPandas()
    assert_interval_contains_forecast(forecast)
    assert all(
        sorted(days) == date_range(cutoff + timedelta(1), 90)
        for _, days in forecast.groupby("category").date_id
    )

    series = load_daily_series(folder)
    dense = series[series.groupby("category").revenue.transform("size") >= 820].merge(
        forecast
    )
    assert relative_mae_vs_seasonal_naive(dense) < 0.8
    totals = dense.groupby("category")[["revenue", "forecast_revenue"]].sum()
    assert totals.forecast_revenue.to_numpy() == pytest.approx(
        totals.revenue.to_numpy(), rel=0.3
    )


def test_forward_forecast_matches_backtest_regardless_of_other_categories(
    spark, make_tables
):
    days = date_range(date(2023, 1, 1), 901)
    sparse_sales = [
        make_sale(date_id=day, revenue=100 + day.month) for day in days[::3]
    ]
    unrelated_sales = [make_sale(date_id=day, product_id=2) for day in days[:-90]]
    catalog = [make_product(1), make_product(2, category="Daily")]
    backtest = forecasting.category_forecast(
        spark, make_tables(dim_product=catalog, fact_sales=sparse_sales)
    )
    forward = forecasting.forecast_next_quarter(
        spark,
        make_tables(
            dim_product=catalog, fact_sales=sparse_sales[:-30] + unrelated_sales
        ),
    )
    assert_same_rows(
        forward.where("category = 'Toys'"), backtest.where(col("date_id") > days[-91])
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_plan_uses_forward_forecast_and_all_time_cost_ratio(spark, request, tables):
    folder = request.getfixturevalue(tables)
    plan = forecasting.quarterly_inventory_plan(spark, folder)
    assert_matches_definition(
        plan.select("category", "cost_ratio", "stock_value"),
        "cost_ratio_and_stock_value",
        folder,
    )
    forecast = forecasting.forecast_next_quarter(spark, folder)
    totals = forecast.groupBy("category").agg(
        F.sum("forecast_revenue").alias("forecast_revenue")
    )
    assert_same_rows(plan.select(*totals.columns), totals)


def test_plan_subtracts_current_stock(spark, make_tables):
    days = date_range(date(2023, 1, 1), 800)
    folder = make_tables(
        dim_product=[
            make_product(1),
            make_product(2, category="Rare"),
            make_product(3, category="Uncosted"),
            make_product(4, category="Once"),
        ],
        fact_sales=[
            *(make_sale(date_id=day) for day in days),
            *(make_sale(date_id=day, product_id=2) for day in days[::10]),
            *(make_sale(date_id=day, product_id=3, cost=None) for day in days),
            make_sale(product_id=4),
        ],
        fact_inventory=[
            make_stock_count(1, stock_on_hand=999, date_id=days[0]),
            make_stock_count(2, stock_on_hand=10),
            make_stock_count(3, stock_on_hand=-4, store_id=2),
            make_stock_count(4, stock_on_hand=500, product_id=2),
        ],
    )
    plan = {
        row.category: row
        for row in forecasting.quarterly_inventory_plan(spark, folder).collect()
    }
    assert plan.keys() == {"Toys", "Rare", "Uncosted"}
    assert [float(value) for value in plan["Toys"][1:]] == pytest.approx(
        [900, 0.8, 80, 720, 640]
    )
    assert (
        plan["Rare"].forecast_revenue == pytest.approx(900)
        and plan["Rare"].purchase_budget == 0
    )
    assert plan["Uncosted"][2:] == (None, 0, None, None)


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_store_forecasts_sum_to_category_forecast_and_beat_seasonal_naive(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    expected = run_sql(
        folder,
        """
        SELECT store_id, category,
               coalesce(sum(revenue) FILTER (age < 90), 0) AS actual_revenue,
               coalesce(sum(revenue) FILTER (age - 364 BETWEEN 0 AND 89), 0)::DOUBLE AS year_ago
        FROM (SELECT *, max(date_id) OVER () - date_id AS age FROM fact_sales) JOIN dim_product USING (product_id)
        WHERE store_id IS NOT NULL AND category IS NOT NULL
        GROUP BY ALL HAVING max(age) >= 90
        """,
    )
    result = forecasting.store_category_forecast(spark, folder)
    assert_same_rows(
        result.select("store_id", "category", "actual_revenue"),
        expected.drop_columns("year_ago"),
    )
    stores = result.toPandas().merge(expected.to_pandas())
    assert (stores.forecast_revenue >= 0).all()
    assert np.allclose(
        stores.groupby("category").forecast_revenue.transform("sum"),
        stores.category_forecast_revenue,
    )
    assert (
        relative_mae_vs_seasonal_naive(
            stores.assign(revenue=stores.actual_revenue.astype(float))
        )
        < 0.8
    )


@pytest.mark.parametrize("tables", ["small", "medium", "awkward"])
def test_product_forecasts_beat_previous_quarter_baseline(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = run_sql(
        folder,
        """
        SELECT product_id,
               coalesce(sum(quantity_sold) FILTER (age < 90), 0)::BIGINT AS actual_units,
               coalesce(sum(quantity_sold) FILTER (age BETWEEN 90 AND 179), 0)::BIGINT AS previous_units
        FROM (SELECT *, max(date_id) OVER () - date_id AS age FROM fact_sales) JOIN dim_product USING (product_id)
        GROUP BY ALL HAVING max(age) >= 90
        """,
    )
    result = forecasting.product_demand_forecast(spark, folder)
    assert_same_rows(result.drop("forecast_units"), expected)
    products = result.toPandas()
    assert (
        np.isfinite(products.forecast_units).all()
        and (products.forecast_units >= 0).all()
    )
    if len(products) >= 100:
        errors = (
            products[["forecast_units", "previous_units"]]
            .sub(products.actual_units, axis=0)
            .abs()
            .sum()
        )
        assert errors.forecast_units < 0.8 * errors.previous_units


def test_product_forecasts_do_not_leak_holdout_data(spark, awkward, at_scale):
    tables = open_tables(spark, awkward)
    masked_quantity = when(
        col("date_id") <= tables.last_sale_date - timedelta(90), col("quantity_sold")
    )
    modified_tables = with_transformed_sales(
        tables, lambda sales: sales.withColumn("quantity_sold", masked_quantity)
    )
    forecasts = [
        forecasting.product_demand_forecast(spark, source)
        for source in (modified_tables, tables)
    ]
    assert_same_rows(*(forecast.drop("actual_units") for forecast in forecasts))


def test_launched_and_delisted_products(spark, make_tables):
    days = date_range(date(2023, 1, 1), 900)
    sale_dates = {1: days[700:], 2: days[:700], 3: days}
    rows = [
        make_sale(product_id=product_id, date_id=day)
        for product_id in sale_dates
        for day in sale_dates[product_id]
    ]
    folder = make_tables(fact_sales=rows)
    forecast = collect_as_dict(
        forecasting.product_demand_forecast(spark, folder),
        "product_id",
        "forecast_units",
    )
    assert forecast == pytest.approx({1: 90, 2: 0, 3: 90}, abs=7)


def test_product_forecasts_handle_intermittent_demand_and_short_sales_gaps(
    spark, make_tables
):
    days = date_range(date(2023, 1, 1), 900)
    sparse_sales = [make_sale(product_id=1, date_id=day) for day in days[::3]]
    sales_with_gap = [
        make_sale(product_id=2, date_id=day) for day in days[:807] + days[810:]
    ] * 5
    folder = make_tables(
        dim_product=[make_product(1), make_product(2, category="Daily")],
        fact_sales=sparse_sales + sales_with_gap,
    )
    forecast = forecasting.product_demand_forecast(spark, folder)
    assert collect_as_dict(forecast, "product_id", "forecast_units") == pytest.approx(
        {1: 30, 2: 450}, rel=0.05
    )


def test_seasonal_factor_fit_matches_year_month_and_weekday_totals(spark, small):
    fit = (
        forecasting.seasonal_factor_fit(spark, small)
        .toPandas()
        .astype({"revenue": float})
    )
    positive_days = load_daily_series(small).query("revenue > 0")
    long_series = positive_days[
        positive_days.groupby("category").revenue.transform("size") >= 365
    ]
    assert len(fit) == len(long_series) == len(fit.merge(long_series))
    assert np.allclose(fit.actual_to_expected, fit.revenue / fit.expected_revenue)

    dates = pd.to_datetime(fit.date_id).dt
    periods = pd.DataFrame(
        {"year": dates.year, "month": dates.month, "weekday": dates.weekday}
    )
    for period in periods:
        sums = fit.groupby([fit.category, periods[period]])[
            ["revenue", "expected_revenue"]
        ].sum()
        assert np.allclose(sums.revenue, sums.expected_revenue, rtol=1e-9)
    for _, series in fit.groupby("category"):
        design_matrix = pd.get_dummies(periods.loc[series.index].astype(str)).to_numpy(
            float
        )
        log_expected = np.log(series.expected_revenue)
        assert np.allclose(
            design_matrix @ np.linalg.lstsq(design_matrix, log_expected)[0],
            log_expected,
        )


@pytest.mark.parametrize(
    "name", [name for name in forecasting.__all__ if name not in DEFINITIONS]
)
def test_forecast_is_empty_without_sales(spark, empty, name):
    assert getattr(forecasting, name)(spark, empty).collect() == []
