"""Test data factories. All names, amounts and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.sources.schemas import SCHEMAS

DAY = date(2024, 11, 15)
ARRIVAL = datetime(2024, 11, 16, 3, 0)


def make_date_row(day: date) -> dict:
    return {
        "date_id": day,
        "day": day.day,
        "month": day.month,
        "month_name": f"{day:%B}",
        "quarter": (day.month + 2) // 3,
        "year": day.year,
        "day_of_week": f"{day:%A}",
        "is_weekend": int(day.isoweekday() > 5),
        "is_festive_season": int(day.month in (10, 11)),
        "is_summer": int(day.month in (4, 5, 6)),
        "is_back_to_school": int(day.month in (6, 7)),
    }


def date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(offset) for offset in range(num_days)]


def make_store(store_id: int = 1, **overrides) -> dict:
    defaults = {
        "store_name": f"Store {store_id}",
        "region": "North",
        "city": "Town",
        "store_type": "Mall",
    }
    return {"store_id": store_id} | defaults | overrides


def make_supplier(supplier_id: int = 1, **overrides) -> dict:
    defaults = {
        "supplier_name": f"Supplier {supplier_id}",
        "lead_time_days": 14,
        "reliability_score": 0.9,
    }
    return {"supplier_id": supplier_id} | defaults | overrides


def make_product(product_id: int = 1, **overrides) -> dict:
    defaults = {
        "product_name": f"TOYS-{product_id}",
        "category": "Toys",
        "unit_price": 10,
        "unit_cost": 8,
    }
    return (
        {"product_id": product_id, "margin_pct": 0.2, "supplier_id": 1}
        | defaults
        | overrides
    )


def make_sale(transaction_id: int = 1, **overrides) -> dict:
    keys = {
        "transaction_id": transaction_id,
        "date_id": DAY,
        "store_id": 1,
        "product_id": 1,
    }
    return (
        keys
        | {
            "quantity_sold": 1,
            "unit_price": 10,
            "discount_pct": 0,
            "revenue": 10,
            "cost": 8,
        }
        | overrides
    )


def make_stock_count(inventory_id: int = 1, **overrides) -> dict:
    keys = {
        "inventory_id": inventory_id,
        "date_id": DAY,
        "store_id": 1,
        "product_id": 1,
        "supplier_id": 1,
    }
    return keys | {"stock_on_hand": 2, "reorder_level": 7} | overrides


def make_delivery(
    delivery_id: int, transaction_id: int, night: int = 0, **overrides
) -> dict:
    """Build a sales feed row that arrives ``night`` days after the first nightly batch."""
    metadata = {
        "delivery_id": delivery_id,
        "file_name": f"night_{night}.csv",
        "arrived_at": ARRIVAL + timedelta(night),
    }
    return metadata | make_sale(transaction_id) | overrides


def make_file_lines(
    table: str, lines: Iterable[str], first_id: int = 1, night: int = 0
) -> list[dict]:
    """Build the raw line records of one CSV file: a header, then data lines with consecutive ids from ``first_id``."""
    metadata = {
        "target_table": table,
        "file_name": f"{table}_{night}.csv",
        "arrived_at": ARRIVAL + timedelta(night),
    }
    return [
        metadata
        | {
            "line_id": first_id + position - 1,
            "line_no": position + 1,
            "line_text": line,
        }
        for position, line in enumerate([",".join(SCHEMAS[table].names), *lines])
    ]


def to_csv_line(table: str, row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        row.get(name) for name in SCHEMAS[table].names
    )
    return buffer.getvalue()


def write_table(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to a Parquet file using the table's schema. Missing columns are null."""
    schema = to_arrow_schema(SCHEMAS[table])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    typed_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_csv(path: Path, table: str, lines: list[str]) -> None:
    path.write_text("\n".join([",".join(SCHEMAS[table].names), *lines]) + "\n")


def make_default_dimensions() -> dict[str, list[dict]]:
    return {
        "dim_date": [make_date_row(day) for day in date_range(date(2023, 1, 1), 1096)],
        "dim_store": [make_store(1), make_store(2)],
        "dim_supplier": [make_supplier(1)],
        "dim_product": [make_product(1), make_product(2), make_product(3)],
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build all tables with many nulls, ties, zero sums, orphan keys, duplicates and hot keys (a third of the rows)."""
    rng = random.Random(seed)

    def sample_nullable(**choices: Iterable) -> dict:
        return {
            name: None if rng.random() < 0.12 else rng.choice(list(values))
            for name, values in choices.items()
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 10), k=len(rows) + len(rows) // 10
        )

    boundary_dates = [
        date(2023, 12, 31),
        date(2024, 9, 30),
        date(2024, 10, 1),
        date(2024, 11, 30),
        date(2024, 12, 31),
    ]
    dates = [
        date(2022, 12, 30),
        *boundary_dates,
        *date_range(date(2024, 11, 14), 4),
        date(2024, 2, 1),
        date(2025, 1, 1),
    ]
    dates += [date(2024, 12, 30), date(2025, 1, 30), date(2025, 1, 31)]
    keys = {
        "date_id": dates,
        "store_id": [1] * 5 + list(range(1, 13)),
        "product_id": [1] * 30 + list(range(1, 62)),
    }

    def generate_sale(ids: range) -> dict:
        amounts = {
            "quantity_sold": [-2, 0, 1, 2, 3, 40],
            "unit_price": [0, 0.05, 2.5, 10],
            "cost": [-8, 0, 8, 8.5],
        }
        revenues = [-10, 0, 10, 10, 10, 20, 900.01]
        values = sample_nullable(
            **keys, **amounts, discount_pct=[-0.1, 0, 0, 0.1, 0.125], revenue=revenues
        )
        return values | {
            "transaction_id": ids[0] if rng.random() < 0.3 else rng.choice(ids)
        }

    def generate_stock_count(inventory_id: int) -> dict:
        values = sample_nullable(
            **keys,
            stock_on_hand=[-3, 0, 1, 7, 30],
            reorder_level=[0, 7, 8, 200],
            supplier_id=range(1, 9),
        )
        return values | {"inventory_id": inventory_id}

    def generate_product(product_id: int) -> dict:
        return {"product_id": product_id} | sample_nullable(
            product_name=[
                "TOYS-Kite",
                "TOYS-Kite ",
                'Pot, 12" \\ 🌿',
                "TEA-Green",
                "GRÖSS-Box",
            ],
            category=[
                "Toys",
                "Toys",
                "toys",
                "Toys ",
                "Home & Garden, DIY",
                "Tea",
                "Größen",
            ],
            unit_price=[0, 0.05, 10],
            unit_cost=[0.05, 8, 8.75],
            margin_pct=[0.1, 0.125, 0.2],
            seasonality_type=["steady"],
            supplier_id=range(1, 9),
        )

    def make_dirty_csv_lines(
        table: str, rows: list[dict], first_id: int, night: int
    ) -> list[dict]:
        corruption_templates = [
            "{},",
            '{}"',
            '"{}',
            ",{}",
            " {}",
            "x{}",
            "   ",
            "",
            "{}9999999999999999999999",
        ] + ["{}"] * 40
        quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
        lines = [
            rng.choice(corruption_templates).format(
                to_csv_line(table, row, rng.choice(quoting_modes))
            )
            for row in rows
        ]
        return make_file_lines(table, lines, first_id, night)

    regions = ["North", "North", "north", "Central", "Central ", "TOTAL"]
    stores = [make_store(1), make_store(2, region="Central")] + [
        make_store(
            store_id,
            **sample_nullable(
                store_name=["A", "B", 'C, "Ltd"'],
                region=regions,
                store_type=["Mall", "Kiosk"],
            ),
        )
        for store_id in [*range(3, 11), 50]
    ]
    suppliers = [
        make_supplier(
            supplier_id,
            **sample_nullable(
                supplier_name="XY",
                lead_time_days=[0, 9, 10, 21],
                reliability_score=[0.7, 0.9],
            ),
        )
        for supplier_id in range(1, 8)
    ]
    calendar = [
        make_date_row(day)
        for day in date_range(date(2023, 12, 1), 450)
        if day != date(2024, 11, 14)
    ]
    fact_lines = []
    for night in range(3):
        first_id = 10_000 - 1000 * night
        fact_lines += make_dirty_csv_lines(
            "fact_sales",
            [generate_sale(range(1, 99)) for _ in range(60)],
            first_id,
            night,
        )
        stock_counts = [
            generate_stock_count(rng.randrange(580, 660)) for _ in range(60)
        ]
        fact_lines += make_dirty_csv_lines(
            "fact_inventory", stock_counts, first_id + 100, night
        )
        products = [generate_product(rng.randrange(40, 80)) for _ in range(20)]
        fact_lines += make_dirty_csv_lines(
            "dim_product", products, first_id + 200, night
        )
    return {
        "dim_date": calendar,
        "dim_store": stores,
        "dim_supplier": suppliers,
        "dim_product": [make_product(1)]
        + [generate_product(product_id) for product_id in [*range(2, 58), 70, 71]],
        "fact_sales": add_duplicates(
            [generate_sale(range(1, 2000)) for _ in range(700)]
            + [make_sale(3000, product_id=90)]
        ),
        "fact_inventory": add_duplicates(
            [generate_stock_count(i) for i in range(600)]
            + [make_stock_count(600, product_id=70)]
        ),
        "sales_feed": [
            make_delivery(i, 0, rng.randrange(6)) | generate_sale(range(1, 2400, 6))
            for i in range(400)
        ],
        "csv_lines": fact_lines,
        "master_csv_lines": [
            *make_dirty_csv_lines("dim_date", calendar[:60], 100, 0),
            *make_dirty_csv_lines("dim_store", stores, 200, 0),
            *make_dirty_csv_lines("dim_supplier", suppliers, 300, 0),
        ],
    }
