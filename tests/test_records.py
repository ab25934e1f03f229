"""Tests for parsing raw CSV lines. The malformed lines are synthetic test data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.samples import make_file_lines
from tillwise.ingest.records import parse_records
from tillwise.sources.tables import open_tables


def read(spark, make_tables, table: str, lines: list[str]) -> list:
    data_dir = make_tables(csv_lines=make_file_lines(table, lines))
    return (
        parse_records(open_tables(spark, data_dir)["csv_lines"], table)
        .orderBy("line_id")
        .collect()
    )


def reference_split_csv(line: str) -> list[str] | None:
    """Split a line into fields with an RFC 4180 state machine, or return None if the quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def test_parser_matches_reference_for_all_short_quote_and_comma_sequences(
    spark, make_tables
):
    fragments = [
        "".join(chars) for length in range(9) for chars in product('",a', repeat=length)
    ]
    lines = [f"1,{fragment},,,,," for fragment in fragments]
    for line, record in zip(
        lines, read(spark, make_tables, "dim_product", lines), strict=True
    ):
        fields = reference_split_csv(line)
        if fields is None or len(fields) != 8:
            assert (record.reason, record.line_text) == (
                "field_count" if fields else "bad_quoting",
                line,
            )
        else:
            assert (record.product_name or "", record.category or "") == (
                fields[1],
                fields[2],
            ), line
            assert record.reason is None and "" not in record


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(
            st.sampled_from('",\\ \t\r\0') | st.characters(codec="utf-8"), min_size=1
        ),
        min_size=40,
    )
)
def test_quoted_fields_round_trip_arbitrary_text(spark, make_tables, names):
    lines = ['1,"{}",3,0.5'.format(name.replace('"', '""')) for name in names]
    assert [
        record.supplier_name
        for record in read(spark, make_tables, "dim_supplier", lines)
    ] == names


def test_numeric_fields_are_validated_for_format_and_range(spark, make_tables):
    valid_ints = {
        "-0": 0,
        "0" * 40 + "7": 7,
        '"5"': 5,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        '""': None,
    }
    valid_decimals = {
        "1": "1",
        "0.0005": "0.001",
        "-0.0005": "-0.001",
        "0.0004" + "9" * 60: "0",
        "99.9994": "99.999",
    }
    invalid_ints = [
        "2147483648",
        "+1",
        " 1",
        "1 ",
        "1\r",
        "1.0",
        "1e3",
        "-",
        "١",
        '"1,204"',
        "n/a",
        "9" * 50,
    ]
    invalid_decimals = [
        "99.9995",
        "100",
        ".5",
        "5.",
        "1e-3",
        "NaN",
        "0.5\n",
        "--1",
        "9" * 50,
    ]
    lines = [f"1,x,{text},0" for text in [*valid_ints, *invalid_ints]] + [
        f"1,x,0,{text}" for text in [*valid_decimals, *invalid_decimals]
    ]
    expected = [(value, 0) for value in valid_ints.values()] + ["bad_value"] * len(
        invalid_ints
    )
    expected += [(0, Decimal(value)) for value in valid_decimals.values()] + [
        "bad_value"
    ] * len(invalid_decimals)
    records = read(spark, make_tables, "dim_supplier", lines)
    assert [
        record.reason or (record.lead_time_days, record.reliability_score)
        for record in records
    ] == expected


def test_date_fields_require_valid_iso_dates(spark, make_tables):
    valid_dates = [
        date(2024, 2, 29),
        date(1582, 10, 10),
        date(1, 1, 1),
        date(9999, 12, 31),
    ]
    invalid_dates = [
        "2023-02-29",
        "2025-11-31",
        "2025-13-01",
        "0000-01-01",
        "2025-1-01",
        "01/02/2025",
        "2025-01-01T00",
        "2025",
    ]
    records = read(
        spark,
        make_tables,
        "fact_inventory",
        [f"1,{text},1,1,1,1,1" for text in [*valid_dates, *invalid_dates]],
    )
    assert [record.reason or record.date_id for record in records] == valid_dates + [
        "bad_value"
    ] * len(invalid_dates)


def test_reports_first_rejection_reason_and_skips_only_blank_lines(spark, make_tables):
    expected_reasons = {
        ',"x': "bad_quoting",
        ",x,many": "field_count",
        "\t": "field_count",
        '"",x,many,0': "missing_key",
        "supplier_id,supplier_name,lead_time_days,reliability_score": "bad_value",
        "1,,,": None,
    }
    records = read(spark, make_tables, "dim_supplier", ["", "   ", *expected_reasons])
    assert [record.reason for record in records] == list(expected_reasons.values())


def test_long_lines_are_not_truncated(spark, make_tables):
    name = 'a",' * 200_000
    escaped_name = name.replace('"', '""')
    records = read(
        spark,
        make_tables,
        "dim_supplier",
        [f'1,"{escaped_name}",3,0.5', f'1,"{escaped_name},3,0.5', '"a",' * 200_000],
    )
    assert [record.reason for record in records] == [None, "bad_quoting", "field_count"]
    assert records[0].supplier_name == name
