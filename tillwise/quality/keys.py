"""Validation of primary and foreign key constraints, which file-based tables do not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, xxhash64

from tillwise.functions.columns import all_not_null, alias_columns
from tillwise.functions.money import integer_sum_or_zero
from tillwise.operators.execution import (
    run_concurrently,
    scratch_scope,
    materialize,
    union_all,
)
from tillwise.operators.joins import (
    fits_broadcast,
    is_small,
    lookup_join,
    lookup_join_small,
)
from tillwise.sources.schemas import (
    FOREIGN_KEYS,
    SALES_COLUMNS,
    STAR_SCHEMAS,
    ForeignKey,
    primary_key,
)
from tillwise.sources.tables import Source, Tables, open_tables
from tillwise.sources.warehouse import Table, Warehouse

VALIDATED_SALES = "validated_sales"
QUARANTINED_SALES = "quarantined_sales"
ACCEPTED = "accepted"

# Inventory should have at most one row per date, store and product.
INVENTORY_GRAIN = ("date_id", "store_id", "product_id")

_SALE_ID = "transaction_id"


def primary_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check each table's primary key, and the inventory grain, for duplicates.

    A duplicate key is harmless if its rows are identical. ``conflicting_keys`` counts keys whose rows differ.
    """
    tables = open_tables(spark, source)
    table_keys = [(table, [primary_key(table)]) for table in STAR_SCHEMAS] + [
        ("fact_inventory", INVENTORY_GRAIN)
    ]

    def audit_key(table: str, key_cols: Sequence[str]) -> DataFrame:
        label_cols = alias_columns(
            table_name=lit(table), key_columns=lit(",".join(key_cols))
        )
        return duplicate_counts(tables[table], key_cols).select(*label_cols, "*")

    return union_all(
        run_concurrently(
            spark,
            [partial(audit_key, table, key_cols) for table, key_cols in table_keys],
        )
    )


def duplicate_counts(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a single-row summary of the row count and the null, duplicate and conflicting keys in ``df``."""
    overall = df.agg(
        count("*").alias("row_count"),
        count_if(~all_not_null(*key_cols)).alias("null_key_rows"),
    )
    by_key = (
        _count_identical_rows(
            _find_duplicate_candidates(df.where(all_not_null(*key_cols)), key_cols)
        )
        .groupBy(*key_cols)
        .agg(
            (F.sum("copies") - 1).alias("duplicate_rows"),
            (F.sum("copies") > 1).cast("long").alias("repeated_keys"),
            (count("*") > 1).cast("long").alias("conflicting_keys"),
        )
    )
    counts = overall.unionByName(by_key.drop(*key_cols), allowMissingColumns=True)
    return counts.agg(
        *(integer_sum_or_zero(name).alias(name) for name in counts.columns)
    )


def foreign_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned rows for each foreign key. An orphan has no matching dimension row."""
    tables = open_tables(spark, source)
    return union_all(
        _orphan_counts(tables, foreign_key) for foreign_key in FOREIGN_KEYS
    )


@scratch_scope()
def enforce_sales_keys(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write sales that satisfy all key constraints to ``validated_sales`` and the rest to ``quarantined_sales``.

    Identical rows are deduplicated, with their count in ``copies``. If differing rows share a transaction
    ID, all of them are quarantined. Null date, store and product keys are allowed; orphaned keys are not.
    Returns the union of both tables, with a ``status`` for each row.

    Full rows are shuffled once, on all columns. Conflicting IDs and orphaned product keys are
    computed from single columns, and the results are usually small enough for a broadcast join.
    """
    tables = open_tables(spark, source)
    sales = materialize(_count_identical_rows(tables.sales))
    flag = lit(True)
    conflicts = (
        sales.groupBy(_SALE_ID)
        .count()
        .where(col("count") > 1)
        .select(_SALE_ID, flag.alias("conflict"))
    )
    product_keys = tables.products.select("product_id", flag.alias("found"))
    # Avoid an anti join: the optimizer would push it below the distinct, where hot product keys cause skew.
    orphans = (
        sales.select("product_id").distinct().join(product_keys, "product_id", "left")
    )
    orphans = orphans.where(all_not_null("product_id") & isnull("found")).select(
        "product_id", flag.alias("stray")
    )
    conflicts, orphans = run_concurrently(
        spark, [partial(materialize, df) for df in (conflicts, orphans)]
    )

    status = (
        when(col("conflict"), "conflicting_id")
        .when(all_not_null("date_id") & isnull("date_found"), "unknown_date")
        .when(all_not_null("store_id") & isnull("store_found"), "unknown_store")
        .when(col("stray"), "unknown_product")
        .otherwise(ACCEPTED)
    )
    classified = (
        lookup_join_small(
            lookup_join_small(sales, conflicts, _SALE_ID, "left"),
            orphans,
            "product_id",
            "left",
        )
        .join(tables.calendar.withColumn("date_found", flag), "date_id", "left")
        .join(tables.stores.withColumn("store_found", flag), "store_id", "left")
        .select(*SALES_COLUMNS, "copies", status.alias("status"))
    )
    if not all(map(is_small, (conflicts, orphans))):
        classified = materialize(classified)
    is_valid = col("status") == ACCEPTED
    outputs = Table(VALIDATED_SALES, classified.where(is_valid)), Table(
        QUARANTINED_SALES, classified.where(~is_valid)
    )
    return union_all(Warehouse(spark, target).replace_all(*outputs))


def _orphan_counts(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    child_table, join_key, parent_table = foreign_key
    row_count = col("count")
    is_orphan = all_not_null(join_key) & isnull("in_parent")
    return (
        tables[child_table]
        .groupBy(join_key)
        .count()
        .join(
            tables[parent_table].select(join_key, lit(True).alias("in_parent")),
            join_key,
            "left",
        )
        .select(
            lit(child_table).alias("child_table"),
            lit(join_key).alias("child_column"),
            lit(parent_table).alias("parent_table"),
            integer_sum_or_zero(row_count).alias("row_count"),
            integer_sum_or_zero(when(isnull(join_key), row_count)).alias("null_rows"),
            integer_sum_or_zero(when(is_orphan, row_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )


def _find_duplicate_candidates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a superset of the rows with duplicate keys. Large tables are prefiltered by shuffling only key hashes."""
    if fits_broadcast(df):
        return df
    hashed = df.withColumn("key_hash", xxhash64(*key_cols))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().where(col("count") > 1).select("key_hash")
    )
    return lookup_join(hashed, duplicate_hashes, "key_hash", "semi").drop("key_hash")


def _count_identical_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))
