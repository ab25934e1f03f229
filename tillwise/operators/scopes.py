"""Helpers for reporting chain-wide and per-category metrics in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnull, lit, when

SCOPE = ("scope", "category")
OVERALL = "all"


def expand_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into scope ``all``, with a null category, and scope ``category`` if it has a category."""
    scopes = when(isnull("category"), lit([OVERALL])).otherwise(
        lit([OVERALL, "category"])
    )
    return df.withColumn("scope", explode(scopes)).withColumn(
        "category", when(~is_overall(), col("category"))
    )


def is_overall() -> Column:
    """Return a predicate that matches rows in the chain-wide scope."""
    return col("scope") == OVERALL
