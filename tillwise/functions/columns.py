"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword argument name."""
    return [expression.alias(name) for name, expression in expressions.items()]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def all_not_null(*names: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, (isnotnull(name) for name in names))


def optional_filter(name: str, value: object | None) -> Column:
    """Return an equality filter on the column, or match all rows if ``value`` is None."""
    return lit(True) if value is None else col(name) == value


def null_safe_isin(column: ColumnOrName, values: Collection) -> Column:
    """Test membership like ``isin``, but never return null. A None in ``values`` matches null."""
    matches_non_null = to_column(column).isin(
        [value for value in values if value is not None]
    )
    return (
        isnull(column) | matches_non_null
        if None in values
        else isnotnull(column) & matches_non_null
    )


def count_nulls(name: str) -> Column:
    """Return an aggregate that counts the nulls in a column."""
    return count("*") - count(name)
