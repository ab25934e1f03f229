"""Statistics computed from counts and sums that are additive across any grouping.

This lets a report pre-aggregate by product, join the catalog, and then roll up the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    floor,
    lit,
    log1p,
    nullif,
    rint,
    signum,
    sqrt,
    try_divide,
    when,
)

from tillwise.functions.columns import ColumnOrName, to_column
from tillwise.functions.money import safe_divide

# Rates have three decimal places, so scaling by 1000 makes them integers.
RATE_SCALE = 1000

# Each bucket has a relative width of about 0.4%, so even 38-digit values need fewer than 50,000 buckets.
BUCKETS_PER_LOG_UNIT = 256


def log_bucket(value: ColumnOrName) -> Column:
    """Return a value's log-scale bucket index. The mapping is monotonically non-decreasing."""
    number = to_column(value).cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * BUCKETS_PER_LOG_UNIT)


def to_scaled_rate(rate: ColumnOrName) -> Column:
    """Convert a rate to whole thousandths so that sums do not depend on row order."""
    return rint(to_column(rate).cast("double") * RATE_SCALE)


@dataclass(frozen=True)
class Moments:
    """The count, sums, sums of squares and sum of products of (x, y) pairs, in columns starting with ``prefix``.

    Both values must be 32-bit integers. The sums are exact, so rounding cannot make a column appear constant.
    """

    prefix: str

    def sums(self, x: ColumnOrName, y: ColumnOrName) -> dict[str, Column]:
        """Return the aggregates to store, keyed by column name. Pairs containing a null are excluded."""
        x = to_column(x).cast("long")
        y = to_column(y).cast("long")
        both_not_null = x.isNotNull() & y.isNotNull()
        terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
        sums = {
            name: F.sum(when(both_not_null, term.cast("decimal(19,0)")))
            for name, term in terms.items()
        }
        return {
            f"{self.prefix}_{name}": total
            for name, total in ({"n": count_if(both_not_null)} | sums).items()
        }

    def __getitem__(self, name: str) -> Column:
        return col(f"{self.prefix}_{name}")

    def mean(self, var: str) -> Column:
        """Return the mean of ``"x"`` or ``"y"``."""
        return safe_divide(self[var], self["n"])

    def spread(self, var: str) -> Column:
        """Return the sum of squared deviations of ``"x"`` or ``"y"`` from its mean, which is 0 for a constant."""
        return self._centred(var, var)

    def co_spread(self) -> Column:
        """Return the co-moment: the sum of products of the deviations of x and y from their means."""
        return self._centred("x", "y")

    def correlation(self) -> Column:
        """Return the Pearson correlation coefficient, or null if either variable is constant."""
        return try_divide(self.co_spread(), sqrt(self.spread("x") * self.spread("y")))

    def _centred(self, first: str, second: str) -> Column:
        """Sum the centred products. Shifting by the integer means cancels large terms exactly; only remainders are rounded."""
        count = nullif(self["n"], lit(0))
        int_means = {
            var: call_function("div", self[var], count).cast("decimal(10,0)")
            for var in (first, second)
        }
        remainders = {var: self[var] % count for var in (first, second)}
        shifted_sum = (
            self[first + second]
            - int_means[first] * self[second]
            - int_means[second] * remainders[first]
        )
        return shifted_sum.cast("double") - remainders[first].cast(
            "double"
        ) * safe_divide(remainders[second], count)
