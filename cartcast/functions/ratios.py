"""Ratios of counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, rounding half up to two decimals; null when the denominator is 0.

    Integer arithmetic keeps ties exact: 23/40 rounds to 0.58, although the double nearest to 0.575
    is slightly below it.
    """
    divisor = F.when(denominator != 0, 2 * denominator)
    return F.call_function("div", 200 * numerator + denominator, divisor) / 100.0


def or_sentinel(value: Column, sentinel: int | None) -> Column:
    """Replace nulls in `value` with `sentinel`, if one is given."""
    return value if sentinel is None else F.coalesce(value, F.lit(sentinel))


def precision() -> Column:
    """Return `hits / predicted`, or null when there are no predictions."""
    return F.try_divide("hits", "predicted").alias("precision")


def recall() -> Column:
    """Return `hits / truth`, or null when there are no purchases."""
    return F.try_divide("hits", "truth").alias("recall")


def f1() -> Column:
    """Return the harmonic mean of precision and recall, or null when both sets are empty."""
    return F.try_divide(2 * F.col("hits"), F.col("predicted") + F.col("truth")).alias(
        "f1"
    )
