"""Arithmetic on feature vectors stored as arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two array columns of length `rank`."""
    return F.expr(dot_sql(f"`{left}`", f"`{right}`", rank))


def dot_sql(left: str, right: str, rank: int) -> str:
    """Build the SQL for the dot product of two array expressions.

    The sum is unrolled because `aggregate` and `zip_with` are interpreted and would disable
    whole-stage codegen for the scoring joins. Starting from 0 avoids negative zeros.
    """
    terms = [f"{left}[{i}] * {right}[{i}]" for i in range(rank)]
    return " + ".join(["0.0D", *terms])
