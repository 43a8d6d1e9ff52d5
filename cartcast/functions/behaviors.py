"""Predicates and aggregates over the `behavior` column of a log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.schema import BEHAVIORS


def behavior_column_names(prefix: str) -> list[str]:
    """Return one column name per behavior: prefix `n` gives `n_view`, `n_favorite` and so on."""
    return [f"{prefix}_{name}" for name in BEHAVIORS]


def is_behavior(*codes: int) -> Column:
    """Return whether a row has one of the given behavior codes."""
    return F.expr(f"behavior IN ({', '.join(map(str, codes))})")


def behavior_event_time(code: int) -> Column:
    """Return `event_time` if the row has the given behavior, else null; for `min` and `max`."""
    return F.when(is_behavior(code), F.col("event_time"))


def count_behaviors(condition: Column | None = None) -> list[Column]:
    """Count rows per behavior as `n_view` to `n_buy`, optionally filtered by `condition`."""
    predicates = {name: is_behavior(code) for name, code in BEHAVIORS.items()}
    if condition is not None:
        predicates = {
            name: predicate & condition for name, predicate in predicates.items()
        }
    return [
        F.count_if(predicate).alias(f"n_{name}")
        for name, predicate in predicates.items()
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum partial counts, preserving the column names."""
    return [F.sum(column).alias(column) for column in columns]
