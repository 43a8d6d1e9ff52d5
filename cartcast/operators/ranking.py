"""Ranking, row numbering and previews."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.workspace import materialize


def rank_within(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Add `rank`, the 1-based row number within each key. Intended for groups of bounded size."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_within(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str, k: int
) -> DataFrame:
    """Return the top `k` rows per key, with their `rank`.

    Spark applies the limit in every task before the shuffle, which reduces skew from hot keys. It
    does so for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default.
    """
    return rank_within(df, keys, *order_by).filter(F.col("rank") <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in the given order, without moving all rows to one partition.

    Rows are range-partitioned, sorted and numbered within each partition. The result is
    materialized because a retry could pick different range bounds. Each partition's numbers are
    then offset by the total row count of the preceding partitions.
    """
    temp_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(
        df.orderBy(*order_by).withColumns(temp_columns), "numbering"
    )
    stats_df = indexed_df.groupBy("_range").agg(
        F.min("_serial").alias("first"), F.count("*").alias("n")
    )
    partition_stats = sorted(stats_df.collect())
    starts = accumulate((stats.n for stats in partition_stats), initial=1)
    offsets = {
        stats["_range"]: start - stats.first
        for stats, start in zip(partition_stats, starts)
    }
    offset_array = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return indexed_df.withColumn(
        output_column, F.col("_serial") + offset_array[F.col("_range")]
    ).drop(*temp_columns)


def preview(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows in the given order."""
    return df.orderBy(*order_by).limit(n)
