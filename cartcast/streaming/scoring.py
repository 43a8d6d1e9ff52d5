"""Streaming job that scores incoming user actions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.operators.joins import lookup_joins
from cartcast.operators.recommend import exceeds_mean_threshold
from cartcast.operators.scoring import FactorModel, mean_scores
from cartcast.schema import EVENT, ITEM, USER
from cartcast.settings import LIFT
from cartcast.sources.tables import Table
from cartcast.streaming.runner import RunningStream, append_once, start_foreach_batch
from cartcast.workspace import materialize

SCORED_SCHEMA = (
    "user_id bigint, item_id bigint, behavior int, event_time timestamp_ntz, "
    "score double, above_mean boolean"
)


def score_actions(
    rows: DataFrame,
    log: DataFrame,
    catalog: DataFrame,
    item_model: FactorModel,
    output: str,
    interval: str | None = None,
    lift: float = LIFT,
) -> RunningStream:
    """Score actions on catalog items and append them to the `scored_actions` table.

    Actions that the model cannot score are dropped. `above_mean` indicates whether the score
    exceeds `lift` times the user's mean score over `log`, and is null for users with no mean. The
    means are computed once, when the stream starts.
    """
    means_df = mean_scores(log, item_model).select(*USER, "mean_score")
    users_df = materialize(
        item_model.user_vectors.join(means_df, USER, "left"), "user-profiles"
    )
    items_df = item_model.for_products(catalog).product_vectors
    schema = StructType.fromDDL(SCORED_SCHEMA)
    table = Table.ensure(rows.sparkSession, f"{output}/scored_actions", schema)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Duplicates are scored too. A unique ID lets a salted join spread them across partitions.
        joined_df = batch_df.withColumn("copy", F.monotonically_increasing_id())
        joined_df = lookup_joins(joined_df, [(items_df, ITEM), (users_df, USER)])
        scored_df = joined_df.select("*", item_model.score()).withColumn(
            "above_mean", exceeds_mean_threshold(lift)
        )
        append_once(table, scored_df, batch_id)

    return start_foreach_batch(rows.select(*EVENT), score_batch, table, interval)
