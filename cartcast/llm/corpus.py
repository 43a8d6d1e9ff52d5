"""Corpus tables, stored in a single folder as `NAME.parquet`."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.toxicity import ToxicityModel
from cartcast.llm.toxicity_training import train_toxicity

PIECE_MODEL_FILE = "piece_bpe_32k.model"
FOLDS = 5


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set. Null IDs are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


@dataclass(frozen=True)
class Corpus:
    """Reads the tables in `folder`. Only the tables that are used need to exist.

    | Table | Columns |
    | --- | --- |
    | `documents` | `doc_id`, `text`, `lang`, `source`, `n_chars` |
    | `labels` | `doc_id`, `toxic` |
    | `benchmark` | `item_id`, `text` |
    | `pages` | `page_id`, `url`, `html` |
    | `conversations` | `conv_id`, `turn`, `role`, `text` |
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def toxicity_model(self) -> ToxicityModel:
        """Train a toxicity model on the labels outside the holdout set."""
        return train_toxicity(
            self.table("documents"), self.table("labels").filter(~held_out())
        )
