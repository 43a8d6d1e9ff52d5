"""Access a shop's input tables, stored in a single directory as `NAME.parquet`."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.operators.scoring import FactorModel
from cartcast.sources import readers
from cartcast.sources.models import read_factor_tables


@dataclass(frozen=True)
class Shop:
    """Lazy access to the tables in `folder`. A table only needs to exist if it is accessed."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    @cached_property
    def log(self) -> DataFrame:
        return readers.read_behavior_log(self.spark, self.path("behavior_log"))

    @cached_property
    def deliveries(self) -> DataFrame:
        return readers.read_deliveries(self.spark, self.path("behavior_delta"))

    @cached_property
    def catalog(self) -> DataFrame:
        return readers.read_item_catalog(self.spark, self.path("item_catalog"))

    @cached_property
    def behavior_lines(self) -> DataFrame:
        return readers.read_lines(self.spark, self.path("behavior_lines"))

    @cached_property
    def catalog_lines(self) -> DataFrame:
        return readers.read_lines(self.spark, self.path("catalog_lines"))

    @cached_property
    def candidate_lists(self) -> DataFrame:
        return readers.read_candidate_lists(self.spark, self.path("candidate_pairs"))

    @cached_property
    def item_model(self) -> FactorModel:
        paths = self.path("item_model_users"), self.path("item_model_items")
        return read_factor_tables(self.spark, *paths, "item_id")

    @cached_property
    def category_model(self) -> FactorModel:
        paths = self.path("category_model_users"), self.path(
            "category_model_categories"
        )
        return read_factor_tables(self.spark, *paths, "category_id")

    def stream(self, table_name: str, schema: StructType) -> DataFrame:
        """Read a table as a streaming file source."""
        # A streaming source rejects a single file path, but accepts a glob that matches the file.
        glob_pattern = self.path("{" + table_name + "}")
        return readers.read_stream(self.spark, glob_pattern, schema)
