"""Read input data with explicit schemas, without schema inference."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.schema import CANDIDATE_LISTS, DELIVERIES, TEXT_LINES
from cartcast.sources.lines import (
    BEHAVIOR_LINES,
    CATALOG_LINES,
    LineFormat,
    parse_strictly,
    read_text_lines,
)
from cartcast.sources.tables import Table

InputFormat = Literal["parquet", "csv"]

# Limit on the input size of each streaming micro-batch when processing a backlog.
BYTES_PER_BATCH = 16 << 30


def read_behavior_log(
    spark: SparkSession, path: str, file_format: InputFormat = "parquet"
) -> DataFrame:
    """Read a behavior log from Parquet or from headerless CSV files.

    CSV parsing fails the job on the first invalid line. `jobs.ingestion` quarantines such lines.
    """
    return _read(spark, path, file_format, BEHAVIOR_LINES)


def read_item_catalog(
    spark: SparkSession, path: str, file_format: InputFormat = "parquet"
) -> DataFrame:
    """Read an item catalog from Parquet or headerless CSV. An invalid CSV line fails the job."""
    return _read(spark, path, file_format, CATALOG_LINES)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read incrementally delivered log rows, each with its `delivery_no`."""
    return spark.read.schema(DELIVERIES).parquet(path)


def read_candidate_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read candidate pairs from other teams, each with its `list_name`. IDs may be null."""
    return spark.read.schema(CANDIDATE_LISTS).parquet(path)


def read_lines(
    spark: SparkSession, path: str, file_format: InputFormat = "parquet"
) -> DataFrame:
    """Read unparsed lines from a Parquet table or directly from CSV files."""
    if file_format == "csv":
        return read_text_lines(spark, path)
    return spark.read.schema(TEXT_LINES).parquet(path)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a directory of Parquet files as a streaming source."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(path)


def _read(
    spark: SparkSession, path: str, file_format: str, line_format: LineFormat
) -> DataFrame:
    columns = line_format.schema.names
    if file_format == "csv":
        lines = spark.read.text(path).select("_metadata.file_path", "value")
        return parse_strictly(lines.toDF("file_name", "line"), line_format)
    if file_format != "parquet":
        raise ValueError(f"the format must be 'parquet' or 'csv', not {file_format!r}")
    table = Table(spark, path)
    if table.exists():
        return table.read().select(*columns)
    return spark.read.schema(line_format.schema).parquet(path).select(*columns)
