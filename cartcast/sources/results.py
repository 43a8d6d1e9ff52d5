"""Read and write result directories that are fully replaced on each run.

A result is written to a hidden staging directory and renamed into place when complete. It is
committed only once its manifest is moved in, so partial output is never read as a result, even on
file systems where a rename is a slow copy. Nothing is deleted: the old result is backed up to the
sibling `_previous` directory, and writing to a directory with unrelated content raises an error.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.filesystem import HadoopPath
from cartcast.functions.dates import is_any_of
from cartcast.session import create_local_df
from cartcast.workspace import get_shared_folder

MANIFEST = "_result.json"
BACKUP_DIR = "_previous"
# Formats without a header or footer, whose part files can be concatenated.
LINE_FORMATS = ("csv", "json")
# The CSV writer would otherwise trim string values.
WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@contextmanager
def publishing(
    spark: SparkSession, path: str, manifest: Mapping[str, Any]
) -> Iterator[HadoopPath]:
    """Yield a staging directory and publish it at `path` if the block succeeds.

    While data is being moved, a pending manifest is stored next to the target directory. If the
    run is interrupted, the next run uses that file to recognize the directory as result output.
    """
    target = HadoopPath(spark, path)
    pending_manifest = target.parent / f"_{target.name}.moving.json"
    if target.names() and not is_result(spark, path) and not pending_manifest.exists():
        raise FileExistsError(f"{path} holds something other than an earlier result")
    staging_dir = target.parent.make_temporary_folder("_draft") / target.name
    yield staging_dir
    _back_up_previous_result(target, pending_manifest)
    pending_manifest.write_json(manifest)
    staging_dir.rename(target)
    pending_manifest.rename(target / MANIFEST)


def write_result(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, Any] | None = None,
    **options: str,
) -> DataFrame:
    """Write `rows` in parallel, publish them at `path` and return the result read from storage."""
    options = WRITE_OPTIONS | options
    with publishing(
        rows.sparkSession, path, _build_manifest(rows, file_format, properties)
    ) as staging_dir:
        rows.write.save(
            str(staging_dir), file_format, partitionBy=list(partition_by), **options
        )
    return read_result(rows.sparkSession, path)


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    *,
    order_by: Sequence[str] = (),
    single_files: bool = False,
) -> DataFrame:
    """Publish `rows` partitioned by the given columns. Large partitions are written in parallel.

    With `order_by`, each partition is sorted across its files when they are read in name order.
    With `single_files`, each partition is written to one file by a single task.
    """
    if single_files:
        rows = rows.repartition(*partition_by).sortWithinPartitions(
            *partition_by, *order_by
        )
    elif order_by:
        rows = rows.orderBy(*partition_by, *order_by)
    options = {"maxRecordsPerFile": "0"} if single_files else {}
    return write_result(rows, path, file_format, partition_by=partition_by, **options)


def write_single_file(
    rows: DataFrame,
    path: str,
    file_format: str = "csv",
    *,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Publish `rows` as one data file under `path`, for consumers that require a single file.

    Sorting is always distributed. If the file system supports concatenation, CSV and JSON are also
    written in parallel. Otherwise, and for columnar formats, a single executor task streams the
    rows into the file.
    """

    def write_parts(directory: HadoopPath) -> list[HadoopPath]:
        sorted_df = rows.orderBy(*order_by) if order_by else rows
        sorted_df.write.save(str(directory), file_format, **WRITE_OPTIONS)
        return _list_part_files(directory)

    with publishing(
        rows.sparkSession, path, _build_manifest(rows, file_format)
    ) as staging_dir:
        if file_format in LINE_FORMATS and staging_dir.can_splice():
            (staging_dir / f"part-00000.{file_format}").splice(write_parts)
        else:
            with _as_single_partition(rows, order_by) as output_df:
                output_df.write.save(
                    str(staging_dir), file_format, maxRecordsPerFile=0, **WRITE_OPTIONS
                )
            [part_file] = _list_part_files(staging_dir)
            part_file.rename(staging_dir / f"part-00000.{file_format}")
    return read_result(rows.sparkSession, path)


def is_result(spark: SparkSession, path: str) -> bool:
    """Return whether a complete result is published at `path`."""
    return (HadoopPath(spark, path) / MANIFEST).exists()


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the manifest of a published result."""
    if not is_result(spark, path):
        raise FileNotFoundError(f"no complete result at {path}")
    return (HadoopPath(spark, path) / MANIFEST).read_json()


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read a published result using the schema stored in its manifest."""
    manifest = read_manifest(spark, path)
    schema = StructType.fromJson(manifest["schema"])
    return spark.read.load(path, manifest["format"], schema).select(*schema.names)


def read_result_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw `line` of a text-format result, with its partition value as `part`."""
    if read_manifest(spark, path)["format"] not in LINE_FORMATS:
        raise ValueError(f"the result at {path} isn't text")
    partition_value = F.regexp_extract("_metadata.file_path", "=([^/=]*)/[^/]*$", 1)
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(partition_value.alias("part"), F.col("value").alias("line"))


def read_file_heads(
    spark: SparkSession, path: str, partition_col: str, n: int
) -> DataFrame:
    """Read at least the first `n` rows of each file in a CSV result partitioned by one column.

    Intended for previewing a few sorted files of numeric data, so only those lines are read. If the
    cluster configuration compressed the files, this falls back to a full Spark read.
    """
    schema = StructType.fromJson(read_manifest(spark, path)["schema"])
    root = HadoopPath(spark, path)
    prefix = f"{partition_col}="
    partition_dirs = [root / name for name in root.names() if name.startswith(prefix)]
    files = [
        file for directory in partition_dirs for file in _list_part_files(directory)
    ]
    if not all(file.name.endswith(".csv") for file in files):
        return read_result(spark, path)
    heads = (
        (file.parent.name.removeprefix(prefix), file.first_lines(n)) for file in files
    )
    lines = [(f"{value},{line}",) for value, head in heads for line in head]
    csv_schema = StructType(
        [
            schema[partition_col],
            *(field for field in schema if field.name != partition_col),
        ]
    )
    lines_df = create_local_df(
        spark, lines, pa.schema([("line", pa.string())])
    ).coalesce(1)
    return lines_df.select(F.from_csv("line", csv_schema.toDDL()).alias("row")).select(
        *(f"row.{name}" for name in schema.names)
    )


def read_candidates(
    spark: SparkSession, path: str, starts: Sequence[date]
) -> DataFrame:
    """Read the given `window_start` partitions of a result, pruning all other partitions."""
    return read_result(spark, path).filter(is_any_of(F.col("window_start"), starts))


@contextmanager
def _as_single_partition(
    rows: DataFrame, order_by: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield `rows` as a single partition, doing any sorting in parallel beforehand."""
    if not order_by:
        yield rows.repartition(1)
        return
    spark = rows.sparkSession
    temp_dir = HadoopPath(spark, get_shared_folder(spark)).make_temporary_folder(
        "cartcast-sorted"
    )
    try:
        rows.orderBy(*order_by).write.option("maxRecordsPerFile", 0).parquet(
            str(temp_dir / "rows")
        )
        # Read the files individually: a directory scan would order them by size, not by name.
        reader = spark.read.schema(rows.schema)
        part_dfs = (
            reader.parquet(str(file)) for file in _list_part_files(temp_dir / "rows")
        )
        yield reduce(lambda acc, df: acc.union(df), part_dfs).coalesce(1)
    finally:
        temp_dir.release()


def _back_up_previous_result(target: HadoopPath, pending_manifest: HadoopPath) -> None:
    """Move the existing result, or partial output from an interrupted run, to `_previous`."""
    suffix = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    backup_path = target.parent / f"{BACKUP_DIR}/{target.name}-{suffix}"
    if is_complete := (target / MANIFEST).exists():
        (target / MANIFEST).rename(pending_manifest)
    if target.exists():
        target.rename(backup_path)
    if pending_manifest.exists():
        pending_manifest.rename(
            backup_path / (MANIFEST if is_complete else "_incomplete.json")
        )


def _build_manifest(
    rows: DataFrame, file_format: str, properties: Mapping[str, Any] | None = None
) -> dict[str, Any]:
    return {
        "format": file_format,
        "schema": rows.schema.jsonValue(),
        **(properties or {}),
    }


def _list_part_files(directory: HadoopPath) -> list[HadoopPath]:
    """List the part files in a directory, sorted by the index of the task that wrote them."""
    names = [name for name in directory.names() if name.startswith("part-")]
    return [
        directory / name
        for name in sorted(names, key=lambda name: int(name.split("-")[1]))
    ]
