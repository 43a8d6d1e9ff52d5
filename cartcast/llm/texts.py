"""Helpers for adding computed columns to documents, regardless of the rest of their schema."""

import gc
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Maximum number of rows from an Arrow batch held as Python objects at once.
ROWS_PER_SLICE = 256

TextMapper = Callable[[bytes], tuple[Any, ...]]


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, appending underscores until it doesn't collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten `struct` into top-level columns, overwriting existing columns of the same name."""
    tmp_col = unused_column_name(df, "_fields")
    packed = df.withColumn(tmp_col, struct)
    fields = packed.schema[tmp_col].dataType.names
    return packed.withColumns({field: F.col(tmp_col)[field] for field in fields}).drop(
        tmp_col
    )


def slice_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split Arrow batches into zero-copy slices of at most `ROWS_PER_SLICE` rows."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_SLICE):
            yield batch.slice(start, ROWS_PER_SLICE)


def map_texts(
    docs: DataFrame, mapper_factory: Callable[[], TextMapper], schema: str
) -> DataFrame:
    """Apply a Python function to each document's full text and add the results as columns.

    Only the text column is sent to Python, in Arrow batches. No shuffle is needed.

    Args:
        docs: DataFrame with a `text` column. Null text is treated as empty.
        mapper_factory: Called once per task. Returns a function that takes a text as UTF-8
            bytes and returns one value per column in `schema`.
        schema: DDL schema of the new columns.
    """
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers are reused, so a previous task's mapper may still be holding memory.
        gc.collect()
        mapper = mapper_factory()
        for texts in slice_batches(batches):
            yield pa.array([mapper(text) for text in texts.to_pylist()], arrow_type)

    # Mark the UDF nondeterministic so Spark doesn't evaluate it twice when filtering on its result.
    mapper_udf = F.arrow_udf(map_batches, result_type).asNondeterministic()
    return expand_struct(docs, mapper_udf(text_or_empty().cast("binary")))


def drop_flagged(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], flag_col: str
) -> DataFrame:
    """Drop documents that `transform` flags in `flag_col`, preserving the original columns."""
    annotated = transform(docs.select(F.struct("*").alias("document"), "text"))
    return annotated.where(~F.col(flag_col)).select("document.*")
