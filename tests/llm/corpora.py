"""Small test corpora and helpers. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' output or temporary columns, or are tricky to reference.
CONFLICTING_COLUMNS = (
    "_fields _row _digest _more _redacted _before row rank count arc lane position token tokens"
    " node digest words lines sample size document Score spans ids n_words secrets shard a.b"
).split()


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows` with at most three partitions."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )
    return df.coalesce(3)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect `columns` in `doc_id` order, as values for one column or tuples for several."""
    arrow_table = (
        df.select("doc_id", *columns).toArrow().sort_by("doc_id").drop_columns("doc_id")
    )
    column_values = [column.to_pylist() for column in arrow_table.columns]
    return (
        column_values[0]
        if len(column_values) == 1
        else list(zip(*column_values, strict=True))
    )


def generate_text(
    n_words: int, seed: int = 0, syllables: str = "ba ko mi ne ru sa te vo"
) -> str:
    """Generate sentences of random pseudo-words built from `syllables`."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ".\n"]) for word in words
    ).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "12 345 !!",
    "Ünï 😀 字 a\xa0b c d e\x00f g\x1ch İ\x85",
    "x" * 100_000,
    "again " * 20_000,
    generate_text(30_000, seed=99),
]
# The edge-case texts, plus a duplicate row, an ID with two different texts, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (5, "another text"),
    (None, "one"),
    (None, None),
]
