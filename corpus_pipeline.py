"""Clean and tokenize raw documents in five stages, materializing each stage as Parquet.

Every stage takes a SparkSession, the previous stage's output, and the corpus table directory. All
but the last preserve their input columns. Null or empty texts pass through every stage and produce
no tokens, rows with the same ID and text are deduplicated, and empty input produces empty output.

    python corpus_pipeline.py --tables CORPUS --output TOKENS
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.corpus import PIECE_MODEL_FILE, Corpus
from cartcast.llm.decontamination import mark_contamination
from cartcast.llm.near_duplicates import drop_near_duplicates
from cartcast.llm.piece_model import load_piece_model
from cartcast.llm.secret_scan import redact_secrets
from cartcast.llm.texts import unused_column_name, drop_flagged
from cartcast.llm.tokenization import encode_texts
from cartcast.llm.toxicity import score_toxicity
from cartcast.session import build_session
from cartcast.sources.results import write_result
from cartcast.workspace import materialize_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    model = Corpus(spark, sf_dir).toxicity_model()
    return drop_flagged(docs, lambda df: score_toxicity(df, model), "is_toxic")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages from the corpus's `benchmark` table."""
    benchmark_df = Corpus(spark, sf_dir).table("benchmark")
    return drop_flagged(
        docs, lambda df: mark_contamination(df, benchmark_df), "contaminated"
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars` where the text changed."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_text_col = unused_column_name(docs, "_before")
    redacted_df = redact_secrets(docs.withColumn(original_text_col, F.col("text")))
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return the columns `doc_id`, `n_tokens` and `ids`."""
    encoded_df = encode_texts(docs, load_piece_model(PIECE_MODEL_FILE))
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result on shared storage."""
    docs = Corpus(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "--tables", required=True, help="the folder with the corpus's tables"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to publish the token ids in"
    )
    args = parser.parse_args(argv)
    write_result(run(build_session("corpus-pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()
