"""Validate, save and load matrix factorization models."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.filesystem import HadoopPath
from cartcast.operators.scoring import FactorModel
from cartcast.schema import factor_schema
from cartcast.settings import DEFAULT_ALS, AlsSettings
from cartcast.sources.results import is_result, read_manifest, read_result, write_result

# Subdirectories for user and product factors in Spark's native model formats: `ALSModel` and the
# older `MatrixFactorizationModel`.
SPARK_LAYOUTS = (("userFactors", "itemFactors"), ("data/user", "data/product"))


class InvalidModelError(ValueError):
    """Raised when a model would produce ambiguous or undefined scores."""


def validate_model(model: FactorModel) -> None:
    """Raise on null or duplicate IDs, or feature vectors that aren't `rank` finite numbers."""
    has_non_finite = F.exists(
        "features", lambda x: x.isNull() | ~(F.abs(x) < float("inf"))
    )
    is_malformed = (
        F.isnull("features") | (F.size("features") != model.rank) | has_non_finite
    )
    by_id = model.stacked().groupBy("side", "id")
    by_id = by_id.agg(
        F.count("*").alias("rows"), F.bool_or(is_malformed).alias("malformed")
    )
    error_counts = by_id.agg(
        F.count_if(F.isnull("id")).alias("null ids"),
        F.count_if(F.col("rows") > 1).alias("repeated ids"),
        F.count_if("malformed").alias(
            f"feature lists that aren't {model.rank} finite numbers"
        ),
    ).first()
    errors = [
        f"{count} {label}" for label, count in error_counts.asDict().items() if count
    ]
    if errors:
        raise InvalidModelError(f"the model has {' and '.join(errors)}")


def save_factor_model(model: FactorModel, path: str) -> None:
    """Validate a model and atomically publish its user and product factors, rank and settings."""
    validate_model(model)
    settings = model.settings and dataclasses.asdict(model.settings)
    metadata = {
        "product_key": model.product_key,
        "rank": model.rank,
        "settings": settings,
    }
    write_result(model.stacked(), path, partition_by=["side"], properties=metadata)


def load_factor_model(spark: SparkSession, path: str, product_key: str) -> FactorModel:
    """Load a fully written model saved by this library or by Spark's ALS."""
    if is_result(spark, path):
        metadata = read_manifest(spark, path)
        if metadata.get("product_key") != product_key:
            raise InvalidModelError(f"{path} holds no model for {product_key}")
        model = FactorModel.from_stacked(
            read_result(spark, path), product_key, metadata["rank"]
        )
        settings = metadata.get("settings")
        return dataclasses.replace(model, settings=settings and AlsSettings(**settings))
    root = HadoopPath(spark, path)
    for users_dir, products_dir in SPARK_LAYOUTS:
        if all(
            (root / f"{subdir}/_SUCCESS").exists()
            for subdir in (users_dir, products_dir)
        ):
            return _model_from_tables(
                _read_spark_factors(spark, f"{path}/{users_dir}", "user_id"),
                _read_spark_factors(spark, f"{path}/{products_dir}", product_key),
            )
    raise FileNotFoundError(f"no complete model at {path}")


def read_factor_tables(
    spark: SparkSession, users_path: str, products_path: str, product_key: str
) -> FactorModel:
    """Load a model from two Parquet tables, each with an ID column and `features`."""
    return _model_from_tables(
        spark.read.schema(factor_schema("user_id")).parquet(users_path),
        spark.read.schema(factor_schema(product_key)).parquet(products_path),
    )


def _read_spark_factors(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("id").cast("long").alias(id_column),
        F.col("features").cast("array<double>"),
    )


def _model_from_tables(users: DataFrame, products: DataFrame) -> FactorModel:
    """Build a model, inferring rank from the first product. Other vector lengths fail on read."""
    first_row = products.select(F.size("features")).first()
    rank = DEFAULT_ALS.rank if first_row is None else first_row[0]
    length_error = F.raise_error(
        F.lit(f"the model has feature lists whose length isn't {rank}")
    )
    features = F.when(F.size("features") == rank, F.col("features")).otherwise(
        length_error
    )
    users, products = (df.withColumn("features", features) for df in (users, products))
    return FactorModel(users, products, products.columns[0], rank)
