"""CLI option definitions and the job inputs they resolve to."""

import argparse
import dataclasses
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast import schema, settings
from cartcast.operators.scoring import FactorModel
from cartcast.plans import all_queries
from cartcast.sources import readers
from cartcast.sources.models import (
    validate_model,
    load_factor_model,
    read_factor_tables,
)


def decay_tiers(text: str) -> settings.DecayTiers:
    """Parse tiers written as `2014-11-27=0.9025,2014-12-07=0.95`."""
    tiers = (tier.split("=") for tier in text.split(","))
    return tuple((date.fromisoformat(day), float(rate)) for day, rate in tiers)


def _path_option(text: str) -> dict[str, Any]:
    return {"required": True, "metavar": "PATH", "help": text}


def _day(text: str) -> dict[str, Any]:
    return {
        "required": True,
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": text,
    }


def _value_option(
    arg_type: Callable[[str], Any], default: Any, text: str
) -> dict[str, Any]:
    return {
        "type": arg_type,
        "default": default,
        "help": f"{text} (default: %(default)s)",
    }


def _choice_option(choices: Sequence[str], text: str) -> dict[str, Any]:
    return _value_option(str, choices[0], text) | {"choices": choices}


def _flag_option(text: str) -> dict[str, Any]:
    return {"action": "store_true", "help": text}


OPTIONS = {
    "log": _path_option("the behavior log"),
    "catalog": _path_option("the item catalog"),
    "deliveries": _path_option("later log rows with their delivery_no, as Parquet"),
    "files": _path_option("comma-separated text files as they were delivered"),
    "lists": _path_option("candidate pairs with their list_name, as Parquet"),
    "tables": _path_option("the folder with the shop's tables"),
    "source": _path_option("the folder in which Parquet files arrive"),
    "category-model": _path_option("a saved model, or its user and category tables")
    | {"nargs": "+"},
    "item-model": _path_option("a saved model, or its user and item tables")
    | {"nargs": "+"},
    "output": _path_option("the folder to write into"),
    "name": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "holdout-day": _day("the day to grade on"),
    "to-day": _day("the day to bring the outputs to"),
    "input-format": _choice_option(["parquet", "csv"], "the format of log and catalog"),
    "output-format": _choice_option(
        ["parquet", "csv", "json"], "the format of the tables"
    ),
    "day": _value_option(date.fromisoformat, settings.TARGET_DAY, "the day to predict"),
    "as-of": _value_option(
        date.fromisoformat, settings.LAST_DAY, "the day that recency is counted to"
    ),
    "stride": _value_option(
        int, settings.WINDOW_STRIDE, "observed dates between window starts"
    ),
    "decay": {
        "type": decay_tiers,
        "default": settings.DECAY_TIERS,
        "metavar": "DAY=RATE,...",
        "help": "the rate at which actions up to each day count",
    },
    "slot": _choice_option(["hour", "day"], "the unit of active time"),
    "purchase": _choice_option(
        ["first", "last"], "the purchase that recency refers to"
    ),
    "rank": _value_option(
        int, settings.DEFAULT_ALS.rank, "the length of the feature vectors"
    ),
    "iterations": _value_option(
        int, settings.DEFAULT_ALS.iterations, "training iterations"
    ),
    "regularization": _value_option(
        float, settings.DEFAULT_ALS.regularization, "the penalty on features"
    ),
    "seed": _value_option(
        int, settings.DEFAULT_ALS.seed, "the seed of the random start"
    ),
    "blocks": _value_option(
        int, settings.DEFAULT_ALS.blocks, "one for every ten million ratings"
    ),
    "categories": _value_option(
        int, settings.TOP_CATEGORIES, "categories to keep per user"
    ),
    "lift": _value_option(
        float, settings.LIFT, "the multiple of the user's mean that a score must beat"
    ),
    "order": _choice_option(
        ["id", "score"], "which categories stay if there are too many"
    ),
    "batches": _value_option(int, settings.USER_BATCHES, "the number of user batches"),
    "items": _value_option(int, settings.TOP_ITEMS, "the length of each list of items"),
    "neighbors": _value_option(
        int, settings.ITEM_NEIGHBORS, "the items that each purchase proposes"
    ),
    "interval": {
        "help": 'keep running, with batches this far apart, such as "1 minute"'
    },
    "single-file": _flag_option("write each result as one file"),
    "exclude-holdout-hour": _flag_option(
        "keep hour 00 of the holdout day out of the windows"
    ),
}


@dataclasses.dataclass(frozen=True)
class Inputs:
    """The DataFrames, models and settings for a job, resolved from the parsed arguments."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def log(self) -> DataFrame:
        return readers.read_behavior_log(
            self.spark, self.args.log, self.args.input_format
        )

    @property
    def catalog(self) -> DataFrame:
        return readers.read_item_catalog(
            self.spark, self.args.catalog, self.args.input_format
        )

    @property
    def deliveries(self) -> DataFrame:
        return readers.read_deliveries(self.spark, self.args.deliveries)

    @property
    def lines(self) -> DataFrame:
        return readers.read_lines(self.spark, self.args.files, "csv")

    @property
    def category_model(self) -> FactorModel:
        return self._model(self.args.category_model, "category_id")

    @property
    def item_model(self) -> FactorModel:
        return self._model(self.args.item_model, "item_id")

    @property
    def als(self) -> settings.AlsSettings:
        """The ALS settings, with defaults for those the command doesn't expose."""
        names = {field.name for field in dataclasses.fields(settings.AlsSettings)}
        overrides = {
            name: value for name, value in vars(self.args).items() if name in names
        }
        return settings.AlsSettings(**overrides)

    def stream(self, source_schema: StructType = schema.BEHAVIOR_LOG) -> DataFrame:
        return readers.read_stream(self.spark, self.args.source, source_schema)

    def _model(self, paths: Sequence[str], product_key: str) -> FactorModel:
        if len(paths) == 1:
            return load_factor_model(self.spark, paths[0], product_key)
        if len(paths) > 2:
            raise SystemExit(
                "a model is one folder, or its user table and its product table"
            )
        # Unlike a saved model, raw factor tables weren't validated on write.
        model = read_factor_tables(self.spark, *paths, product_key)
        validate_model(model)
        return model
