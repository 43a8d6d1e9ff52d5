"""Parse raw text lines into typed rows, with a rejection reason for each invalid line.

The formats have no header, quoting or padding. Lines are split on every comma, and fields beyond
those in the schema are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.operators.joins import lookup_join
from cartcast.schema import BEHAVIOR_LOG, ITEM_CATALOG
from cartcast.workspace import materialize

LINE_SOURCE_COLUMNS = ["file_name", "line_no"]
TOO_SHORT = "too_short"

# The only accepted field formats. 18 digits always fit in a 64-bit integer.
ID_PATTERN = "[0-9]{1,18}"
BEHAVIOR_PATTERN = "[1-4]"
HOUR_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}"


@dataclass(frozen=True)
class FieldRule:
    """A regex that a field must match, and the rejection reason if validation fails."""

    pattern: str
    reason: str


@dataclass(frozen=True)
class LineFormat:
    """A schema with validation rules in precedence order. Fields without a rule are free text."""

    schema: StructType
    rules: dict[str, FieldRule]

    @property
    def reasons(self) -> list[str]:
        return list(
            dict.fromkeys([TOO_SHORT, *(rule.reason for rule in self.rules.values())])
        )


ID_RULE = FieldRule(ID_PATTERN, "bad_id")
BEHAVIOR_LINES = LineFormat(
    BEHAVIOR_LOG,
    {
        "user_id": ID_RULE,
        "item_id": ID_RULE,
        "category_id": ID_RULE,
        "behavior": FieldRule(BEHAVIOR_PATTERN, "bad_behavior"),
        "event_time": FieldRule(HOUR_PATTERN, "bad_time"),
    },
)
CATALOG_LINES = LineFormat(ITEM_CATALOG, {"item_id": ID_RULE, "category_id": ID_RULE})


def parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse each `line` into typed columns and add a rejection `reason`, null for valid lines."""
    num_fields = len(line_format.schema)
    typed_columns = []
    for position, field in enumerate(line_format.schema):
        raw_value = F.get("fields", position)
        rule = line_format.rules.get(field.name)
        is_valid = raw_value.rlike(rf"\A{rule.pattern}\z") if rule else raw_value != ""
        typed_columns.append(
            F.when(is_valid, raw_value.try_cast(field.dataType)).alias(field.name)
        )

    reason = F.when(F.col("width") < num_fields, TOO_SHORT)
    for name, rule in line_format.rules.items():
        reason = reason.when(F.isnull(name), rule.reason)

    split_df = _evaluate_once(
        lines, F.split("line", ",", num_fields + 1).alias("fields")
    )
    typed_df = split_df.select(
        *lines.columns, *typed_columns, F.size("fields").alias("width")
    )
    return _evaluate_once(typed_df, reason.alias("reason")).drop("width")


def parse_strictly(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return typed rows. An invalid line fails the query, even if a filter would drop it."""
    error_message = F.format_string("%s in %s: %s", "reason", "file_name", "line")
    row = F.when(F.isnull("reason"), F.struct(*line_format.schema.names))
    validated_row = row.otherwise(F.raise_error(error_message))
    return parse_lines(lines, line_format).select(F.inline(F.array(validated_row)))


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return parsed_df.filter(F.isnull("reason")).drop("line", "reason")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines with their file name, line number, raw text and rejection reason."""
    return parsed_df.filter(F.isnotnull("reason")).select(
        *LINE_SOURCE_COLUMNS, "line", "reason"
    )


def validate_files(
    lines: DataFrame, line_format: LineFormat = BEHAVIOR_LINES
) -> DataFrame:
    """Report each file's line counts by status, first invalid line and strict validation result."""
    reason = F.col("reason")
    return (
        parse_lines(lines, line_format)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(reason.isNull()).alias("good"),
            *(F.count_if(reason == name).alias(name) for name in line_format.reasons),
            F.min(F.when(reason.isNotNull(), F.col("line_no"))).alias("first_bad_line"),
            (F.count(reason) == 0).alias("accepted"),
        )
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `file_name`, `line_no` and `line`. Large files are read in parallel.

    Each task numbers the lines in its own file split. The numbers are then offset by the line
    count of the preceding splits.
    """
    split_key = ["file_name", "piece_start"]
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("piece_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    lines = materialize(lines, "lines")
    splits = lines.groupBy(*split_key).agg(
        F.max("serial").alias("last"), F.count("*").alias("lines")
    )
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("piece_start")
    )
    offsets = materialize(
        splits.select(*split_key, (running_total - F.col("last")).alias("shift")),
        "pieces",
    )
    line_no = F.col("serial") + F.col("shift")
    return lookup_join(lines, offsets, split_key).select(
        "file_name", line_no.alias("line_no"), "line"
    )


def _evaluate_once(df: DataFrame, column: Column) -> DataFrame:
    """Add a column through a generator so that downstream filters don't recompute it."""
    return df.select("*", F.inline(F.array(F.struct(column))))
