"""Behavior codes, key columns and input table schemas."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Behavior codes used in the log. Each code also serves as the action's weight.
VIEW = 1
FAVORITE = 2
CART = 3
BUY = 4
BEHAVIORS = {"view": VIEW, "favorite": FAVORITE, "cart": CART, "buy": BUY}

USER = ["user_id"]
ITEM = ["item_id"]
CATEGORY = ["category_id"]
PAIR = ["user_id", "item_id"]
USER_CATEGORY = ["user_id", "category_id"]
# Deduplication key for events. Differences in geohash and category are ignored.
EVENT = ["user_id", "item_id", "behavior", "event_time"]

BEHAVIOR_LOG = StructType(
    [
        StructField("user_id", LongType(), nullable=False),
        StructField("item_id", LongType(), nullable=False),
        StructField("behavior", IntegerType(), nullable=False),
        StructField("user_geohash", StringType()),
        StructField("category_id", LongType(), nullable=False),
        StructField("event_time", TimestampNTZType(), nullable=False),
    ]
)

DELIVERIES = StructType(
    [*BEHAVIOR_LOG.fields, StructField("delivery_no", IntegerType(), nullable=False)]
)

ITEM_CATALOG = StructType(
    [
        StructField("item_id", LongType(), nullable=False),
        StructField("item_geohash", StringType()),
        StructField("category_id", LongType(), nullable=False),
    ]
)

TEXT_LINES = StructType(
    [
        StructField("file_name", StringType(), nullable=False),
        StructField("line_no", LongType(), nullable=False),
        StructField("line", StringType(), nullable=False),
    ]
)

CANDIDATE_LISTS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("list_name", StringType(), nullable=False),
    ]
)


def factor_schema(id_col: str) -> StructType:
    """Return the schema of a user or product factor table keyed by `id_col`."""
    return StructType(
        [
            StructField(id_col, LongType(), nullable=False),
            StructField("features", ArrayType(DoubleType()), nullable=False),
        ]
    )
