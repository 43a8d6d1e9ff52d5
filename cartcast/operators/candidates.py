"""Filter and merge sets of candidate (user, item) pairs."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.events import distinct_keys, purchases, filter_within_window
from cartcast.operators.joins import fits_broadcast, lookup_join
from cartcast.operators.ranking import number_rows
from cartcast.schema import ITEM, PAIR

LIST_ENTRY = ["list_name", *PAIR]


def restrict_to_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the rows whose item is in `catalog`, which can be any DataFrame with an `item_id`."""
    return lookup_join(df, distinct_keys(catalog, ITEM), ITEM, "left_semi")


def aggregate_within_catalog(
    log: DataFrame, catalog: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate` to the rows of catalog items. Its grouping keys must include the item.

    If the catalog is small enough to broadcast, the log is filtered before the shuffle. Otherwise
    the catalog is joined after aggregation, when far fewer rows remain.
    """
    items = distinct_keys(catalog, ITEM)
    if fits_broadcast(items):
        return aggregate(log.join(F.broadcast(items), ITEM, "left_semi"))
    return lookup_join(aggregate(log), items, ITEM, "left_semi")


def exclude_purchased(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Return the pairs that have no purchase in `log`."""
    return pairs.join(purchases(log), PAIR, "left_anti").select(*pairs.columns)


def concat_results(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_pairs(*dfs: DataFrame) -> DataFrame:
    """Return the distinct pairs across all DataFrames, dropping pairs with a null id."""
    return concat_results(*(df.select(*PAIR) for df in dfs)).dropna().distinct()


def distinct_list_entries(candidate_lists: DataFrame) -> DataFrame:
    """Deduplicate the entries of submitted candidate lists, dropping entries with a null id."""
    return distinct_keys(candidate_lists.dropna(subset=PAIR), LIST_ENTRY)


def eligible_candidates(
    candidate_lists: DataFrame,
    catalog: DataFrame,
    log: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Return list entries for catalog items that the user didn't buy from `start` through `end`."""
    catalog_entries = restrict_to_catalog(
        distinct_list_entries(candidate_lists), catalog
    )
    return exclude_purchased(catalog_entries, filter_within_window(log, start, end))


def merge_lists(candidate_lists: DataFrame) -> DataFrame:
    """Merge lists into one row per pair, with `entries` and `lists` counts and a sort `position`."""
    merged = (
        candidate_lists.dropna(subset=PAIR)
        .groupBy(*PAIR)
        .agg(
            F.count("*").alias("entries"), F.count_distinct("list_name").alias("lists")
        )
    )
    return number_rows(merged, PAIR)
