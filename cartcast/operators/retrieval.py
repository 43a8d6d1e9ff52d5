"""Top-k product retrieval per user, without materializing the user-product cross join.

Users stay distributed across the cluster. Each task scores its users against a product matrix and
emits only their top k. The result is exact, and the scores match those of `scoring` bit for bit.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.kernels import WINNERS, Factors, top_k_products
from cartcast.operators.joins import repartition_for_fanout
from cartcast.operators.ranking import top_within
from cartcast.operators.scoring import FactorModel
from cartcast.schema import USER

# Maximum number of products (and users, on the shuffle path) that one task holds at a time.
BLOCK_ROWS = 100_000
# Number of users scored at a time within a block. Matches Spark's default Arrow batch size.
USER_CHUNK_SIZE = 10_000


def best_products(
    model: FactorModel,
    k: int,
    block_size: int = BLOCK_ROWS,
    decimals: int | None = None,
) -> DataFrame:
    """Return the ranked top `k` products for each user in the model, breaking ties by ascending id.

    Args:
        model: The model to search. Its `users` may include an `excluded` array of product ids.
        k: Number of products to keep per user.
        block_size: Maximum number of products to broadcast. Larger sets are split into blocks of
            about this size, and the per-block results are merged and ranked again.
        decimals: If given, scores that are equal when rounded to this many places count as a tie.
    """
    key, rank = model.product_key, model.rank
    schema = f"user_id bigint, {key} bigint, score double, rank int"
    num_product_blocks = math.ceil(model.products.count() / block_size)

    if num_product_blocks <= 1:
        sc = model.products.sparkSession.sparkContext
        broadcast_products = sc.broadcast(model.products.toArrow())

        def search_all_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            products = Factors.of(broadcast_products.value, rank)
            for users in batches:
                yield from top_k_products(users, products, k, decimals).to_batches()

        return repartition_for_fanout(model.users, USER).mapInArrow(
            search_all_products, schema
        )

    def search_block(users: pa.Table, products: pa.Table) -> pa.Table:
        product_factors = Factors.of(products, rank)
        batches = users.to_batches(USER_CHUNK_SIZE)
        results = [
            top_k_products(batch, product_factors, k, decimals) for batch in batches
        ]
        return pa.concat_tables([WINNERS.empty_table(), *results]).rename_columns(
            {"id": key}
        )

    num_user_blocks = max(1, math.ceil(model.users.count() / block_size))
    block_keys = ["_user_block", "_product_block"]
    users = _replicate_across_blocks(
        model.users,
        "user_id",
        own=(block_keys[0], num_user_blocks),
        every=(block_keys[1], num_product_blocks),
    )
    products = _replicate_across_blocks(
        model.products,
        key,
        own=(block_keys[1], num_product_blocks),
        every=(block_keys[0], num_user_blocks),
    )
    cogrouped = users.groupBy(*block_keys).cogroup(products.groupBy(*block_keys))
    top_per_block = cogrouped.applyInArrow(search_block, schema).drop("rank")
    score = F.col("score") if decimals is None else F.round("score", decimals)
    return top_within(top_per_block, USER, score.desc(), key, k=k)


def _replicate_across_blocks(
    df: DataFrame, key: str, own: tuple[str, int], every: tuple[str, int]
) -> DataFrame:
    """Hash each row to a block on its own side and replicate it for every block on the other side.

    `own` and `every` are the (column name, block count) of this side and the other side.
    """
    (own_column, num_own_blocks), (other_column, num_other_blocks) = own, every
    return df.select(
        "*",
        F.pmod(F.hash(key), F.lit(num_own_blocks)).alias(own_column),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
            other_column
        ),
    )
