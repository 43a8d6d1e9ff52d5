"""Reference SQL for the recommendation queries."""

from cartcast.plans.scoring_sql import SCORE_ALL_CATEGORIES
from cartcast.plans.shared_sql import (
    IN_CATALOG,
    RECOMMENDED,
    cart_candidates,
    observed_scores,
    prediction,
    scores,
)


def _rank_by(order_by: str, partition_by: str = "user_id") -> str:
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INT AS rank"


RECOMMEND_ITEMS = f"FROM {RECOMMENDED}"

RECOMMEND_UNBOUGHT_ITEMS = f"""
SELECT *, {_rank_by("score DESC, item_id")}
FROM {RECOMMENDED} ANTI JOIN (FROM behavior_log WHERE behavior = 4) USING (user_id, item_id)
QUALIFY rank <= 10
"""

BLEND_PREDICTIONS = f"""
SELECT user_id, item_id, carts.user_id IS NOT NULL AS by_cart, score IS NOT NULL AS by_model
FROM {prediction()} carts FULL JOIN {RECOMMENDED} USING (user_id, item_id)
"""

RECOMMEND_CATEGORIES = f"""
SELECT user_id, category_id, score, {_rank_by("category_id DESC")} FROM ({SCORE_ALL_CATEGORIES})
LEFT JOIN (SELECT user_id, avg(score) AS mean FROM {observed_scores("category")} GROUP BY user_id)
USING (user_id)
WHERE score > 1.2e0 * coalesce(mean, 2.5e0) QUALIFY rank <= 100
"""

RECOMMEND_UNSEEN_CATEGORIES = f"""
SELECT user_id, category_id, score, {_rank_by("score DESC, category_id")}
FROM ({SCORE_ALL_CATEGORIES}) WHERE NOT touched QUALIFY rank <= 10
"""

COLD_START_RECOMMENDATIONS = f"""
WITH offered AS (
    SELECT DISTINCT user_id, item_id
    FROM (SELECT DISTINCT user_id, category_id FROM behavior_log)
    JOIN item_catalog USING (category_id)
    WHERE user_id NOT IN (SELECT user_id FROM item_model_users)),
sales AS (
    SELECT item_id, count(DISTINCT user_id) AS n FROM behavior_log WHERE behavior = 4 GROUP BY ALL)
SELECT user_id, item_id, coalesce(n, 0) AS buyers, {_rank_by("buyers DESC, item_id")}
FROM offered LEFT JOIN sales USING (item_id) QUALIFY rank <= 10
"""

_USER_ITEM_GRID = f"""(
    SELECT user_id,
           unnest((SELECT list(item_id) FROM item_model_items WHERE {IN_CATALOG})) AS item_id
    FROM item_model_users)"""
TOP_CATALOG_ITEMS = f"""
SELECT user_id, {_rank_by("score DESC, item_id")}, item_id, score
FROM {scores(_USER_ITEM_GRID, "item")} QUALIFY rank <= 10
"""

RECOMMEND_ALSO_BOUGHT = f"""
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers
    FROM (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 4 AND {IN_CATALOG})),
similarities AS (
    SELECT a.item_id, b.item_id AS neighbor_id, count(*) / sqrt(a.buyers * b.buyers) AS similarity
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id != b.item_id
    GROUP BY a.item_id, b.item_id, a.buyers, b.buyers),
neighbors AS (
    SELECT *, {_rank_by("round(similarity, 6) DESC, neighbor_id", "item_id")}
    FROM similarities QUALIFY rank <= 100),
candidates AS (
    SELECT user_id, neighbor_id AS item_id, sum(similarity) AS score
    FROM bought JOIN neighbors USING (item_id) GROUP BY user_id, neighbor_id)
SELECT *, {_rank_by("round(score, 6) DESC, item_id")}
FROM candidates ANTI JOIN bought USING (user_id, item_id) QUALIFY rank <= 10
"""

SIMILAR_CATALOG_ITEMS = f"""
WITH items AS (
    SELECT *, sqrt(list_dot_product(features, features)) AS norm
    FROM item_model_items WHERE norm > 0),
similarities AS (
    SELECT a.item_id, b.item_id AS similar_item_id,
           list_dot_product(a.features, b.features) / (a.norm * b.norm) AS similarity
    FROM items a JOIN (FROM items WHERE {IN_CATALOG}) b ON a.item_id != b.item_id)
SELECT *, {_rank_by("round(similarity, 6) DESC, similar_item_id", "item_id")}
FROM similarities QUALIFY rank <= 10
"""

# Exported lines without the batch column, which depends on a Spark-specific hash.
TEXT_RESULT_LINES = f"""
SELECT unnest(['recommendations', 'batches']) AS output, user_id || ',' || item_id AS line
FROM {RECOMMENDED}
UNION ALL
SELECT window_start::VARCHAR, user_id || ',' || item_id FROM {cart_candidates()}
"""
