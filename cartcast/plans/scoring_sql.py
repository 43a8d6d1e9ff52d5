"""Reference SQL for the scoring queries."""

from cartcast.plans.shared_sql import (
    affinities,
    observed_scores,
    scores,
    top_categories,
    user_means,
)

SCORE_OBSERVED_ITEMS = f"FROM {observed_scores('item')}"

SCORE_OBSERVED_CATEGORIES = f"FROM {observed_scores('category')}"

SCORE_LISTED_USERS = f"""
FROM {observed_scores("category")}
WHERE user_id IN (SELECT user_id FROM candidate_pairs WHERE list_name = 'mailing')
"""

_USER_CATEGORY_GRID = """(
    SELECT user_id, unnest((SELECT list(DISTINCT category_id) FROM item_catalog)) AS category_id
    FROM (SELECT DISTINCT user_id FROM behavior_log))"""
SCORE_ALL_CATEGORIES = f"""
SELECT user_id, category_id, score, logged IS NOT NULL AS touched FROM {scores(_USER_CATEGORY_GRID, "category")}
LEFT JOIN (SELECT DISTINCT user_id, category_id, true AS logged FROM behavior_log)
USING (user_id, category_id)
"""

USER_MEAN_SCORE = f"FROM {user_means()}"

RANK_USER_CATEGORIES = f"""
SELECT user_id, list(category_id ORDER BY score DESC, category_id) AS categories
FROM {observed_scores("category")} GROUP BY user_id
"""

TOP_K_CATEGORIES = f"FROM {top_categories()}"

EXPAND_CATEGORIES = f"""
SELECT DISTINCT user_id, category_id, item_id
FROM {top_categories()} JOIN item_catalog USING (category_id)
"""

AUDIT_STORED_MODELS = " UNION ALL ".join(
    f"""
    SELECT '{product}' AS model, count(*) AS ratings,
           count(*) FILTER (features IS NULL) AS unknown_user,
           count(*) FILTER (features IS NOT NULL AND score IS NULL) AS unknown_product,
           count(score) AS scored, sqrt(avg(pow(score - affinity, 2))) AS rmse
    FROM {affinities(product)} LEFT JOIN {product}_model_users USING (user_id)
    LEFT JOIN {observed_scores(product)} USING (user_id, {product}_id)"""
    for product in ("item", "category")
)
