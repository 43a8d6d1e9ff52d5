"""Reference SQL for the candidate list queries."""

from cartcast.plans.shared_sql import IN_CATALOG, LIST_ENTRIES, scores, user_means

UNION_CANDIDATES = """
SELECT user_id, item_id, count(*) AS entries, count(DISTINCT list_name) AS lists,
       row_number() OVER (ORDER BY user_id, item_id) AS position
FROM candidate_pairs WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id
"""

RESTRICT_TO_CATALOG = f"FROM {LIST_ENTRIES} WHERE {IN_CATALOG}"

EXCLUDE_PURCHASED = f"""
FROM {LIST_ENTRIES} ANTI JOIN (FROM behavior_log WHERE behavior = 4) USING (user_id, item_id)
"""

ELIGIBLE_CANDIDATES = f"""
FROM ({RESTRICT_TO_CATALOG}) ANTI JOIN (
    FROM behavior_log
    WHERE behavior = 4 AND event_time BETWEEN TIMESTAMP '2014-12-09' AND TIMESTAMP '2014-12-19'
) USING (user_id, item_id)
"""

SCORE_CANDIDATES = f"FROM {scores(LIST_ENTRIES, 'item')}"

FILTER_ABOVE_MEAN = f"""
SELECT list_name, user_id, item_id, score, mean_score
FROM ({SCORE_CANDIDATES}) JOIN {user_means()} USING (user_id) WHERE score > 1.2e0 * mean_score
"""
