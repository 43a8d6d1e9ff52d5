"""Shared SQL fragments, written for readability rather than performance."""

BEHAVIOR_CODES = {"view": 1, "favorite": 2, "cart": 3, "buy": 4}


def each_behavior(template: str) -> str:
    """Render a SELECT expression for each behavior, substituting `{name}` and `{code}`."""
    return ", ".join(
        template.format(name=name, code=code) for name, code in BEHAVIOR_CODES.items()
    )


def ratio(numerator: str, denominator: str) -> str:
    """Divide two counts, rounding half up to two decimal places; null if the denominator is 0."""
    return f"((200 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0)) / 100e0"


def scores(pairs: str, product: str) -> str:
    """Add the "item" or "category" model's `score` to `pairs`, dropping rows without factors."""
    factor_table = {
        "item": "item_model_items",
        "category": "category_model_categories",
    }[product]
    return f"""(
        SELECT pairs.*, list_dot_product(u.features, p.features) AS score
        FROM {pairs} pairs
        JOIN {product}_model_users u USING (user_id)
        JOIN {factor_table} p USING ({product}_id))"""


def observed_scores(product: str, log: str = "behavior_log") -> str:
    """Score the distinct user-item or user-category pairs in a log."""
    return scores(f"(SELECT DISTINCT user_id, {product}_id FROM {log})", product)


def top_categories(log: str = "behavior_log") -> str:
    """Select each user's top 100 observed categories by score."""
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY user_id ORDER BY score DESC, category_id)::INT AS rank
        FROM {observed_scores("category", log)}
        QUALIFY rank <= 100)"""


def user_means(log: str = "behavior_log") -> str:
    """Compute each user's mean score over observed items."""
    return f"""(
        SELECT user_id, count(*) AS scored_items, avg(score) AS mean_score
        FROM {observed_scores("item", log)} GROUP BY user_id)"""


def scored_candidates(log: str = "behavior_log") -> str:
    """Score the catalog items in each user's top categories and join the user's mean score."""
    candidates = f"""(
        SELECT user_id, item_id, min(rank) AS category_rank
        FROM {top_categories(log)} JOIN item_catalog USING (category_id) GROUP BY ALL)"""
    return f"(FROM {scores(candidates, 'item')} JOIN {user_means(log)} USING (user_id))"


def window_starts(log: str = "behavior_log") -> str:
    """Select every seventh observed date, starting with the first and excluding the latest date."""
    return f"""(
        SELECT day AS window_start FROM (SELECT DISTINCT event_time::DATE AS day FROM {log})
        QUALIFY row_number() OVER (ORDER BY day) % 7 = 1 AND day < max(day) OVER ())"""


def window_rows(log: str = "behavior_log", window_end: str = "2014-12-19") -> str:
    """Join each log row to every window that contains its event time."""
    return f"""(
        FROM {window_starts(log)} JOIN {log}
        ON event_time BETWEEN window_start::TIMESTAMP AND TIMESTAMP '{window_end}')"""


def cart_candidates(log: str = "behavior_log", window_end: str = "2014-12-19") -> str:
    """Select each window's user-item pairs where a catalog item was carted but not purchased."""
    return f"""(
        SELECT window_start, user_id, item_id FROM {window_rows(log, window_end)}
        WHERE {IN_CATALOG} GROUP BY ALL HAVING {IS_OPEN})"""


def prediction(log: str = "behavior_log", window_end: str = "2014-12-19") -> str:
    """Select the distinct user-item pairs with an open cart in any window."""
    return f"(SELECT DISTINCT user_id, item_id FROM {cart_candidates(log, window_end)})"


def affinities(product: str, log: str = "behavior_log") -> str:
    """Compute each user's affinity per "item" or "category"."""
    return f"(SELECT user_id, {product}_id, {AFFINITY} AS affinity FROM {log} GROUP BY ALL)"


DECAY_RATE = """
    CASE WHEN event_time::DATE <= DATE '2014-11-27' THEN 0.9025e0
         WHEN event_time::DATE <= DATE '2014-12-07' THEN 0.95e0 ELSE 1e0 END"""
SQUARED_WEIGHT = f"pow(behavior * {DECAY_RATE}, 2)"
AFFINITY = f"sqrt(sum({SQUARED_WEIGHT}))"
COUNTS = each_behavior("count(*) FILTER (behavior = {code}) AS n_{name}")
IN_CATALOG = "item_id IN (SELECT item_id FROM item_catalog)"
IS_OPEN = "bool_or(behavior = 3) AND NOT bool_or(behavior = 4)"

EVENTS = "(SELECT DISTINCT user_id, item_id, behavior, event_time FROM behavior_log)"
HISTORY = "(FROM behavior_log WHERE event_time < TIMESTAMP '2014-12-18')"
LOG_AND_DELIVERIES = "(FROM behavior_log UNION ALL BY NAME FROM behavior_delta)"
HOLDOUT = """(
    SELECT DISTINCT user_id, item_id FROM behavior_log
    WHERE behavior = 4 AND event_time >= TIMESTAMP '2014-12-18')"""
LIST_ENTRIES = """(
    SELECT DISTINCT list_name, user_id, item_id FROM candidate_pairs
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"""
RECOMMENDED = f"""(
    SELECT user_id, item_id, score FROM {scored_candidates()} WHERE score > 1.2e0 * mean_score)"""
