"""Reference SQL for the evaluation queries. Each window is computed independently."""

from cartcast.plans.shared_sql import (
    HISTORY,
    HOLDOUT,
    IN_CATALOG,
    IS_OPEN,
    LIST_ENTRIES,
    LOG_AND_DELIVERIES,
    affinities,
    cart_candidates,
    prediction,
    scored_candidates,
    window_starts,
)

_F1 = "2 * hits / nullif(predicted + truth, 0)"
_PRECISION_RECALL_COLUMNS = (
    "hits / nullif(predicted, 0) AS precision, hits / nullif(truth, 0) AS recall"
)
_DATES = "(SELECT DISTINCT event_time::DATE AS window_start FROM behavior_log)"


def _metrics_query(
    groups: str, keys: str, predictions: str, ground_truth: str = HOLDOUT
) -> str:
    return f"""
    SELECT *, {_PRECISION_RECALL_COLUMNS} FROM (
        SELECT {keys}, count(guess.user_id) AS predicted, count(bought.user_id) AS hits,
               (SELECT count(*) FROM {ground_truth}) AS truth
        FROM {groups} LEFT JOIN {predictions} guess USING ({keys})
        LEFT JOIN {ground_truth} bought USING (user_id, item_id)
        GROUP BY {keys})"""


def _predictions_query(item_filter: str) -> str:
    return f"""(
        SELECT window_start, user_id, item_id
        FROM {_DATES} JOIN behavior_log
          ON event_time > window_start::TIMESTAMP AND event_time <= TIMESTAMP '2014-12-18'
        WHERE {item_filter} GROUP BY ALL HAVING {IS_OPEN})"""


def _backtest_query(item_filter: str) -> str:
    return _metrics_query(_DATES, "window_start", _predictions_query(item_filter))


def _selection_step(step: int) -> str:
    return f"""
    chosen_{step} AS MATERIALIZED (
        FROM chosen_{step - 1} UNION ALL (
            SELECT {step} AS step, *, coalesce({_F1}, 0) AS f1 FROM (
                SELECT trial.window_start, count(DISTINCT pair) AS predicted,
                       count(DISTINCT pair) FILTER (bought) AS hits,
                       (SELECT count(*) FROM {HOLDOUT}) AS truth
                FROM starts trial LEFT JOIN (
                    SELECT *, window_start IN (SELECT window_start FROM chosen_{step - 1}) AS taken
                    FROM candidates) open ON taken OR open.window_start = trial.window_start
                WHERE trial.window_start NOT IN (SELECT window_start FROM chosen_{step - 1})
                GROUP BY trial.window_start)
            ORDER BY f1 DESC, window_start DESC LIMIT 1))"""


HOLDOUT_PURCHASES = f"FROM {HOLDOUT}"

CANDIDATE_HITS = """
SELECT user_id, item_id, min(event_time) AS first_buy_time
FROM behavior_log SEMI JOIN candidate_pairs USING (user_id, item_id)
WHERE behavior = 4 AND event_time >= TIMESTAMP '2014-12-18' GROUP BY user_id, item_id
"""

_LISTS = "(SELECT DISTINCT list_name FROM candidate_pairs)"
PRECISION_RECALL = (
    f"SELECT *, {_F1} AS f1 FROM ({_metrics_query(_LISTS, 'list_name', LIST_ENTRIES)})"
)

BACKTEST_CART_RULE = _backtest_query(IN_CATALOG)

BACKTEST_HOLDOUT_ITEMS = _backtest_query(f"item_id IN (SELECT item_id FROM {HOLDOUT})")

ROLLING_CART_BACKTEST = f"""
WITH trials AS (
    SELECT window_start AS holdout_day, unnest([1, 3, 7, 14]) AS lookback_days FROM {_DATES}),
listed AS (FROM behavior_log WHERE behavior IN (3, 4) AND {IN_CATALOG}),
guess AS (
    SELECT holdout_day, lookback_days, user_id, item_id FROM trials JOIN listed
      ON event_time::DATE >= holdout_day - lookback_days AND event_time::DATE < holdout_day
    GROUP BY ALL HAVING {IS_OPEN}),
bought AS (
    SELECT DISTINCT event_time::DATE AS holdout_day, user_id, item_id
    FROM listed WHERE behavior = 4),
counts AS (
    SELECT holdout_day, lookback_days, count(guess.user_id) AS predicted,
           count(bought.user_id) AS hits
    FROM trials LEFT JOIN guess USING (holdout_day, lookback_days)
    LEFT JOIN bought USING (holdout_day, user_id, item_id) GROUP BY ALL)
SELECT *, {_PRECISION_RECALL_COLUMNS}, {_F1} AS f1 FROM (
    SELECT *, (SELECT count(*) FROM bought WHERE bought.holdout_day = counts.holdout_day) AS truth
    FROM counts)
"""

SELECT_CART_WINDOWS = f"""
WITH starts AS (FROM {_DATES} WHERE window_start < DATE '2014-12-18'),
candidates AS MATERIALIZED (
    SELECT window_start, [user_id, item_id] AS pair, holdout.user_id IS NOT NULL AS bought
    FROM (SELECT window_start, user_id, item_id
          FROM starts JOIN {HISTORY} ON event_time >= window_start::TIMESTAMP
          WHERE {IN_CATALOG} GROUP BY ALL HAVING {IS_OPEN})
    LEFT JOIN {HOLDOUT} holdout USING (user_id, item_id)),
chosen_0 AS (
    SELECT 0 AS step, NULL::DATE AS window_start, 0::BIGINT AS predicted, 0::BIGINT AS hits,
           0::BIGINT AS truth, 0e0 AS f1
    WHERE false),
{",".join(map(_selection_step, range(1, 6)))}
FROM chosen_5
"""

_SCOPE_METRICS = _metrics_query(
    f"(SELECT window_start::VARCHAR AS scope FROM {window_starts()} UNION ALL SELECT 'all')",
    "scope",
    f"""(SELECT window_start::VARCHAR AS scope, user_id, item_id FROM {cart_candidates()}
         UNION ALL SELECT 'all', * FROM {prediction()})""",
    f"""(SELECT DISTINCT user_id, item_id FROM {LOG_AND_DELIVERIES}
         WHERE behavior = 4 AND event_time::DATE = DATE '2014-12-19' AND {IN_CATALOG})""",
)
EVALUATE_PURCHASE_PREDICTION = f"SELECT *, {_F1} AS f1 FROM ({_SCOPE_METRICS})"

_CUTOFFS = "(SELECT unnest([1, 3, 5, 10]) AS k)"
BACKTEST_AFFINITY_RANKING = _metrics_query(
    _CUTOFFS,
    "k",
    f"""(FROM {_CUTOFFS} JOIN (
            SELECT *, row_number() OVER (
                PARTITION BY user_id ORDER BY round(affinity, 6) DESC, item_id) AS rank
            FROM {affinities("item", HISTORY)} WHERE {IN_CATALOG}) ON rank <= k)""",
)

_SETTINGS = """(
    SELECT k, unnest([110, 120, 150]) AS lift_percent FROM (SELECT unnest([5, 20, 100]) AS k))"""
SWEEP_RECOMMENDER_SETTINGS = _metrics_query(
    _SETTINGS,
    "k, lift_percent",
    f"""(FROM {_SETTINGS} JOIN {scored_candidates(HISTORY)}
         ON category_rank <= k AND score > lift_percent / 100 * mean_score)""",
)

EXPORT_BACKTEST_SETS = f"""
SELECT 'truth' AS kind, DATE '2014-12-18' AS start_day, * FROM {HOLDOUT}
UNION ALL
SELECT 'predicted', * FROM {_predictions_query(IN_CATALOG)}
UNION ALL
SELECT 'hits', * FROM {_predictions_query(IN_CATALOG)} SEMI JOIN {HOLDOUT} USING (user_id, item_id)
"""
