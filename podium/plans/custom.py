"""Scoring and eligibility written as Spark SQL, for ``custom_scoring``.

These two queries compute the same rows as the built-in operators for every payload
that those accept, in the form a contest organiser would hand in their own: SQL over ``{events}`` and
``{accounts}``, returning the required columns. Every contest constant is a named
parameter; ``sql_args`` binds them from a ``ContestRules``, so
``spark.sql(SCORING_SQL, args=sql_args(rules), events=events)`` runs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.eligibility import distinct_ids
from podium.plans.contest import custom_scoring
from podium.rules import ContestRules
from podium.sources.tables import ContestTables

SCORING_SQL = """
SELECT user_id,
       CAST(points * (1 + :bonus_step * CAST(bonus_items AS DECIMAL(20, 0))) AS DECIMAL(38, 2)) AS score,
       points,
       bonus_items
FROM (
  SELECT user_id,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(29, 0)) AS points,
         COALESCE(SUM(SIZE(FILTER(drawn, i -> CAST(variant_get(i, :item_path, 'string') AS INT) = :item_value))), 0) AS bonus_items
  FROM (
    SELECT user_id, is_reward,
           CASE WHEN is_reward THEN AGGREGATE(
             TRANSFORM(ARRAY(variant_get(doc, :direct_path, 'string'), variant_get(doc, :nested_path, 'string')),
                       a -> CAST(CAST(NULLIF(a, '') AS BIGINT) AS DECIMAL(20, 0))),
             CAST(0 AS DECIMAL(29, 0)), (total, a) -> CAST(total + COALESCE(a, 0) AS DECIMAL(29, 0))) END AS amount,
           CASE WHEN NOT is_reward THEN try_variant_get(doc, :items_path, 'array<variant>') END AS drawn
    FROM (SELECT user_id, array_contains(:reward_types, name) AS is_reward, parse_json(payload) AS doc
          FROM {events}
          WHERE created_at >= :start AND created_at < :end AND array_contains(concat(:reward_types, :draw_types), name))
  )
  WHERE is_reward OR SIZE(drawn) > 0
  GROUP BY user_id, CASE WHEN user_id IS NULL THEN is_reward END
)
"""

ELIGIBILITY_SQL = """
WITH current AS (
  SELECT user_id, max_by(struct(username, created_at), struct(updated_at, username, created_at)) AS row
  FROM {accounts}
  GROUP BY user_id
)
SELECT user_id,
       CASE WHEN row.username IS NULL OR row.username = '' OR array_contains(:placeholder_names, row.username)
            THEN user_id ELSE row.username END AS username
FROM current
WHERE row.created_at < CAST(:created_before AS TIMESTAMP_NTZ)
  AND lower(left(user_id, :prefix_length)) <> :excluded_prefix
"""

# The scoring query with every redelivered event counted once: copies differ only in
# when they were received.
SCORING_ONCE_SQL = SCORING_SQL.replace(
    "{events}", "(SELECT DISTINCT event_id, user_id, created_at, name, payload, platform FROM {events})"
)


def report_from_queries(
    t: ContestTables, rules: ContestRules, prizes: DataFrame, scoring: str = SCORING_SQL, eligibility: str = ELIGIBILITY_SQL
) -> DataFrame:
    """The payout report of a scoring and an eligibility query, both given as text.

    Fails if either result lacks a column that the report needs. Nothing is published.
    """
    args = sql_args(rules)
    scores = t.spark.sql(scoring, args=args, events=t.game_events)
    eligible = t.spark.sql(eligibility, args=args, accounts=t.accounts)
    return custom_scoring(scores, eligible, distinct_ids(t.banned_ids), prizes, rules)


def prize_changes(now: DataFrame, trial: DataFrame) -> DataFrame:
    """Players whose prize differs between two payout reports; one who is missing gets nothing there."""

    def side(report: DataFrame, name: str) -> DataFrame:
        return report.select("user_id", *(F.col(c).alias(f"{c}_{name}") for c in ("rank", "tokens", "usd")))

    both = side(now, "now").join(side(trial, "trial"), "user_id", "full")
    none = F.lit(0).cast("decimal(38,6)")
    both = both.withColumns({c: F.coalesce(c, none) for c in ("tokens_now", "tokens_trial", "usd_now", "usd_trial")})
    changed = both.where("tokens_now != tokens_trial OR usd_now != usd_trial")
    return changed.select("user_id", "rank_now", "rank_trial", "tokens_now", "tokens_trial", "usd_now", "usd_trial")


def sql_args(rules: ContestRules) -> dict:
    """Named parameters of the two queries, taken from ``rules``."""
    if len(rules.amount_paths) != 2:
        raise ValueError("the SQL form reads exactly two amount paths")

    def strings(values):
        return F.array(*(F.lit(v) for v in values)) if values else F.array().cast("array<string>")

    return {
        "start": rules.start,
        "end": rules.end,
        "reward_types": strings(rules.reward_types),
        "draw_types": strings(rules.draw_types),
        "direct_path": rules.amount_paths[0],
        "nested_path": rules.amount_paths[1],
        "items_path": rules.items_path,
        "item_path": f"$.{rules.item_field}",
        "item_value": rules.item_value,
        "bonus_step": rules.bonus_step,
        "placeholder_names": strings(rules.placeholder_names),
        "created_before": rules.created_before.strftime("%Y-%m-%d %H:%M:%S.%f"),
        "prefix_length": len(rules.excluded_prefix),
        "excluded_prefix": rules.excluded_prefix.lower(),
    }
