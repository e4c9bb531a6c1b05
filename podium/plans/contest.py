"""The contest pipeline: raw scores, published leaderboard, payout report.

Each function takes DataFrames and a ``ContestRules`` and returns a lazy
DataFrame, so callers can swap any input (another scoring query, another
account source) and Spark plans the whole chain at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.eligibility import distinct_ids, drop_blocked, eligible_accounts, exclusion_reasons
from podium.operators.ranking import assign_rank, attach_prizes, cut_order, display_order, top_n
from podium.operators.scoring import RAW_SCORE_COLUMNS, raw_scores, raw_scores_by_day
from podium.rules import ContestRules

LEADERBOARD_COLUMNS = ("position", "username", "score", "points", "bonus_items", "user_id")
PAYOUT_COLUMNS = ("rank", "user_id", "username", "score", "points", "bonus_items", "tokens", "usd")
PUBLISHED_HEADER = ("username", "score", "points", "bonus_items", "userId")


def require_columns(df: DataFrame, names: tuple[str, ...] | list[str]) -> DataFrame:
    """Selects ``names`` by exact name, in order; fails naming any that is missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}; found {', '.join(df.columns)}")
    return df.select(*names)


def leaderboard_from_scores(
    scores: DataFrame, eligible: DataFrame, banned: DataFrame, rules: ContestRules
) -> DataFrame:
    """Top ``rules.top_n`` eligible, unbanned score rows with display names.

    ``eligible`` holds one row per eligible id with its display name, so the inner
    join both filters and names without multiplying rows. Exclusion comes before
    the cut: a banned leader frees a place for the next player.
    """
    scores = require_columns(scores, RAW_SCORE_COLUMNS)
    eligible = require_columns(eligible, ("user_id", "username"))
    kept = drop_blocked(scores.join(eligible, "user_id", "inner"), banned)
    return top_n(kept, rules.top_n).select(*LEADERBOARD_COLUMNS)


def leaderboard_from_labels(labelled: DataFrame, rules: ContestRules) -> DataFrame:
    """Top ``rules.top_n`` of score rows already labelled by ``label_scores``."""
    return top_n(labelled.where(F.col("status") == "kept"), rules.top_n).select(*LEADERBOARD_COLUMNS)


def contest_leaderboard(
    events: DataFrame, accounts: DataFrame, banned_ids: DataFrame, rules: ContestRules
) -> DataFrame:
    return leaderboard_from_scores(
        raw_scores(events, rules), eligible_accounts(accounts, rules), distinct_ids(banned_ids), rules
    )


def payout_report(board: DataFrame, prizes: DataFrame, rules: ContestRules) -> DataFrame:
    """Display ranks with the name tie-break, and each rank's prize."""
    ranked = assign_rank(display_order(board, rules.display_n))
    return attach_prizes(ranked, prizes, rules.paid_ranks).select(*PAYOUT_COLUMNS)


def exclusions(events: DataFrame, accounts: DataFrame, banned_ids: DataFrame, rules: ContestRules) -> DataFrame:
    """Every raw score row with its status: kept, ineligible or blocked."""
    return exclusion_reasons(raw_scores(events, rules), eligible_accounts(accounts, rules), distinct_ids(banned_ids))


def published_projection(board: DataFrame) -> DataFrame:
    """The five published columns, in file order, with the id as text."""
    return board.select(
        "username", "score", "points", "bonus_items", F.col("user_id").cast("string").alias("userId")
    )


def custom_scoring(
    scores: DataFrame, eligible: DataFrame, banned: DataFrame, prizes: DataFrame, rules: ContestRules
) -> DataFrame:
    """Runs the leaderboard and report steps on any scoring and eligibility results.

    ``scores`` needs ``user_id, score, points, bonus_items`` and ``eligible`` needs
    ``user_id, username``, one row per id; extra columns are ignored. Either can
    come from ``spark.sql`` over registered views.
    """
    board = leaderboard_from_scores(scores, eligible, banned, rules)
    return payout_report(board, prizes, rules)


DAILY_COLUMNS = ("day", "position", "user_id", "username", "score", "points", "bonus_items")


def daily_standings(events: DataFrame, accounts: DataFrame, banned_ids: DataFrame, rules: ContestRules) -> DataFrame:
    """The published leaderboard as it stood at the end of each contest day.

    Same rules as the leaderboard: eligible and unbanned players, cut by score
    with the id as final tie-break, the first ``top_n`` per day. The per-day cut
    is a row-number filter, which Spark plans as a partial top-k in every task
    before the shuffle by day, so no day's full player list meets in one task.
    """
    spark = events.sparkSession
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(spark.conf.get(key, "1000")) < rules.top_n:
        spark.conf.set(key, str(rules.top_n))  # lets the planner keep the partial top-k per task
    scores = raw_scores_by_day(events, rules)
    kept = drop_blocked(scores.join(eligible_accounts(accounts, rules), "user_id", "inner"), distinct_ids(banned_ids))
    position = F.row_number().over(Window.partitionBy("day").orderBy(*cut_order()))
    return kept.withColumn("position", position).where(F.col("position") <= rules.top_n).select(*DAILY_COLUMNS)
