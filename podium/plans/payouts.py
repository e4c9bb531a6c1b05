"""Checks on a payout: how each winner's score came about, and what later facts change."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.eligibility import distinct_ids, eligible_accounts
from podium.operators.scoring import boosted_score, raw_scores_before_and_after, score_event_rows
from podium.plans.contest import leaderboard_from_scores, payout_report
from podium.rules import ContestRules
from podium.session import shared_dir


def score_statement(events: DataFrame, report: DataFrame, rules: ContestRules) -> DataFrame:
    """Every counted event of every prize winner, with the player's totals up to then.

    Events at the same instant show the same totals. Totals are summed per hour first
    and then within each hour, so a winner with a large part of the log is spread
    over many tasks.
    """
    # At most one row for each paid rank.
    winners = F.broadcast(report.where((F.col("tokens") != 0) | (F.col("usd") != 0)).select("user_id", "rank"))
    shared_dir(events.sparkSession)
    rows = score_event_rows(events, rules, keep=("created_at", "name")).join(winners, "user_id").select(
        "user_id", "rank", "event_id", "created_at", "name",
        F.coalesce("points", F.lit(0)).cast("decimal(20,0)").alias("points"),
        F.coalesce("bonus", F.lit(0)).cast("bigint").alias("bonus_items"),
        F.date_trunc("hour", "created_at").alias("hour"),
    ).checkpoint(eager=True)
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("user_id", "hour").agg(F.sum("points").alias("p"), F.sum("bonus_items").alias("b"))
    hours = hours.select("user_id", "hour", F.sum("p").over(earlier).alias("p"), F.sum("b").over(earlier).alias("b"))
    within = Window.partitionBy("user_id", "hour").orderBy("created_at").rangeBetween(Window.unboundedPreceding, 0)

    def so_far(before: str, column: str, kind: str):
        return (F.coalesce(before, F.lit(0)) + F.sum(column).over(within)).cast(kind)

    totals = rows.join(hours, ["user_id", "hour"]).select(
        *(F.col(c).alias(f"event_{c}" if c in ("points", "bonus_items") else c) for c in rows.columns if c != "hour"),
        so_far("p", "points", "decimal(29,0)").alias("points"), so_far("b", "bonus_items", "bigint").alias("bonus_items"),
    )
    return boosted_score(totals, rules).select(
        "user_id", "rank", "event_id", "created_at", "name",
        F.col("event_points").alias("points"), F.col("event_bonus_items").alias("bonus_items"),
        F.col("points").alias("points_so_far"), F.col("bonus_items").alias("bonus_items_so_far"),
        F.col("score").alias("score_so_far"),
    )


def payout_corrections(
    events: DataFrame, accounts: DataFrame, banned_ids: DataFrame, prizes: DataFrame, rules: ContestRules, as_of: datetime
) -> DataFrame:
    """What players are owed, or must return, once events and bans after ``as_of`` count.

    Compares the payout from what was known at ``as_of`` with the one from all rows.
    Only players whose prize differs are listed; one missing from a payout has no rank
    and no prize there.
    """
    early, full = raw_scores_before_and_after(events, rules, as_of)
    eligible = eligible_accounts(accounts, rules)
    known = banned_ids.where(F.col("added_at").isNull() | (F.col("added_at") < F.lit(as_of)))

    def paid(scores: DataFrame, bans: DataFrame, name: str) -> DataFrame:
        report = payout_report(leaderboard_from_scores(scores, eligible, distinct_ids(bans), rules), prizes, rules)
        return report.select("user_id", *(F.col(c).alias(f"{c}_{name}") for c in ("rank", "tokens", "usd")))

    both = paid(early, known, "paid").join(paid(full, banned_ids, "final"), "user_id", "full")
    both = both.fillna(0, ["tokens_paid", "tokens_final", "usd_paid", "usd_final"])
    due = lambda c: (F.col(f"{c}_final") - F.col(f"{c}_paid")).cast("decimal(38,6)").alias(f"{c}_due")
    return both.select(
        "user_id", "rank_paid", "rank_final", "tokens_paid", "tokens_final", due("tokens"), "usd_paid", "usd_final", due("usd")
    ).where((F.col("tokens_due") != 0) | (F.col("usd_due") != 0))
