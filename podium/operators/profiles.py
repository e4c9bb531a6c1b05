"""Player profiles: activity, account and ban status of everyone in the event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.eligibility import current_accounts

MICROS = 1_000_000
# Events of one player at most this many seconds apart belong to one stretch.
STRETCH_GAP = 30 * 60


def _whole_seconds(micros: Column) -> Column:
    return F.floor(micros / F.lit(MICROS)).cast("bigint")


def activity(events: DataFrame) -> DataFrame:
    """Per player: events, active days, the longest stretch of play and the first event.

    Events are first reduced to half-hour slots. Events of one slot always belong to
    one stretch, so a slot's first and last time are all that stretches need, and a
    player has no more rows than the log has half hours, however many events they have.
    """
    at = F.unix_micros("created_at")
    slot = F.floor(at / F.lit(STRETCH_GAP * MICROS)).alias("slot")
    slots = events.where(F.col("user_id").isNotNull()).groupBy("user_id", slot).agg(
        F.count(F.lit(1)).alias("n"), F.min(at).alias("first"), F.max(at).alias("last")
    )
    by_time = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_time) > STRETCH_GAP * MICROS, F.lit(False))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("stretch", F.sum("starts").over(by_time))
    day = F.floor(F.col("slot") / F.lit(86_400 // STRETCH_GAP))
    # The slot of events without a time sorts first; its stretch has no length of its own.
    stretches = numbered.withColumn("day", day).groupBy("user_id", "stretch").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"), F.collect_set("day").alias("days")
    )
    return stretches.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("days")))).cast("bigint").alias("active_days"),
        _whole_seconds(F.max(F.col("last") - F.col("first"))).alias("longest_stretch_s"),
        F.min("first").alias("first_event"),
    )


def player_profiles(events: DataFrame, accounts: DataFrame, banned: DataFrame) -> DataFrame:
    """One row per player of the event log, for telling people from bots.

    ``account_age_s`` is the account's age at the player's first event, below zero for
    an account made later. Times are whole seconds, rounded down, and null where a
    time they need is missing.
    """
    names = accounts.groupBy("user_id").agg(F.count_distinct("username").alias("names"))
    known = current_accounts(accounts).select("user_id", F.col("created_at").cast("timestamp").alias("made"))
    known = known.join(names, "user_id").withColumn("has_account", F.lit(True))
    flags = banned.select("user_id", F.lit(True).alias("banned"))
    rows = activity(events).join(known, "user_id", "left").join(flags, "user_id", "left")
    return rows.select(
        "user_id", "events", "active_days", "longest_stretch_s",
        F.coalesce("has_account", F.lit(False)).alias("has_account"),
        F.coalesce("names", F.lit(0)).cast("bigint").alias("usernames"),
        _whole_seconds(F.col("first_event") - F.unix_micros("made")).alias("account_age_s"),
        F.coalesce("banned", F.lit(False)).alias("banned"),
    )
