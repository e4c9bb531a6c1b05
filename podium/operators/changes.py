"""When a player's hourly points changed most, as after an account is sold or scripted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.scoring import filter_event_types, score_event_rows
from podium.rules import ContestRules

EXACT = "decimal(38,0)"
# The greatest strength that 99 of 100 steady players stay below.
STRENGTH = 1.63


def score_change_points(events: DataFrame, rules: ContestRules) -> DataFrame:
    """One row a player: the hour from which their mean points differ most, and by how much.

    A player's points are summed by hour of the contest first, hours without events as
    0. The change is where the running sum is farthest from that of a steady player
    with the same total, compared in whole numbers, the earliest on ties. ``strength``
    is that distance over the standard deviation times the root of the hours. Players
    with the same points in every hour have no row.
    """
    hours = int((rules.end - rules.start).total_seconds()) // 3600
    rewards = score_event_rows(filter_event_types(events, rules.reward_types), rules, keep=("created_at",))
    since = F.unix_micros("created_at") - F.lit(int(rules.start.timestamp()) * 1_000_000)
    hour = F.floor(since / F.lit(3_600_000_000)).cast("int").alias("hour")
    hourly = rewards.where(F.col("user_id").isNotNull()).groupBy("user_id", hour).agg(F.sum("points").cast(EXACT).alias("points"))
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "points"))).alias("by_hour")
    players = hourly.groupBy("user_id").agg(by_hour, F.sum("points").cast(EXACT).alias("total"))
    zero = F.lit(0).cast(EXACT)
    points = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda h: F.coalesce(F.try_element_at("by_hour", h), zero))
    players = players.select("user_id", "total", points.alias("x")).where(F.array_min("x") != F.array_max("x"))

    def state(total, hour, far, at, before):
        parts = {"total": total.cast(EXACT), "hour": hour.cast("int"), "far": far.cast(EXACT), "at": at.cast("int"), "before": before.cast(EXACT)}
        return F.struct(*(c.alias(name) for name, c in parts.items()))

    def step(s, x):
        total, k = (s["total"] + x).cast(EXACT), s["hour"] + 1
        far = F.abs(total * F.lit(hours) - F.col("total") * k).cast(EXACT)
        return F.when(far > s["far"], state(total, k, far, k, total)).otherwise(state(total, k, s["far"], s["at"], s["before"]))

    start = state(*(F.lit(v) for v in (0, 0, -1, 0, 0)))
    mean = F.col("total").cast("double") / hours
    squares = F.aggregate("x", F.lit(0.0), lambda s, x: s + F.pow(x.cast("double") - mean, F.lit(2.0)))
    found = players.select("user_id", "total", F.aggregate(F.slice("x", 1, hours - 1), start, step).alias("s"), F.sqrt(squares / hours).alias("spread"))
    at, before = F.col("s.at"), F.col("s.before").cast("double")
    strength = F.col("s.far").cast("double") / hours / (F.lit(float(hours) ** 0.5) * F.col("spread"))
    return found.select(
        "user_id", F.timestamp_micros(F.lit(int(rules.start.timestamp()) * 1_000_000) + at.cast("long") * 3_600_000_000).alias("changed_at"),
        (before / at).alias("points_before"), ((F.col("total") - F.col("s.before")).cast("double") / (hours - at)).alias("points_after"),
        strength.alias("strength"), (strength > STRENGTH).alias("flagged"),
    )
