"""How many points are still to arrive when a contest ends."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.scoring import POINTS_TYPE, filter_event_types, score_event_rows
from podium.rules import ContestRules


def _minutes(later: Column, earlier: Column) -> Column:
    return F.greatest(F.lit(0), F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000))).cast("int")


def arrived_shares(events: DataFrame, as_of: datetime) -> DataFrame:
    """``age`` in minutes and ``share``, the part of events that arrives within that time.

    Only events received before ``as_of`` are read, so long delays are seen only for old
    events. Each delay is therefore compared with the events that are old enough to
    show it: the share that arrives within a time is the product, over all longer
    delays, of the part that did not need that long. Events are first counted by
    minute, so what is put in order has a row for each minute of the log at most.
    """
    now = F.lit(as_of)
    seen = events.where((F.col("received_at") < now) & (F.col("created_at") < now))
    delay, age = _minutes(F.col("received_at"), F.col("created_at")), _minutes(now, F.col("created_at"))
    marks = F.array(
        F.struct(delay.alias("minute"), F.lit(1).alias("arrived"), F.lit(0).alias("young")),
        F.struct(age.alias("minute"), F.lit(0).alias("arrived"), F.lit(1).alias("young")),
    )
    minutes = seen.select(F.inline(marks)).groupBy("minute").agg(F.sum("arrived").alias("arrived"), F.sum("young").alias("young"))
    upto = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("minute").rowsBetween(1, Window.unboundedFollowing)
    old_enough = F.sum("arrived").over(upto) - F.coalesce(F.sum("young").over(before), F.lit(0))
    # One more in the denominator keeps the share above 0 where few events are old enough.
    shorter = minutes.select("minute", F.log1p(-F.col("arrived") / (old_enough + 1)).alias("shorter"))
    return shorter.select(F.col("minute").alias("age"), F.exp(F.coalesce(F.sum("shorter").over(after), F.lit(0.0))).alias("share"))


def lateness_forecast(events: DataFrame, rules: ContestRules, as_of: datetime) -> DataFrame:
    """Points of each day received before ``as_of``, received later, and expected to be late.

    What has arrived of the events of each minute is scaled up by the share that is
    usually there after that time. Later rows serve only to check the forecast.
    """
    now = F.lit(as_of)
    rewards = score_event_rows(filter_event_types(events, rules.reward_types), rules, keep=("created_at", "received_at"))
    received = F.col("received_at") < now
    by_minute = rewards.groupBy(F.to_date("created_at").alias("day"), _minutes(now, F.col("created_at")).alias("age")).agg(
        F.sum(F.when(received, F.col("points"))).alias("received"), F.sum(F.when(~received, F.col("points"))).alias("late")
    )
    shares = arrived_shares(filter_event_types(events, rules.reward_types), as_of)
    missing = F.col("received").cast("double") * (1 / F.col("share") - 1)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(POINTS_TYPE)

    return by_minute.join(shares, "age", "left").groupBy("day").agg(
        total("received").alias("points_received"), total("late").alias("points_late"),
        F.coalesce(F.sum(missing), F.lit(0.0)).alias("points_forecast"),
    )
