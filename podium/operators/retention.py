"""Who comes back, and how many different players a range of days had."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.sources.sinks import Publication

# Binary logarithm of a summary's size; estimates are within 3 % nearly always.
SKETCH_SIZE = 14


def _played(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    return rows.select("user_id", F.to_date("created_at").alias("day"))


def retention_by_cohort(events: DataFrame) -> DataFrame:
    """Players by the day they first played, and how many played again so many days later.

    Days are gathered to one set a player, in every task before the shuffle, so a
    player has at most one entry for each day of the log.
    """
    players = _played(events).groupBy("user_id").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days"))
    seen = players.select("first_day", F.explode("days").alias("day"))
    later = F.date_diff("day", "first_day").alias("days_later")
    returned = seen.groupBy("first_day", later).agg(F.count(F.lit(1)).alias("returned"))
    # Everybody is there on their first day. There is one row for each pair of days.
    size = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_day"))
    return returned.withColumn("players", size).select(
        "first_day", "days_later", "players", "returned", (F.col("returned") / F.col("players")).alias("rate")
    )


def _stored_days(store: Publication) -> dict[str, str]:
    last = store.committed().orderBy(F.desc("version")).first()
    return json.loads(last["facts"])["days"] if last else {}


def _stored_sketches(store: Publication, days: dict[str, str]) -> DataFrame:
    """The current summary of each day, from the version that holds it."""
    empty = store.spark.createDataFrame([], "day date, players binary")
    parts = [
        store.spark.read.schema(empty.schema).parquet(store.folder(v, "days")).where(F.col("day").isin([d for d, held in days.items() if held == v]))
        for v in sorted(set(days.values()))
    ]
    return reduce(DataFrame.unionByName, parts, empty)


def summarize_players(store: Publication, events: DataFrame) -> list[str]:
    """Adds events to the stored summaries of their days and returns these days.

    A summary holds a player once, however often they are added, so events may be
    handed in again. Other days' summaries stay as they are.
    """
    version, before = store.new_version(), _stored_days(store)
    new = _played(events).groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("players"))
    new.write.parquet(store.folder(version, "arrived"))
    new = store.spark.read.schema("day date, players binary").parquet(store.folder(version, "arrived"))
    changed = sorted(str(r["day"]) for r in new.select("day").collect())
    if changed:
        old = _stored_sketches(store, {day: v for day, v in before.items() if day in changed})
        merged = new.unionByName(old).groupBy("day").agg(F.hll_union_agg("players").alias("players"))
        merged.write.parquet(store.folder(version, "days"))
        store.commit(version, days=before | dict.fromkeys(changed, version))
    return changed


def players_by_range(store: Publication) -> DataFrame:
    """The estimated number of different players of every range of days, from summaries alone."""
    days = _stored_sketches(store, _stored_days(store))
    ranges = days.select(F.col("day").alias("first_day")).join(days, F.col("first_day") <= F.col("day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = ranges.withColumn("merged", F.hll_union_agg("players").over(so_far))
    return merged.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate("merged").cast("double").alias("players"))
