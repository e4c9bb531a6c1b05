"""Contest scores kept up to date as the event log arrives in deliveries.

Each player's sums of one UTC day are stored. A delivery is scored alone; its sums are
then added to those of the days it touches, and only these days are written again. The
scores are made from what is stored, so the log is never read twice.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.scoring import metric_sums, score_event_rows, scores_from_sums, split_null_group
from podium.rules import ContestRules
from podium.sources.sinks import Publication

# The sums that ``metric_sums`` makes, as they are stored, and how two of them become one.
SUMS = {"points_sum": "decimal(38,0)", "bonus_sum": "bigint", "has_reward": "boolean", "has_items": "boolean"}
STORED_SCHEMA = "day string, user_id string, " + ", ".join(f"{name} {kind}" for name, kind in SUMS.items())


def _merged(sums: DataFrame, *keys: str) -> DataFrame:
    """Sums of the same keys added up; a metric that no row has stays null."""
    added = [(F.sum(n) if n.endswith("_sum") else F.max(n)).cast(kind).alias(n) for n, kind in SUMS.items()]
    return sums.groupBy(*keys).agg(*added)


def stored_days(store: Publication) -> dict[str, str]:
    """The version that holds each day's sums, as last committed."""
    last = store.committed().orderBy(F.desc("version")).first()
    return json.loads(last["facts"])["days"] if last else {}


def stored_sums(store: Publication, days: dict[str, str]) -> DataFrame:
    """One row for each player of each of the days; players without an id are one."""
    parts = [
        store.spark.read.schema(STORED_SCHEMA).option("basePath", store.folder(version, "sums")).parquet(
            *(store.folder(version, f"sums/day={day}") for day, held in days.items() if held == version)
        )
        for version in sorted(set(days.values()))
    ]
    return reduce(DataFrame.unionByName, parts) if parts else store.spark.createDataFrame([], STORED_SCHEMA)


def add_delivery(store: Publication, name: str, events: DataFrame, rules: ContestRules) -> list[str]:
    """Adds the events of the delivery called ``name`` and returns the days it changed.

    A delivery whose name is known has been added before and changes nothing, and
    neither does one without counted events. Repeated rows count each time. A bad
    payload, amount or rarity fails the call and leaves the stored sums as they were,
    since nothing is read before its commit.
    """
    known = F.get_json_object("facts", "$.delivery") == name
    if not store.committed().where(known).isEmpty():
        return []
    version, before = store.new_version(), stored_days(store)
    rows = score_event_rows(events, rules, keep=("created_at",)).withColumn("day", F.to_date("created_at").cast("string"))
    rows.groupBy("day", "user_id").agg(*metric_sums()).write.parquet(store.folder(version, "delivered"))
    delivered = store.spark.read.parquet(store.folder(version, "delivered"))
    # At most one value for each day of the contest.
    changed = sorted(r["day"] for r in delivered.select("day").distinct().collect())
    if changed:
        old = stored_sums(store, {day: v for day, v in before.items() if day in changed})
        sums = _merged(old.unionByName(delivered.select(*old.columns)), "day", "user_id")
        sums.write.partitionBy("day").parquet(store.folder(version, "sums"))
        store.commit(version, delivery=name, days=before | dict.fromkeys(changed, version))
    return changed


def current_scores(store: Publication, rules: ContestRules) -> DataFrame:
    """The raw scores of everything delivered so far."""
    sums = _merged(stored_sums(store, stored_days(store)), "user_id")
    return scores_from_sums(split_null_group(sums), rules)
