"""The event log filed by UTC day, so that a contest run reads only the days of its window.

Each filing writes only the days whose rows changed, into a new version, and then
commits which version holds which day. A filing that fails half way is never read,
and filing the same log again writes nothing.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.rules import ContestRules
from podium.sources.sinks import Publication
from podium.sources.tables import GAME_EVENTS_SCHEMA, prune_to_window

# The folder name and key of events without a time.
NO_DAY = "none"
STORED_SCHEMA = T.StructType([*GAME_EVENTS_SCHEMA, T.StructField("v", T.StringType()), T.StructField("filed", T.StringType())])


def _filed_days(archive: Publication) -> dict[str, list[str]]:
    """Version and checksum of each day, as last committed."""
    last = archive.committed().orderBy(F.desc("version")).first()
    return json.loads(last["facts"])["days"] if last else {}


def file_events(archive: Publication, events: DataFrame) -> None:
    """Brings the archive to the state of ``events``, repeated rows included.

    Only one checksum a day reaches the driver.
    """
    rows = events.select(*GAME_EVENTS_SCHEMA.names)
    rows = rows.withColumn("filed", F.coalesce(F.to_date("created_at").cast("string"), F.lit(NO_DAY)))
    content = F.sum(F.xxhash64(*GAME_EVENTS_SCHEMA.names).cast("decimal(20,0)"))
    sums = rows.groupBy("filed").agg(F.concat_ws("/", F.count(F.lit(1)), content).alias("checksum")).collect()
    before, version = _filed_days(archive), archive.new_version()
    days = {r["filed"]: before.get(r["filed"], [None, None]) for r in sums}
    changed = {r["filed"]: [version, r["checksum"]] for r in sums if days[r["filed"]][1] != r["checksum"]}
    if changed:
        rows.where(F.col("filed").isin(list(changed))).write.partitionBy("filed").parquet(archive.folder(version))
    if changed or days.keys() != before.keys():
        archive.commit(version, days=days | changed)


def filed_events(archive: Publication, rules: ContestRules | None = None) -> DataFrame:
    """The archived events and their ``day``; with ``rules``, only the days of the scoring window are read."""
    versions: dict[str, list[str]] = {}
    for day, (version, _) in _filed_days(archive).items():
        versions.setdefault(version, []).append(day)
    if not versions:
        return archive.spark.createDataFrame([], GAME_EVENTS_SCHEMA).withColumn("day", F.lit(None).cast("date"))
    current = reduce(lambda a, b: a | b, ((F.col("v") == v) & F.col("filed").isin(days) for v, days in versions.items()))
    stored = archive.spark.read.schema(STORED_SCHEMA).parquet(archive.root).where(current)
    day = F.when(F.col("filed") != NO_DAY, F.col("filed")).cast("date")
    stored = stored.select(*GAME_EVENTS_SCHEMA.names, day.alias("day"))
    return stored if rules is None else prune_to_window(stored, rules, "day")


def day_report(filed: DataFrame) -> DataFrame:
    """Per day: events, players, and when the last of its events arrived."""
    return filed.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("players"),
        F.max("received_at").alias("last_received"),
    )
