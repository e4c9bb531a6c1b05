"""Players' sessions, followed while events stream in.

A session is a run of one player's events whose neighbours are at most ``GAP_SECONDS``
apart. Sessions are intervals, and the intervals of a batch merge with stored ones as
events do. So a late event needs no old events to lengthen a session or to join two,
and no event comes too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.session import configure, new_run_dir
from podium.sources.sinks import Publication
from podium.sources.tables import ContestTables
from podium.streaming.changes import apply_batch, current_rows, is_applied
from podium.streaming.live import table_stream

GAP_SECONDS = 30 * 60
SCHEMA = "user_id string, started_at timestamp, ended_at timestamp, events bigint"


def play_slots(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """First and last event (microseconds) and number of events per player and slot of ``gap_seconds``.

    Events of one slot always belong to one session, so slots are all that sessions
    need, and a player has no more of them than the log is long.
    """
    at = F.unix_micros("created_at")
    slot = F.floor(at / F.lit(gap_seconds * 1_000_000)).alias("slot")
    played = events.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    return played.groupBy("user_id", slot).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("events")
    ).drop("slot")


def merge_sessions(parts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Joins a player's intervals that overlap or lie at most ``gap_seconds`` apart."""
    order = Window.partitionBy("user_id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") - reached > gap_seconds * 1_000_000, F.lit(True)).cast("int")
    numbered = parts.withColumn("starts", starts).withColumn("session", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events")
    ).drop("session")


def start_live_sessions(
    events: DataFrame, table: Publication, checkpoint: str, gap_seconds: int = GAP_SECONDS, available_now: bool = True
) -> StreamingQuery:
    """Starts the stream that keeps ``table`` current; ``current_sessions`` reads it at any time.

    Each batch corrects the sessions of the players it has events of. A restarted
    stream goes on after the last batch, and a batch that was applied is not applied again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if is_applied(table, batch_id):
            return
        arrived = play_slots(batch, gap_seconds).persist()
        before = current_rows(table)
        if before is not None:
            known = before.join(arrived.select("user_id").distinct(), "user_id", "left_semi")
            apply_batch(table, merge_sessions(arrived.unionByName(known), gap_seconds), ("user_id",), batch_id)
        else:
            apply_batch(table, merge_sessions(arrived, gap_seconds), ("user_id",), batch_id)
        arrived.unpersist()

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_sessions(table: Publication) -> DataFrame:
    """All sessions as known now: player, first and last event, number of events."""
    rows = current_rows(table)
    if rows is None:
        return table.spark.createDataFrame([], SCHEMA)
    return rows.select(
        "user_id", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "events"
    )


def live_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the whole event log through the live sessions and returns the final ones."""
    configure(spark)
    root = new_run_dir(spark, "live_sessions")
    table = Publication(spark, f"{root}/sessions")
    start_live_sessions(table_stream(ContestTables(spark, tables_dir)), table, f"{root}/checkpoint").awaitTermination()
    return current_sessions(table)
