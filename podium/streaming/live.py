"""Live contest views over the event log as a stream.

The event log is read with Structured Streaming. Per-player metrics are a
streaming aggregation without a watermark: a row that arrives days late still
lands in its player's running sums, because lateness never drops a row (the
window is decided by ``created_at``, not by arrival). The aggregation's state
lives in the checkpoint, so a restarted query resumes from the last committed
batch without losing or counting a row twice.

Each micro-batch adds the rows of its changed keys to a keyed table
(``podium.streaming.changes``), which takes every batch exactly once. The live
leaderboard is made from that table after every batch and published whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from podium.operators import eligibility
from podium.operators.audit import event_counts_by_hour
from podium.operators.scoring import metric_sums, null_side, score_event_rows, scores_from_sums
from podium.plans import contest
from podium.rules import DEFAULT_RULES, ContestRules
from podium.session import configure, new_run_dir
from podium.sources.sinks import Publication
from podium.sources.tables import GAME_EVENTS_SCHEMA, ContestTables
from podium.streaming.changes import apply_batches, current_rows, is_applied

SCORE_KEYS = ("user_id", "null_side")
COUNT_KEYS = ("hour", "name")
# State kept in RocksDB on local disk, with snapshots in the checkpoint, rather
# than on the JVM heap: per-player state grows with the number of players.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_disk_state(spark: SparkSession) -> None:
    """Chooses the RocksDB state store unless the session already picked one.

    A query keeps the provider it started with, so this only affects new checkpoints.
    """
    current = spark.conf.get(STATE_STORE_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, STATE_STORE)


def event_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, below: bool = True
) -> DataFrame:
    """The event log as a stream of the Parquet files in the folders that ``path`` names, oldest first.

    Files in folders below them belong to the stream too, unless ``below`` is false.
    """
    reader = spark.readStream.schema(GAME_EVENTS_SCHEMA)
    if below:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def player_metrics(events: DataFrame, rules: ContestRules) -> DataFrame:
    """Running per-player sums and flags; the same grouping as the batch raw scores."""
    return score_event_rows(events, rules).groupBy("user_id", null_side()).agg(*metric_sums())


def scores_from_metrics(metrics: DataFrame, rules: ContestRules) -> DataFrame:
    """Raw score rows from the per-player metrics table."""
    return scores_from_sums(metrics, rules)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def start_live_scores(
    events: DataFrame,
    scores_table: Publication,
    checkpoint: str,
    rules: ContestRules = DEFAULT_RULES,
    board: tuple[Publication, DataFrame, DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the per-player score stream; with ``board`` it also republishes the leaderboard.

    ``board`` is ``(leaderboard_table, accounts, banned_ids)``; accounts and bans
    are static tables joined to the upserted scores after every batch.
    """
    after = None
    if board is not None:
        board_table, accounts, banned_ids = board
        # Accounts and bans are static for the stream: written once here, read by every batch.
        static = f"{board_table.root}/_static/{board_table.new_version()}"
        eligible = _written(eligibility.eligible_accounts(accounts, rules), f"{static}/eligible.parquet")
        banned = _written(eligibility.distinct_ids(banned_ids), f"{static}/banned.parquet")

        def after(batch_id: int) -> None:
            if is_applied(board_table, batch_id):
                return
            scores = scores_from_metrics(current_rows(scores_table), rules)
            version = f"{batch_id:012d}-{board_table.new_version()}"
            _written(contest.leaderboard_from_scores(scores, eligible, banned, rules), board_table.folder(version))
            board_table.commit(version)

    use_disk_state(events.sparkSession)
    writer = (
        player_metrics(events, rules)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply_batches(scores_table, SCORE_KEYS, after))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_live_event_counts(
    events: DataFrame, counts_table: Publication, checkpoint: str, rules: ContestRules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream of scoring-event counts per UTC hour and type."""
    use_disk_state(events.sparkSession)
    writer = (
        event_counts_by_hour(events, rules)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply_batches(counts_table, COUNT_KEYS))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def table_stream(t: ContestTables) -> DataFrame:
    """The stored event log as a stream."""
    # A stream's path must be a folder or a pattern; this pattern matches the table
    # alone, whether it is one file or a folder of part files.
    return event_stream(t.spark, t.path("game_events")[:-1] + "[t]", below=False)


def live_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the whole event log through the live scores and returns the final scores."""
    configure(spark)
    t = ContestTables(spark, tables_dir)
    root = new_run_dir(spark, "live_scores")
    table = Publication(spark, f"{root}/metrics")
    start_live_scores(table_stream(t), table, f"{root}/checkpoint").awaitTermination()
    current = current_rows(table)
    if current is None:
        return spark.createDataFrame([], "user_id string, score decimal(38,2), points decimal(29,0), bonus_items bigint")
    return scores_from_metrics(current, DEFAULT_RULES)


def live_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the event log through the live leaderboard and returns the last published one."""
    configure(spark)
    t = ContestTables(spark, tables_dir)
    root = new_run_dir(spark, "live_leaderboard")
    scores_table = Publication(spark, f"{root}/metrics")
    board_table = Publication(spark, f"{root}/leaderboard")
    query = start_live_scores(
        table_stream(t), scores_table, f"{root}/checkpoint", board=(board_table, t.accounts, t.banned_ids)
    )
    query.awaitTermination()
    current = board_table.read_latest()
    if current is None:
        schema = "position int, username string, score decimal(38,2), points decimal(29,0), bonus_items bigint, user_id string"
        return spark.createDataFrame([], schema)
    return current.select(*contest.LEADERBOARD_COLUMNS)


def live_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the event log through the hourly counts and returns the final counts."""
    configure(spark)
    t = ContestTables(spark, tables_dir)
    root = new_run_dir(spark, "live_event_counts")
    table = Publication(spark, f"{root}/counts")
    start_live_event_counts(table_stream(t), table, f"{root}/checkpoint").awaitTermination()
    current = current_rows(table)
    if current is None:
        return spark.createDataFrame([], "hour timestamp, name string, events bigint")
    return current.select("hour", "name", "events")
