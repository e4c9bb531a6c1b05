"""Scans of the contest tables, each with an explicit schema.

Reading with a declared schema means no inference pass over the files, and a
column that changes type upstream fails the scan instead of changing results.
Column pruning and filter pushdown reach the Parquet reader because every
operator is a plain projection or predicate on these columns.
"""

from __future__ import annotations

import logging
from datetime import timezone
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)
UTC = timezone.utc

GAME_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampType()),
])

BANNED_IDS_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("userid", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

PRIZE_SCHEDULE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("place", T.StringType()),
    T.StructField("tokens", T.StringType()),
    T.StructField("usd", T.StringType()),
])

UPLOAD_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

class MissingColumns(ValueError):
    """A stored table lacks columns its schema declares."""


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, required: tuple[str, ...] | None = None
) -> DataFrame:
    """The table at ``path`` read with ``schema``; fails naming any required column it lacks.

    All columns are required unless ``required`` names some; others that the files
    lack read as nulls. The
    check reads the stored schema from file footers, not the data.
    """
    stored = set(spark.read.parquet(path).columns)
    missing = [name for name in required or schema.names if name not in stored]
    if missing:
        raise MissingColumns(f"{path} lacks column(s): {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def scan_events(spark: SparkSession, path: str) -> DataFrame:
    """The game event log: every row, nothing parsed or filtered."""
    return read_table(spark, path, GAME_EVENTS_SCHEMA)


def scan_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Account export rows, repeats included; ``created_at`` stays zoneless."""
    return read_table(spark, path, ACCOUNTS_SCHEMA)


def scan_banned_ids(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, BANNED_IDS_SCHEMA)


def scan_prize_rows(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PRIZE_SCHEDULE_SCHEMA)


def scan_uploads(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, UPLOAD_FILES_SCHEMA)


def prune_to_window(events: DataFrame, rules, date_column: str) -> DataFrame:
    """Adds the date-range filter implied by the scoring window on a date partition column.

    For an event log stored partitioned by the UTC date of ``created_at``, this
    lets the scan skip every partition outside the window; the rows kept are the
    same, since the window filter implies the date range.
    """
    from pyspark.sql import functions as F

    first, last = rules.start.astimezone(UTC).date(), rules.end.astimezone(UTC).date()
    return events.where((F.col(date_column) >= F.lit(first)) & (F.col(date_column) <= F.lit(last)))


def read_optional(
    spark: SparkSession, path: str, schema: T.StructType, strict: bool = False, required: tuple[str, ...] | None = None
) -> DataFrame:
    """A table that may be absent: a missing path reads as no rows, with a warning.

    So does a missing column, unless ``required`` names those that matter: then only
    they are checked, and a table that is there but lacks one always raises. With
    ``strict`` a missing table or column raises too.
    """
    try:
        return read_table(spark, path, schema, required)
    except AnalysisException as exc:
        if strict or "PATH_NOT_FOUND" not in str(exc):
            raise
        log.warning("table %s not found, reading it as empty", path)
    except MissingColumns as exc:
        if strict or required:
            raise
        log.warning("%s; reading it as empty", exc)
    return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class ContestTables:
    """The five contest tables stored as ``<name>.parquet`` under one folder.

    A missing ban list or prize schedule reads as empty (nobody banned, nothing
    paid) unless ``strict`` is set; the event log and accounts are required.
    """

    spark: SparkSession
    folder: str
    strict: bool = False

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    @cached_property
    def game_events(self) -> DataFrame:
        return scan_events(self.spark, self.path("game_events"))

    @cached_property
    def accounts(self) -> DataFrame:
        return scan_accounts(self.spark, self.path("accounts"))

    @cached_property
    def banned_ids(self) -> DataFrame:
        return read_optional(self.spark, self.path("banned_ids"), BANNED_IDS_SCHEMA, self.strict, ("userid",))

    @cached_property
    def prize_schedule(self) -> DataFrame:
        return read_optional(self.spark, self.path("prize_schedule"), PRIZE_SCHEDULE_SCHEMA, self.strict)

    @cached_property
    def upload_files(self) -> DataFrame:
        return scan_uploads(self.spark, self.path("upload_files"))
