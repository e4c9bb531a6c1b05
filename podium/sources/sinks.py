"""Writing results: CSV exports and versioned publication.

Every write goes to a folder no earlier run used. A result becomes the
published one when its version is appended to the publication's commit log,
which is the last step of a run, so a run that fails half way leaves an
uncommitted folder that no reader picks up: a new raw export never appears
beside an old leaderboard as the published pair. A rerun commits a newer
version, which replaces the old one for every reader. Nothing is deleted or
overwritten in place, which also makes retries after a lost executor safe.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# The published CSV dialect: UTF-8, header line, CRLF line ends, fields quoted
# only when needed, doubled quotes inside quoted fields, empty field for null,
# and no trimming of leading or trailing spaces.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str, single_file: bool = False, order: list[Column] | None = None) -> str:
    """Writes ``df`` as CSV into a new ``folder``; fails if the folder already exists.

    ``single_file`` is for bounded results (a top-N leaderboard): they are moved
    into one task and written as one file, in ``order``.
    """
    out = df.coalesce(1) if single_file else df
    if order:
        out = out.sortWithinPartitions(*order)
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(folder)
    return folder


def read_csv_text(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    """A written CSV read back with every column as text, empty fields as null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(folder)


@dataclass(frozen=True)
class Publication:
    """A named output whose versions live under ``root``, with a commit log.

    ``new_version()`` gives a fresh folder, ``commit(version)`` publishes it, and
    ``latest()`` is the newest committed version.
    """

    spark: SparkSession
    root: str

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def new_version(self) -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def folder(self, version: str, part: str = "") -> str:
        base = f"{self.root}/v={version}"
        return f"{base}/{part}" if part else base

    def commit(self, version: str, **facts) -> None:
        entry = json.dumps({"version": version, "committed_at": time.time(), "facts": json.dumps(facts, default=str)})
        self.spark.createDataFrame([(entry,)], "value string").coalesce(1).write.mode("append").text(self.log_path)

    def committed(self) -> DataFrame:
        schema = "version string, committed_at double, facts string"
        try:
            return self.spark.read.schema(schema).json(self.log_path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def latest(self) -> str | None:
        row = self.committed().agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def read_latest(self, part: str = "", fmt: str = "parquet") -> DataFrame | None:
        """The newest committed version (or one part of it), or None when nothing is published.

        ``fmt="csv"`` reads an export back in the published dialect, every column as text.
        """
        version = self.latest()
        if version is None:
            return None
        folder = self.folder(version, part)
        if fmt == "csv":
            return self.spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(folder)
        return self.spark.read.format(fmt).load(folder)
