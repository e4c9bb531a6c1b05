"""Keyed tables that a stream keeps current by adding the rows of changed keys.

A batch writes only the keys it changed. A reader takes each key's rows from the newest
batch that has any, so a batch replaces all earlier rows of its keys. After every
``WHOLE_EVERY`` batches the whole table is written once, and earlier batches are no
longer read. A batch that is replayed after a failure finds itself committed and is
skipped, so nothing counts twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.sources.sinks import Publication

WHOLE_EVERY = 50
# The column that holds the number of the batch a row is from.
BATCH = "_batch"


def _attempt(batch_id: int, mark: str = "") -> str:
    return f"{batch_id:012d}-{mark}{uuid.uuid4().hex[:8]}"


def is_applied(table: Publication, batch_id: int) -> bool:
    return not table.committed().where(F.col("version").startswith(f"{batch_id:012d}-")).isEmpty()


def _with_batches(table: Publication) -> DataFrame | None:
    commits = table.committed().withColumn("whole", F.get_json_object("facts", "$.whole") == "true")
    whole = commits.where("whole").agg(F.max("version")).first()[0]
    read = (commits if whole is None else commits.where(F.col("version") >= whole)).select("version", "facts").collect()
    if not read:
        return None
    keys = json.loads(read[0]["facts"])["keys"]
    rows = table.spark.read.parquet(*(table.folder(r["version"]) for r in read))
    newest = F.max(BATCH).over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where(F.col("_newest") == F.col(BATCH)).drop("_newest")


def current_rows(table: Publication) -> DataFrame | None:
    """The newest rows of every key; None before the first batch. Null keys are keys like others."""
    rows = _with_batches(table)
    return None if rows is None else rows.drop(BATCH)


def apply_batch(table: Publication, changed: DataFrame, keys: tuple[str, ...], batch_id: int) -> None:
    """Makes ``changed`` the rows of the keys in it."""
    version = _attempt(batch_id)
    changed.withColumn(BATCH, F.lit(batch_id).cast("long")).write.parquet(table.folder(version))
    table.commit(version, keys=keys)
    if batch_id % WHOLE_EVERY == WHOLE_EVERY - 1:
        # The mark sorts after the hexadecimal digits of this batch's own version.
        whole = _attempt(batch_id, "whole-")
        _with_batches(table).write.parquet(table.folder(whole))
        table.commit(whole, keys=keys, whole=True)


def apply_batches(
    table: Publication, keys: tuple[str, ...], after: Callable[[int], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that applies each batch once, then calls ``after``.

    ``after`` runs again if a failure came between the two, so it must bear repeating.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not is_applied(table, batch_id):
            apply_batch(table, batch, keys, batch_id)
        if after is not None:
            after(batch_id)

    return handle
