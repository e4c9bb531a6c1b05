"""Column helpers and scratch tables shared by the corpus operators."""

from __future__ import annotations

import string
import sys
import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.session import shared_dir

# Functions that run in Python workers travel with the job, so that executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules["podium.llm"])

# White space as the corpus operators see it: space, tab, newline, VT, FF, CR.
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` below ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ascii_lower(col: Column) -> Column:
    """Lower-cases A-Z and leaves every other character as it is."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def split_words(col: Column, separators: str = SPACE) -> Column:
    """The non-empty pieces of a text between separators; null text has none."""
    return F.array_remove(F.split(F.coalesce(col, F.lit("")), separators), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also when lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


# Whether Spark deletes a query's shuffle files as soon as it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared folder and reads it back.

    This cuts the lineage, so a lost executor never recomputes what came before,
    and it gives the planner the table's true size when it picks a join. What was
    shuffled on the way is not needed any more, so Spark deletes it at once.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/podium-llm/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
