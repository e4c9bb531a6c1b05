"""Ordering, cuts, ranks and prizes.

Two orders exist on purpose. The published cut breaks full ties by user id as
text, so the id decides who is listed. The displayed ranking breaks them by
name in Unicode collation order, so the name decides who gets which prize.

Cuts to ``n`` rows plan as a per-partition top-k followed by one bounded merge,
so ranks after a cut are numbered over at most ``n`` rows. Numbering a whole
table (``sort_scores``, ``assign_ordinal``) never gathers it into one task:
rows are range-partitioned and sorted, each partition numbers its own rows, and
a table of one count per partition supplies the offsets.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from podium.functions.numbers import EXACT, clean_number
from podium.rules import ContestRules
from podium.session import shared_dir

log = logging.getLogger(__name__)



def score_order() -> list[Column]:
    """Score, points and bonus items, all descending."""
    return [F.col("score").desc(), F.col("points").desc(), F.col("bonus_items").desc()]


def cut_order() -> list[Column]:
    """Score, points, bonus items descending, then the id by code points, nulls first."""
    return [*score_order(), F.col("user_id").asc_nulls_first()]


def display_order_keys() -> list[Column]:
    """Score keys, then the name in root Unicode collation, then the id."""
    return [*score_order(), F.collate(F.col("username"), "UNICODE").asc_nulls_first(), F.col("user_id").asc_nulls_first()]


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds positions 1..n in ``order`` without moving all rows into one partition.

    The sorted rows are written to the checkpoint folder first, so that the count
    per partition and the final numbering read the very same partitions even if
    an executor is lost in between.
    """
    shared_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Each partition's first id is part << 33; the row's offset inside it follows.
    within = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    # One row per partition: a table whose size is bounded by the partition count.
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, (F.coalesce(F.col("_before"), F.lit(0)) + within + 1).cast("bigint")
    ).drop("_part", "_row", "_before")


def sort_scores(scores: DataFrame) -> DataFrame:
    """Every score row with its position in score order."""
    return number_rows(scores, cut_order()).select("position", "user_id", "score", "points", "bonus_items")


def assign_ordinal(scores: DataFrame) -> DataFrame:
    """Every score row numbered from 1 in the cut order, as lookup candidates."""
    return number_rows(scores, cut_order(), "ord").select("ord", "user_id", "score")


def number_bounded(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Positions for a result already cut to a bounded number of rows."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_n(scores: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in the cut order, numbered 1..n."""
    if n < 0:
        raise ValueError("n must not be negative")
    cut = scores.orderBy(*cut_order()).limit(n)
    return number_bounded(cut, cut_order(), "position")


def display_order(board: DataFrame, n: int) -> DataFrame:
    """Re-sorts published rows by the display keys and keeps the first ``n``."""
    if n < 0:
        raise ValueError("n must not be negative")
    cut = board.drop("position").orderBy(*display_order_keys()).limit(n)
    return number_bounded(cut, display_order_keys(), "position")


def assign_rank(displayed: DataFrame) -> DataFrame:
    """Ranks 1..N in display order; tied players still get different ranks."""
    return displayed.withColumnRenamed("position", "rank")


def read_prize_schedule(prize_rows: DataFrame, line_column: str = "line_no") -> DataFrame:
    """One prize per rank from raw schedule rows; the last line for a rank wins.

    Ranks, tokens and USD are read loosely (white space and commas dropped, junk
    as 0). Only whole ranks from 1 up are kept, so ``12.5`` cannot overwrite rank 12.
    """
    typed = prize_rows.select(
        F.col(line_column).alias("_line"),
        clean_number("place").alias("_place"),
        clean_number("tokens").alias("tokens"),
        clean_number("usd").alias("usd"),
    )
    ranked = typed.where(
        (F.col("_place") >= 1) & (F.col("_place") == F.floor("_place")) & (F.col("_place") <= F.lit(2**31 - 1))
    ).withColumn("rank", F.col("_place").cast("int"))
    last = ranked.groupBy("rank").agg(F.max_by(F.struct("tokens", "usd"), F.col("_line")).alias("p"))
    return last.select("rank", F.col("p.tokens").alias("tokens"), F.col("p.usd").alias("usd"))


def empty_schedule(spark) -> DataFrame:
    return spark.createDataFrame([], f"rank int, tokens {EXACT}, usd {EXACT}")


def prize_schedule_or_empty(load, spark, strict: bool = False) -> DataFrame:
    """The schedule from ``load()``, or no prizes when it cannot be read.

    An unreadable schedule (missing path or columns) pays nothing and logs a
    warning; with ``strict`` it raises instead.
    """
    try:
        schedule = read_prize_schedule(load())
        schedule.schema  # resolves the plan, so missing columns surface here
        return schedule
    except AnalysisException as exc:
        if strict:
            raise
        log.warning("prize schedule unreadable, paying nothing: %s", exc)
        return empty_schedule(spark)


def attach_prizes(ranked: DataFrame, prizes: DataFrame, paid_ranks: int) -> DataFrame:
    """Each rank's tokens and USD from the schedule; unlisted or unpaid ranks get 0.

    At most one schedule row per rank and only ranks up to ``paid_ranks`` are
    joined, so the broadcast side is bounded by ``paid_ranks`` rows.
    """
    paid = prizes.where(F.col("rank") <= paid_ranks).select(
        "rank", F.col("tokens").alias("_tokens"), F.col("usd").alias("_usd")
    )
    zero = F.lit(0).cast(EXACT)
    return (
        ranked.join(F.broadcast(paid), "rank", "left")
        .withColumn("tokens", F.coalesce(F.col("_tokens").cast(EXACT), zero))
        .withColumn("usd", F.coalesce(F.col("_usd").cast(EXACT), zero))
        .drop("_tokens", "_usd")
    )


def off_rate(tokens: Column, usd: Column, rules: ContestRules) -> Column:
    """Whether USD differs from tokens times the rate, with no digit of the product rounded.

    The rate is split into a whole number and a power of ten, which go to either side.
    """
    digits = -rules.usd_rate.as_tuple().exponent
    whole = int(rules.usd_rate.scaleb(digits))
    return usd * F.lit(10**digits) != tokens * F.lit(whole)


def prize_pool_totals(prizes: DataFrame, report: DataFrame, rules: ContestRules) -> DataFrame:
    """Scheduled and awarded totals, and how many schedule rows are off the USD rate.

    Both inputs are stacked and totalled in one aggregation, one output row.
    """
    none = F.lit(None).cast(EXACT)
    paid = F.col("rank") <= rules.paid_ranks
    schedule_rows = prizes.select(
        F.when(paid, F.col("tokens")).alias("s_tokens"),
        F.when(paid, F.col("usd")).alias("s_usd"),
        off_rate(F.col("tokens"), F.col("usd"), rules).alias("off_rate"),
        none.alias("a_tokens"),
        none.alias("a_usd"),
    )
    report_rows = report.select(
        none.alias("s_tokens"), none.alias("s_usd"), F.lit(None).cast("boolean").alias("off_rate"),
        F.col("tokens").cast(EXACT).alias("a_tokens"), F.col("usd").cast(EXACT).alias("a_usd"),
    )
    zero = F.lit(0).cast(EXACT)
    return schedule_rows.unionByName(report_rows).agg(
        F.coalesce(F.sum("s_tokens").cast(EXACT), zero).alias("scheduled_tokens"),
        F.coalesce(F.sum("s_usd").cast(EXACT), zero).alias("scheduled_usd"),
        F.coalesce(F.sum("a_tokens").cast(EXACT), zero).alias("awarded_tokens"),
        F.coalesce(F.sum("a_usd").cast(EXACT), zero).alias("awarded_usd"),
        F.count_if(F.col("off_rate")).cast("bigint").alias("off_rate_ranks"),
    )


def prize_schedule_issues(prize_rows: DataFrame, rules: ContestRules, line_column: str = "line_no") -> DataFrame:
    """Schedule lines that do not pay as written, one row per line and issue.

    ``blank``: every field empty. ``bad_rank``: the place is not a whole number
    from 1 up, so the line is skipped. ``repeated_rank``: a later line has the
    same rank and replaces this one. ``past_paid_ranks``: the rank is listed but
    never paid. ``off_rate``: USD differs from tokens times the USD rate.
    """
    place, tokens, usd = clean_number("place"), clean_number("tokens"), clean_number("usd")
    whole = (place >= 1) & (place == F.floor(place)) & (place <= F.lit(2**31 - 1))
    blank = F.coalesce(
        F.concat_ws("", "place", "tokens", "usd").rlike(r"(?U)^[\s,]*$"), F.lit(True)
    )
    last_line = F.max(F.when(whole, F.col(line_column))).over(Window.partitionBy(F.when(whole, place)))
    issues = F.array_compact(F.array(
        F.when(blank, F.lit("blank")),
        F.when(~blank & ~whole, F.lit("bad_rank")),
        F.when(whole & (F.col(line_column) < last_line), F.lit("repeated_rank")),
        F.when(whole & (place > rules.paid_ranks), F.lit("past_paid_ranks")),
        F.when(~blank & off_rate(tokens, usd, rules), F.lit("off_rate")),
    ))
    flagged = prize_rows.select(F.col(line_column).alias("line_no"), "place", "tokens", "usd", issues.alias("issues"))
    return flagged.select("line_no", "place", "tokens", "usd", F.explode("issues").alias("issue"))
