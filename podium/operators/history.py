"""Which place a player held at a given moment.

Every counted event of a player ends one state of their score and begins the next. So a
player's place at a moment is one more than the states begun by then and ranking ahead,
less those ended by then and ranking ahead. That is a count over pairs of rows, one
earlier in time and ahead in rank, but no pair is ever made:

- Rows are sorted by rank and by time over the cluster, which gives each a rank bin and
  a time bin, the partitions of the two sorts.
- Pairs within a time bin, and pairs within a rank bin but from different time bins, are
  counted in one task each, in arrays.
- All other pairs come from a table with one row for each time bin and rank bin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.ranking import cut_order, number_rows
from podium.operators.scoring import POINTS_TYPE, boosted_score, score_event_rows
from podium.rules import ContestRules
from podium.session import shared_dir

HOUR = 3_600_000_000
METRICS = ("points", "bonus_items", "present")


def count_before_and_below(values: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """For each place, the sum of ``signs`` at earlier places whose value is smaller.

    Works bit by bit from the highest one. Among values that agree in all higher bits,
    those with the bit unset are smaller than those with it set.
    """
    _, values = np.unique(values, return_inverse=True)
    total = np.zeros(len(values), np.int64)
    order = np.arange(len(values))
    for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
        group, is_set = values[order] >> (bit + 1), (values[order] >> bit) & 1
        running = np.cumsum(np.where(is_set, 0, signs[order]))
        first = np.flatnonzero(np.diff(group, prepend=-1))
        before = np.concatenate([[0], running])[first]
        within = running - np.repeat(before, np.diff(first, append=len(order)))
        total[order] += np.where(is_set, within, 0)
        order = order[np.argsort(values[order] >> bit, kind="stable")]
    return total


def score_states(events: DataFrame, questions: DataFrame, rules: ContestRules) -> DataFrame:
    """Sums of each player after each moment with counted events, and at each question.

    ``questions`` has ``question``, ``user_id`` and ``at`` (microseconds). Sums run within
    one player's hour; earlier hours are added as a whole, so that no task has to hold
    all events of a very active player.
    """
    at = F.unix_micros("created_at").alias("at")
    scored = score_event_rows(events.where(F.col("user_id").isNotNull()), rules, keep=("created_at",))
    present = F.coalesce(F.col("is_reward") | (F.col("n_items") > 0), F.lit(False))
    moments = scored.groupBy("user_id", at).agg(
        F.coalesce(F.sum("points"), F.lit(0)).cast(POINTS_TYPE).alias("points"),
        F.coalesce(F.sum("bonus"), F.lit(0)).cast("long").alias("bonus_items"), F.sum(present.cast("long")).alias("present"),
    ).withColumn("question", F.lit(None).cast("long"))
    asked = questions.select("question", "user_id", "at", *(F.lit(0).cast(POINTS_TYPE if m == "points" else "long").alias(m) for m in METRICS))
    rows = moments.unionByName(asked).withColumn("hour", F.floor(F.col("at") / F.lit(HOUR)))
    # Questions come after the events of their moment.
    so_far = Window.partitionBy("user_id", "hour").orderBy("at", F.col("question").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    hours = moments.groupBy("user_id", F.floor(F.col("at") / F.lit(HOUR)).alias("hour")).agg(*(F.sum(m).alias(m) for m in METRICS))
    asked_hours = asked.select("user_id", F.floor(F.col("at") / F.lit(HOUR)).alias("hour"), *METRICS).distinct()
    hours = hours.unionByName(asked_hours).groupBy("user_id", "hour").agg(*(F.sum(m).alias(m) for m in METRICS))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("user_id", "hour", *(F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"earlier_{m}") for m in METRICS))
    sums = {f"{m}_now": F.sum(m).over(so_far) for m in METRICS}
    joined = rows.withColumns(sums).join(hours, ["user_id", "hour"])
    now = {m: F.col(f"{m}_now") + F.col(f"earlier_{m}") for m in METRICS}
    return joined.select("question", "user_id", "at", *(now[m].alias(m) for m in METRICS), *((now[m] - F.col(m)).alias(f"{m}_before") for m in METRICS))


def _signed_states(states: DataFrame, rules: ContestRules) -> DataFrame:
    """A row for every begun (1) and ended (-1) state and every question (0), with its score."""
    side = lambda sign, end: F.struct(F.lit(sign).alias("sign"), *(F.col(f"{m}{end}").alias(m) for m in METRICS))
    sides = F.when(F.col("question").isNotNull(), F.array(side(0, ""))).otherwise(F.array(side(1, ""), side(-1, "_before")))
    rows = states.select("question", "user_id", "at", F.inline(sides)).where(F.col("present") > 0)
    return boosted_score(rows, rules).select("question", "user_id", "at", "sign", "score", "points", "bonus_items")


def _counted(rows: DataFrame, values: str, bins: str | None = None) -> DataFrame:
    """Adds to each question's ``ahead`` the signs before it in its partition with a smaller value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None:
            return
        column = lambda name: table.column(name).to_numpy()
        ahead = np.zeros(table.num_rows, np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(column(bins))) + 1)] if bins else [0]
        for start, end in zip(cuts, [*cuts[1:], table.num_rows], strict=True):
            ahead[start:end] = count_before_and_below(column(values)[start:end], column("sign")[start:end])
        done = table.set_column(table.schema.get_field_index("ahead"), "ahead", pa.array(column("ahead") + ahead))
        yield from done.to_batches()

    return rows.mapInArrow(run, rows.schema)


def places_at(events: DataFrame, questions: DataFrame, players: DataFrame, rules: ContestRules) -> DataFrame:
    """``question``, ``position`` and ``score`` of each question whose player has a score by then.

    Only the ``players`` (``user_id``, unique) are ranked, in the order that cuts the
    leaderboard. A state counts from the microsecond of its event on.
    """
    kept = events.join(players.select("user_id"), "user_id", "left_semi")
    asked = questions.join(players.select("user_id"), "user_id", "left_semi")
    rows = _signed_states(score_states(kept, asked, rules), rules)
    shared_dir(events.sparkSession)
    # Equal ranks are states of one player, who is never ahead of themselves.
    ranked = number_rows(rows, [*cut_order(), F.col("sign") != 0], "rank")
    ranked = ranked.select("question", "at", F.col("sign").cast("long").alias("sign"), "score", "rank")
    timed = ranked.orderBy("at", F.col("sign") == 0).withColumn("time_bin", F.spark_partition_id().cast("long"))
    timed = timed.withColumn("ahead", F.lit(0).cast("long")).checkpoint(eager=True)
    timed = _counted(timed, "rank")
    binned = timed.orderBy("rank").withColumn("rank_bin", F.spark_partition_id().cast("long")).checkpoint(eager=True)
    # Within a rank bin, ranks ahead come first; a smaller time bin is earlier.
    near = _counted(binned, "time_bin").where(F.col("question").isNotNull())

    cells = binned.groupBy("time_bin", "rank_bin").agg(F.sum("sign").alias("n"))
    last = cells.agg(F.max("rank_bin")).first()[0] or 0
    bins = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))).alias("rank_bin")
    every = cells.select("time_bin").distinct().select("time_bin", bins)
    filled = every.join(cells, ["time_bin", "rank_bin"], "left").fillna(0, ["n"])
    ahead = Window.partitionBy("time_bin").orderBy("rank_bin").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("rank_bin").orderBy("time_bin").rowsBetween(Window.unboundedPreceding, -1)
    far = filled.withColumn("n", F.coalesce(F.sum("n").over(ahead), F.lit(0))).withColumn("far", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return near.join(far.select("time_bin", "rank_bin", "far"), ["time_bin", "rank_bin"]).select(
        "question", (F.col("ahead") + F.col("far") + 1).alias("position"), "score"
    )
