"""Scoring: from the event log to one exact score per player.

``raw_scores`` is the production plan: one scan, one payload parse and one
shuffle. Each counted event is scored on its own row (points for a reward, a
matching-item count for a draw), rows are grouped by player with partial
aggregation on the map side, and the score is computed from the two exact sums.
A player who holds a third of the log therefore costs one partial sum per input
partition, not one oversized group.

The step-by-step operators (``explode_items``, ``sum_points``,
``count_bonus_items``, ``merge_metrics`` and ``fill_missing_metrics``) compute
the same result the long way, one metric at a time and then a full outer join;
they are public so each rule can be inspected and checked on its own.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.payload import (
    count_matching_items,
    event_points,
    json_array_or_empty,
    json_item_int,
    parse_payload,
)
from podium.rules import ContestRules
from podium.session import shared_dir

RAW_SCORE_COLUMNS = ("user_id", "score", "points", "bonus_items")
POINTS_TYPE = "decimal(29,0)"
SCORE_TYPE = "decimal(38,2)"


def filter_time_window(events: DataFrame, rules: ContestRules, column: str = "created_at") -> DataFrame:
    """Events with ``start <= created_at < end``; a null time never passes."""
    ts = F.col(column)
    return events.where((ts >= F.lit(rules.start)) & (ts < F.lit(rules.end)))


def filter_event_types(events: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Events whose name is one of ``types``, compared exactly; null never passes."""
    return events.where(F.col("name").isin(list(types)))


def counted_events(events: DataFrame, rules: ContestRules) -> DataFrame:
    """The slice every scoring metric reads: the window and the scoring types."""
    return filter_event_types(filter_time_window(events, rules), rules.scoring_types)


def _is_reward(rules: ContestRules) -> Column:
    return F.col("name").isin(list(rules.reward_types))


def _is_draw(rules: ContestRules) -> Column:
    return F.col("name").isin(list(rules.draw_types))


def with_parsed_payload(events: DataFrame) -> DataFrame:
    """Adds ``doc``, the payload parsed once, so later expressions share one parse."""
    return events.withColumn("doc", parse_payload("payload"))


def score_event_rows(events: DataFrame, rules: ContestRules, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per counted event: its metric, its points or its items, each read only for its own type.

    A reward payload is never read as a draw, nor the reverse, so a bad rarity in a
    reward event or a bad amount in a draw is not an error. ``keep`` names input
    columns to carry along.
    """
    return with_parsed_payload(counted_events(events, rules)).select("event_id", "user_id", *keep, *_event_metrics(rules))


def _event_metrics(rules: ContestRules) -> list[Column]:
    doc = F.col("doc")
    items = json_array_or_empty(doc, rules.items_path)
    return [
        _is_reward(rules).alias("is_reward"),
        F.when(_is_reward(rules), event_points(doc, rules.amount_paths)).alias("points"),
        F.when(_is_draw(rules), F.size(items)).alias("n_items"),
        F.when(_is_draw(rules), count_matching_items(items, rules.item_field, rules.item_value)).alias("bonus"),
    ]


def route_event_types(events: DataFrame, rules: ContestRules) -> DataFrame:
    """One row per counted event with ``metric`` reward or draw and that metric's value."""
    rows = score_event_rows(events, rules)
    return rows.select(
        "event_id",
        "user_id",
        F.when(F.col("is_reward"), "reward").otherwise("draw").alias("metric"),
        F.col("points").cast("bigint").alias("points"),
        F.col("bonus").cast("bigint").alias("bonus_items"),
    )


def boosted_score(df: DataFrame, rules: ContestRules) -> DataFrame:
    """Adds ``score = points x (1 + step x bonus_items)``, exact to two decimals."""
    step = F.lit(rules.bonus_step)
    factor = F.lit(1) + step * F.col("bonus_items").cast("decimal(20,0)")
    return df.withColumn("score", (F.col("points").cast(POINTS_TYPE) * factor).cast(SCORE_TYPE))


def null_side() -> Column:
    # Second grouping key, set only for null ids, keeps their two metrics apart.
    return F.when(F.col("user_id").isNull(), ~F.col("is_reward")).alias("null_side")


def metric_sums(prefix: str = "", only: Column | None = None) -> list[Column]:
    """Per-player sums and presence flags, optionally over the rows where ``only`` holds."""

    def part(c: Column) -> Column:
        return c if only is None else F.when(only, c)

    return [
        F.sum(part(F.col("points"))).alias(f"{prefix}points_sum"),
        F.sum(part(F.col("bonus"))).alias(f"{prefix}bonus_sum"),
        F.max(part(F.col("is_reward"))).alias(f"{prefix}has_reward"),
        F.max(part(F.col("n_items") > 0)).alias(f"{prefix}has_items"),
    ]


def scores_from_sums(sums: DataFrame, rules: ContestRules, prefix: str = "") -> DataFrame:
    """Raw score rows from per-player sums: players with a reward or a non-empty draw."""
    present = F.coalesce(F.col(f"{prefix}has_reward"), F.lit(False)) | F.coalesce(F.col(f"{prefix}has_items"), F.lit(False))
    kept = sums.where(present).select(
        "user_id",
        F.coalesce(F.col(f"{prefix}points_sum"), F.lit(0)).cast(POINTS_TYPE).alias("points"),
        F.coalesce(F.col(f"{prefix}bonus_sum"), F.lit(0)).cast("bigint").alias("bonus_items"),
    )
    return boosted_score(kept, rules).select(*RAW_SCORE_COLUMNS)


def split_null_group(sums: DataFrame, prefix: str = "") -> DataFrame:
    """Turns the one null-id group into its reward row and its draw row.

    Null ids do not merge: an outer join on the id would keep null-id rewards and
    null-id draws apart. A null id's reward events carry only points and its draw
    events only items, so the group's sums split cleanly. Grouping by the id alone
    keeps the result partitioned by id, so later joins on the id need no shuffle.
    """
    names = [f"{prefix}{n}" for n in ("points_sum", "bonus_sum", "has_reward", "has_items")]
    points, bonus, reward, items = (F.col(n) for n in names)
    none = F.lit(None)
    whole = F.struct(points.alias("p"), bonus.alias("b"), reward.alias("r"), items.alias("i"))
    reward_row = F.struct(points.alias("p"), none.cast("long").alias("b"), reward.alias("r"), none.cast("boolean").alias("i"))
    draw_row = F.struct(none.cast(points_sum_type(sums, names[0])).alias("p"), bonus.alias("b"),
                        none.cast("boolean").alias("r"), items.alias("i"))
    parts = F.when(F.col("user_id").isNull(), F.array(reward_row, draw_row)).otherwise(F.array(whole))
    exploded = sums.select("user_id", F.explode(parts).alias("_m"))
    return exploded.select("user_id", *(F.col(f"_m.{k}").alias(n) for k, n in zip("pbri", names)))


def points_sum_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def raw_scores(events: DataFrame, rules: ContestRules) -> DataFrame:
    """Every participant's score over the window, before eligibility or bans.

    A player appears with a counted reward event or a draw whose item array is not
    empty. Rows with a null id do not merge: null-id rewards and null-id draws give
    separate rows, as an outer join on the id would.
    """
    sums = score_event_rows(events, rules).groupBy("user_id").agg(*metric_sums())
    return scores_from_sums(split_null_group(sums), rules)


def raw_scores_of_series(events: DataFrame, series: dict[str, ContestRules]) -> dict[str, DataFrame]:
    """The raw scores of several contests, each under its own rules, from one pass over the log.

    An event gives one row for each contest that counts it. The sums by contest and
    player are written to the checkpoint folder, from which every contest reads its own.
    """

    def counts(rules: ContestRules) -> Column:
        time = F.col("created_at")
        return (time >= F.lit(rules.start)) & (time < F.lit(rules.end)) & F.col("name").isin(list(rules.scoring_types))

    counted = with_parsed_payload(events.where(reduce(or_, map(counts, series.values()))))
    by_contest = F.array_compact(F.array(*(
        F.when(counts(rules), F.struct(F.lit(name).alias("contest"), *_event_metrics(rules))) for name, rules in series.items()
    )))
    shared_dir(events.sparkSession)
    sums = counted.select("user_id", F.inline(by_contest)).groupBy("contest", "user_id").agg(*metric_sums()).checkpoint()
    return {
        name: scores_from_sums(split_null_group(sums.where(F.col("contest") == name)), rules) for name, rules in series.items()
    }


def raw_scores_before_and_after(events: DataFrame, rules: ContestRules, received_before) -> tuple[DataFrame, DataFrame]:
    """Scores counting only rows received before a time, and scores over all rows.

    Both come from one scan and one aggregation: the early sums are conditional
    sums beside the full ones. The sums are written once to the checkpoint folder,
    so both results read that copy instead of scanning the log again.
    """
    rows = score_event_rows(events, rules, keep=("received_at",))
    early = F.col("received_at") < F.lit(received_before)
    shared_dir(events.sparkSession)
    sums = rows.groupBy("user_id", null_side()).agg(*metric_sums(), *metric_sums("early_", early)).checkpoint(eager=True)
    return scores_from_sums(sums, rules, "early_"), scores_from_sums(sums, rules)


def explode_items(events: DataFrame, rules: ContestRules, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each counted draw's item array, positions from 1, with the columns ``keep``."""
    draws = with_parsed_payload(filter_event_types(filter_time_window(events, rules), rules.draw_types))
    exploded = draws.select(
        "event_id", "user_id", *keep,
        F.posexplode(json_array_or_empty(F.col("doc"), rules.items_path)).alias("pos0", "item"),
    )
    return exploded.select(
        "event_id", "user_id", *keep,
        (F.col("pos0") + 1).cast("int").alias("pos"),
        json_item_int(F.col("item"), rules.item_field).alias(rules.item_field),
    )


def sum_points(events: DataFrame, rules: ContestRules) -> DataFrame:
    """Per player with a counted reward event, the exact sum of its points."""
    rewards = with_parsed_payload(filter_event_types(filter_time_window(events, rules), rules.reward_types))
    return (
        rewards.select("user_id", event_points(F.col("doc"), rules.amount_paths).alias("points"))
        .groupBy("user_id")
        .agg(F.sum("points").cast(POINTS_TYPE).alias("points"))
    )


def count_bonus_items(items: DataFrame, rules: ContestRules) -> DataFrame:
    """Per player with at least one drawn item, how many match the bonus value."""
    return items.groupBy("user_id").agg(
        F.count_if(F.col(rules.item_field) == rules.item_value).cast("bigint").alias("bonus_items")
    )


def merge_metrics(points: DataFrame, bonus: DataFrame) -> DataFrame:
    """Full outer join on the id; null ids never match, so they stay two rows."""
    p, b = points.alias("p"), bonus.alias("b")
    return p.join(b, F.col("p.user_id") == F.col("b.user_id"), "full").select(
        F.coalesce(F.col("p.user_id"), F.col("b.user_id")).alias("user_id"),
        F.col("p.points").alias("points"),
        F.col("b.bonus_items").alias("bonus_items"),
    )


def fill_missing_metrics(merged: DataFrame) -> DataFrame:
    """A missing metric after the merge becomes zero."""
    return merged.select(
        "user_id",
        F.coalesce(F.col("points"), F.lit(0)).cast(POINTS_TYPE).alias("points"),
        F.coalesce(F.col("bonus_items"), F.lit(0)).cast("bigint").alias("bonus_items"),
    )


def raw_scores_by_metric(events: DataFrame, rules: ContestRules) -> DataFrame:
    """The same rows as ``raw_scores``, computed one metric at a time and joined."""
    merged = merge_metrics(sum_points(events, rules), count_bonus_items(explode_items(events, rules), rules))
    return boosted_score(fill_missing_metrics(merged), rules).select(*RAW_SCORE_COLUMNS)


def contest_days(rules: ContestRules) -> int:
    """Number of contest days: whole or partial 24-hour periods from the window start."""
    seconds = (rules.end - rules.start).total_seconds()
    return int(-(-seconds // 86400))


def raw_scores_by_day(events: DataFrame, rules: ContestRules) -> DataFrame:
    """Each player's raw score at the end of every contest day, counting events up to then.

    Day ``d`` covers ``start + (d - 1) days`` up to ``start + d days``. All days come
    from one aggregation of conditional sums, so the log is scanned and shuffled once;
    a player has a row for a day once a reward or a non-empty draw has been counted.
    """
    rows = score_event_rows(events, rules, keep=("created_at",))
    start_micros = int(rules.start.timestamp()) * 1_000_000
    day = (F.floor((F.unix_micros("created_at") - F.lit(start_micros)) / F.lit(86_400_000_000)) + 1).cast("int")
    rows = rows.withColumn("_day", day)
    days = range(1, contest_days(rules) + 1)
    sums = rows.groupBy("user_id", null_side()).agg(
        *(agg for d in days for agg in metric_sums(f"d{d}_", F.col("_day") <= d))
    )
    fields = ("points_sum", "bonus_sum", "has_reward", "has_items")
    per_day = F.explode(F.array(*(
        F.struct(F.lit(d).alias("day"), *(F.col(f"d{d}_{f}").alias(f) for f in fields)) for d in days
    ))).alias("d")
    stacked = sums.select("user_id", per_day).select("user_id", "d.*")
    present = F.coalesce(F.col("has_reward"), F.lit(False)) | F.coalesce(F.col("has_items"), F.lit(False))
    kept = stacked.where(present).select(
        "day",
        "user_id",
        F.coalesce(F.col("points_sum"), F.lit(0)).cast(POINTS_TYPE).alias("points"),
        F.coalesce(F.col("bonus_sum"), F.lit(0)).cast("bigint").alias("bonus_items"),
    )
    return boosted_score(kept, rules).select("day", *RAW_SCORE_COLUMNS)
