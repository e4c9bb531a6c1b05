"""Audits of the event log: bad payloads, redelivered events, activity and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.payload import item_text, json_path_text, payload_is_valid
from podium.operators.scoring import filter_event_types, filter_time_window
from podium.rules import ContestRules


def invalid_payloads(events: DataFrame, rules: ContestRules) -> DataFrame:
    """Scoring-type events, at any time, whose payload would fail a scoring run, with the reason.

    ``malformed_json`` for text that is not JSON; ``bad_amount`` for a reward
    amount that is present, not null, not ``""`` and not a 64-bit integer;
    ``bad_rarity`` for a draw item whose rarity is present, not null and not an
    integer. Nothing here raises, so the whole log can be screened in one pass.
    """
    scoring = filter_event_types(events, rules.scoring_types)
    doc = F.try_parse_json(F.col("payload"))
    scoring = scoring.select("event_id", "user_id", "name", payload_is_valid("payload").alias("valid"), doc.alias("doc"))

    def bad_int(text, kind: str):
        return text.isNotNull() & text.try_cast(kind).isNull()

    amount_bad = F.lit(False)
    for path in rules.amount_paths:
        text = F.nullif(json_path_text(F.col("doc"), path), F.lit(""))
        amount_bad = amount_bad | F.coalesce(bad_int(text, "bigint"), F.lit(False))
    items = F.coalesce(
        F.try_variant_get(F.col("doc"), rules.items_path, "array<variant>"), F.array().cast("array<variant>")
    )
    rarity_bad = F.exists(
        items, lambda x: F.coalesce(bad_int(item_text(x, rules.item_field), "int"), F.lit(False))
    )
    reason = (
        F.when(F.col("valid") == F.lit(False), "malformed_json")
        .when(F.col("name").isin(list(rules.reward_types)) & amount_bad, "bad_amount")
        .when(F.col("name").isin(list(rules.draw_types)) & rarity_bad, "bad_rarity")
    )
    return scoring.select("event_id", "user_id", "name", reason.alias("reason")).where(F.col("reason").isNotNull())


def repeated_events(events: DataFrame) -> DataFrame:
    """Event ids stored more than once, with the number of copies and of distinct rows.

    Ids are counted first, which shuffles nothing but ids. Only rows of repeated ids
    are then compared whole, nulls equal; keyed by the whole row, exact copies merge
    on the map side, so even a very large group of copies spreads over every task.
    """
    repeated = events.groupBy(F.col("event_id").alias("of")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = events.join(repeated, F.col("event_id").eqNullSafe(F.col("of")), "left_semi")
    per_row = rows.groupBy(F.struct(*events.columns).alias("row")).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy(F.col("row.event_id").alias("event_id")).agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )


def approx_player_counts(events: DataFrame, rules: ContestRules, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per scoring event type in the window (HyperLogLog++)."""
    window = filter_event_types(filter_time_window(events, rules), rules.scoring_types)
    return window.groupBy("name").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("players"))


def approx_score_quantiles(scores: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Score at fixed quantiles from one approximate-percentile pass; rank error <= n / accuracy."""
    qs = scores.agg(F.percentile_approx(F.col("score").cast("double"), list(probabilities), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*(F.lit(float(p)) for p in probabilities)).alias("p"), F.col("q").alias("score"))
    return qs.select(F.explode(pairs).alias("z")).select(F.col("z.p").alias("p"), F.col("z.score").alias("score"))


def heaviest_players(events: DataFrame, rules: ContestRules, k: int = 10) -> DataFrame:
    """The ``k`` players with the most events in the window, any type.

    Counts are exact: a per-player count aggregates partially on the map side, so
    a player with a third of all rows costs one partial count per partition, and
    the top ``k`` is a bounded merge.
    """
    window = filter_time_window(events, rules).where(F.col("user_id").isNotNull())
    counts = window.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("events"))
    return counts.orderBy(F.col("events").desc(), F.col("user_id")).limit(k)


def event_counts_by_hour(events: DataFrame, rules: ContestRules) -> DataFrame:
    """Scoring events per UTC hour of creation and type, late rows in their own hour."""
    scoring = filter_event_types(events, rules.scoring_types)
    return scoring.groupBy(F.date_trunc("hour", F.col("created_at")).alias("hour"), "name").agg(
        F.count(F.lit(1)).cast("bigint").alias("events")
    )
