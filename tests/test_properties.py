"""Properties of whole runs over the sample tables: counts add up, ranks are exact, plans scale."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from podium.operators import eligibility, ranking, scoring
from podium.plans import contest
from podium.rules import DEFAULT_RULES
from podium.sources.tables import ContestTables

RULES = DEFAULT_RULES


@pytest.fixture(scope="module")
def t(spark, sf_small):
    return ContestTables(spark, sf_small)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_funnel_adds_up(t):
    reasons = contest.exclusions(t.game_events, t.accounts, t.banned_ids, RULES)
    f = eligibility.exclusion_funnel(reasons).first()
    assert f["kept"] + f["ineligible"] + f["blocked"] == f["raw_rows"] > 0


def test_single_pass_equals_metric_by_metric(t):
    assert rows(scoring.raw_scores(t.game_events, RULES)) == rows(scoring.raw_scores_by_metric(t.game_events, RULES))


def test_result_does_not_depend_on_partitioning(t):
    base = rows(scoring.raw_scores(t.game_events, RULES))
    shuffled = t.game_events.repartition(13, F.rand(7))
    assert rows(scoring.raw_scores(shuffled, RULES)) == base
    assert rows(scoring.raw_scores(t.game_events.coalesce(1), RULES)) == base


def test_distributed_positions_match_a_global_row_number(spark, t):
    from pyspark.sql import Window

    scores = scoring.raw_scores(t.game_events, RULES).repartition(5)
    numbered = {(r["position"], r["user_id"], r["score"]) for r in ranking.sort_scores(scores).collect()}
    expected = scores.withColumn("position", F.row_number().over(Window.orderBy(*ranking.cut_order())))
    assert numbered == {(r["position"], r["user_id"], r["score"]) for r in expected.collect()}
    positions = sorted(p for p, _, _ in numbered)
    assert positions == list(range(1, len(positions) + 1))


def test_report_ranks_and_prizes(t):
    board = contest.contest_leaderboard(t.game_events, t.accounts, t.banned_ids, RULES)
    prizes = ranking.read_prize_schedule(t.prize_schedule)
    report = contest.payout_report(board, prizes, RULES).collect()
    assert sorted(r["rank"] for r in report) == list(range(1, len(report) + 1))
    banned = {r["user_id"] for r in eligibility.distinct_ids(t.banned_ids).collect()}
    assert not [r for r in report if r["user_id"] in banned]
    totals = ranking.prize_pool_totals(prizes, contest.payout_report(board, prizes, RULES), RULES).first()
    assert totals["awarded_tokens"] <= totals["scheduled_tokens"]
    assert totals["awarded_usd"] <= totals["scheduled_usd"]
    assert all(r["tokens"] == 0 for r in report if r["rank"] > RULES.paid_ranks)


def test_every_leader_is_eligible_and_unbanned(t):
    board = contest.contest_leaderboard(t.game_events, t.accounts, t.banned_ids, RULES)
    reasons = contest.exclusions(t.game_events, t.accounts, t.banned_ids, RULES)
    kept = {r["user_id"] for r in reasons.where(F.col("status") == "kept").collect()}
    assert {r["user_id"] for r in board.collect()} <= kept


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_scoring_plan_scans_once_and_pushes_filters(t):
    plan = _plan(scoring.raw_scores(t.game_events, RULES))
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "In(name" in plan
    # Only the columns scoring reads leave the scan.
    assert "ReadSchema: struct<user_id:string,created_at:timestamp,name:string,payload:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Partial aggregation before the one shuffle keyed by player.
    assert plan.count("Exchange hashpartitioning") == 1


def test_leaderboard_cut_is_a_bounded_top_k(t):
    board = contest.contest_leaderboard(t.game_events, t.accounts, t.banned_ids, RULES)
    plan = board._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_positions_never_move_rows_into_one_partition(spark, t):
    plan = _plan(ranking.sort_scores(scoring.raw_scores(t.game_events, RULES))).splitlines()
    single = [i for i, line in enumerate(plan) if "Exchange SinglePartition" in line]
    # The only single-partition step carries one count per partition, not rows.
    assert len(single) == 1
    assert "HashAggregate(keys=[_part" in plan[single[0] + 1]


def test_rank_changes_read_the_log_once(spark, sf_small):
    from podium.plans import jobs

    plan = _plan(jobs.late_event_rank_changes(spark, sf_small))
    # Both sides read the shared sums written by one scoring pass.
    assert "payload" not in plan


def test_last_day_standings_equal_the_leaderboard(t):
    daily = contest.daily_standings(t.game_events, t.accounts, t.banned_ids, RULES)
    last = daily.where(F.col("day") == scoring.contest_days(RULES)).drop("day")
    board = contest.contest_leaderboard(t.game_events, t.accounts, t.banned_ids, RULES)
    cols = ["position", "user_id", "username", "score", "points", "bonus_items"]
    assert rows(last.select(*cols)) == rows(board.select(*cols))


def test_daily_cut_is_a_partial_top_k(t):
    plan = _plan(contest.daily_standings(t.game_events, t.accounts, t.banned_ids, RULES))
    assert "WindowGroupLimit" in plan and plan.count("FileScan parquet [user_id") >= 1


def test_date_partitions_outside_the_window_are_pruned(spark, t, scratch):
    from pyspark.sql import types as T

    from podium.sources.tables import GAME_EVENTS_SCHEMA, prune_to_window

    folder = str(scratch / "by_date")
    t.game_events.withColumn("created_date", F.to_date("created_at")).write.partitionBy("created_date").parquet(folder)
    schema = T.StructType(GAME_EVENTS_SCHEMA.fields + [T.StructField("created_date", T.DateType())])
    stored = spark.read.schema(schema).parquet(folder)
    pruned = prune_to_window(stored, RULES, "created_date")
    assert rows(scoring.raw_scores(pruned, RULES)) == rows(scoring.raw_scores(t.game_events, RULES))
    plan = _plan(scoring.raw_scores(pruned, RULES))
    assert "PartitionFilters: [isnotnull(created_date" in plan and "created_date" in plan


def test_cluster_settings():
    from podium.session import cluster_settings

    conf = cluster_settings(8000)
    assert conf["spark.sql.shuffle.partitions"] == "24000" and conf["spark.sql.adaptive.enabled"] == "true"


def test_joins_with_accounts_reuse_the_aggregations_partitioning(spark, t):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    previous = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        labelled = eligibility.label_scores(
            scoring.raw_scores(t.game_events, RULES), eligibility.eligible_accounts(t.accounts, RULES),
            eligibility.distinct_ids(t.banned_ids),
        )
        plan = _plan(labelled)
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    # Scores by player, accounts by id and ban ids: one shuffle each, none for the joins.
    assert plan.count("Exchange hashpartitioning") == 3 and plan.count("SortMergeJoin") == 2


def test_one_pass_early_scores_equal_scoring_the_early_rows(t):
    from datetime import datetime, timezone

    as_of = datetime(2025, 9, 29, 16, tzinfo=timezone.utc)
    early, full = scoring.raw_scores_before_and_after(t.game_events, RULES, as_of)
    received = t.game_events.where(F.col("received_at") < F.lit(as_of))
    assert rows(early) == rows(scoring.raw_scores(received, RULES))
    assert rows(full) == rows(scoring.raw_scores(t.game_events, RULES))
