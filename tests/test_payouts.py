"""Player profiles, payout checks, contests in series and the filed event log."""

from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from podium.operators import eligibility, profiles, scoring
from podium.plans import contest, jobs, payouts
from podium.rules import DEFAULT_RULES
from podium.sources import archive
from podium.sources.sinks import Publication
from podium.sources.tables import ContestTables

from . import builders as b

CLAIM, DRAW = "ClaimQuestAction", "SpendLootAction"


def rows_of(df):
    return sorted(map(str, (tuple(r) for r in df.collect())))


def test_profiles_match_a_plain_walk_over_the_events(spark, sf_small):
    t = ContestTables(spark, sf_small)
    banned = eligibility.distinct_ids(t.banned_ids)
    found = {r["user_id"]: r for r in profiles.player_profiles(t.game_events, t.accounts, banned).collect()}
    times, counts = defaultdict(list), defaultdict(int)
    for user, at in t.game_events.select("user_id", F.unix_micros("created_at")).collect():
        if user is not None:
            counts[user] += 1
            times[user] += [] if at is None else [at]
    names, made = defaultdict(set), {r["user_id"]: r["created_at"] for r in eligibility.current_accounts(t.accounts).collect()}
    for r in t.accounts.collect():
        names[r["user_id"]] |= {r["username"]} - {None}
    bans = {r["user_id"] for r in banned.collect()}
    assert found.keys() == counts.keys()
    for user, n in counts.items():
        at, longest, start = sorted(times[user]), None, None
        for k, now in enumerate(at):
            start = now if k == 0 or now - at[k - 1] > 1_800_000_000 else start
            longest = max(longest or 0, (now - start) // 1_000_000)
        age = None
        if at and made.get(user):
            age = (at[0] - (made[user] - datetime(1970, 1, 1)) // timedelta(microseconds=1)) // 1_000_000
        expected = (user, n, len({x // 86_400_000_000 for x in at}), longest, user in made, len(names[user]), age, user in bans)
        assert tuple(found[user]) == expected


def test_profile_of_events_without_a_time(spark):
    events = b.events(spark, [("1", CLAIM, None, None), ("1", CLAIM, None), ("2", CLAIM, None, None), (None, CLAIM, None)])
    # The builder replaces a missing time, so it is taken away here.
    events = events.withColumn("created_at", F.when(~F.col("event_id").isin(1000, 1002), F.col("created_at")))
    found = {r["user_id"]: tuple(r)[1:4] for r in profiles.player_profiles(
        events, b.accounts(spark, []), eligibility.distinct_ids(b.bans(spark, []))).collect()}
    assert found == {"1": (2, 1, 0), "2": (1, 0, None)}


def test_statement_ends_at_the_paid_score(spark, sf_small):
    t = ContestTables(spark, sf_small)
    report = {r["user_id"]: r for r in jobs.payout_report(spark, sf_small).collect() if r["tokens"] or r["usd"]}
    per_player = defaultdict(list)
    for r in jobs.score_statement(spark, sf_small).collect():
        per_player[r["user_id"]].append(r)
    assert per_player.keys() == report.keys()
    counted = {r["user_id"]: r["count"] for r in scoring.counted_events(t.game_events, DEFAULT_RULES).groupBy("user_id").count().collect()}
    for user, rows in per_player.items():
        paid = report[user]
        assert len(rows) == counted[user]
        for r in rows:
            upto = [x for x in rows if x["created_at"] <= r["created_at"]]
            assert r["points_so_far"] == sum(x["points"] for x in upto)
            assert r["bonus_items_so_far"] == sum(x["bonus_items"] for x in upto)
        last = max(rows, key=lambda r: r["created_at"])
        assert (last["score_so_far"], last["points_so_far"], last["rank"]) == (paid["score"], paid["points"], paid["rank"])


def test_corrections_follow_late_events_and_bans(spark):
    late = b.END + timedelta(hours=1)
    events = b.events(spark, [
        ("1", CLAIM, b.direct(30)), ("2", CLAIM, b.direct(20)), ("3", CLAIM, b.direct(10)),
        ("3", CLAIM, b.direct(15), b.MID, late), ("4", CLAIM, b.direct(1)),
    ])
    accounts = b.accounts(spark, [(u, f"n{u}", b.OLD) for u in "1234"])
    bans = b.bans(spark, ["1"]).withColumn("added_at", F.lit(late))
    prizes = spark.createDataFrame([(1, 9, 3), (2, 5, 2), (3, 1, 1)], "rank int, tokens int, usd int")
    prizes = prizes.select("rank", F.col("tokens").cast("decimal(38,6)"), F.col("usd").cast("decimal(38,6)"))
    found = payouts.payout_corrections(events, accounts, bans, prizes, DEFAULT_RULES, b.END).collect()
    # Paid: 1, 2, 3. Final, without the banned player: 3 (25 points), 2 (20), 4 (1).
    assert {(r["user_id"], r["rank_paid"], r["rank_final"], int(r["tokens_due"]), int(r["usd_due"])) for r in found} == {
        ("1", 1, None, -9, -3), ("3", 3, 1, 8, 2), ("4", 4, 3, 1, 1)}


def test_series_runs_each_contest_under_its_own_rules(spark, sf_small, scratch):
    t = ContestTables(spark, sf_small)
    series = jobs.SERIES | {"nothing": DEFAULT_RULES.with_window(*jobs.EMPTY_WINDOW)}
    found = jobs.run_series(t, str(scratch / "series"), series)
    for name, rules in series.items():
        alone = contest.contest_leaderboard(t.game_events, t.accounts, t.banned_ids, rules)
        assert rows_of(found.where(F.col("contest") == name).drop("contest")) == rows_of(alone)
        published = Publication(spark, str(scratch / "series" / name))
        assert published.read_latest("leaderboard", "csv").columns == list(contest.PUBLISHED_HEADER)


def test_filed_days_follow_the_log(spark, sf_small, scratch):
    t, filed = ContestTables(spark, sf_small), Publication(spark, str(scratch / "filed"))
    assert archive.filed_events(filed).count() == 0
    events = t.game_events
    archive.file_events(filed, events)
    first = filed.latest()
    archive.file_events(filed, events)
    assert filed.latest() == first  # nothing changed, nothing written
    assert rows_of(archive.filed_events(filed).drop("day")) == rows_of(events)
    window = archive.filed_events(filed, DEFAULT_RULES)
    assert rows_of(scoring.raw_scores(window, DEFAULT_RULES)) == rows_of(scoring.raw_scores(events, DEFAULT_RULES))
    # A repeated row changes its day alone; a day that is gone from the log goes.
    more = events.where("created_at >= '2025-09-22' or created_at is null")
    more = more.union(more.where("created_at is not null").limit(1))
    archive.file_events(filed, more)
    assert rows_of(archive.filed_events(filed).drop("day")) == rows_of(more)
    written = [p.name for p in (scratch / "filed" / f"v={filed.latest()}").iterdir() if p.is_dir()]
    assert len(written) == 1


def test_contest_reads_only_filed_days_of_its_window(spark, sf_small, scratch):
    t, filed = ContestTables(spark, sf_small), Publication(spark, str(scratch / "filed"))
    archive.file_events(filed, t.game_events)
    rules = replace(jobs.SERIES["weekend"], top_n=20)
    # A file that no reader can open, made up here, in a day before the window.
    before = scratch / "filed" / f"v={filed.latest()}" / "filed=2025-09-21"
    (before / "part-broken.parquet").write_text("not a table")
    with pytest.raises(Exception, match="part-broken"):
        archive.filed_events(filed).collect()
    board = jobs.run_contest(t, Publication(spark, str(scratch / "run")), rules, archive.filed_events(filed, rules))
    assert rows_of(board) == rows_of(contest.contest_leaderboard(t.game_events, t.accounts, t.banned_ids, rules))


def test_current_accounts_follow_a_shrunken_export(spark, scratch):
    folder = str(scratch / "tables")
    early = datetime(2025, 9, 1, tzinfo=timezone.utc)
    for ids in ("123", "12"):
        b.accounts(spark, [(u, u, b.OLD, early) for u in ids]).write.mode("overwrite").parquet(f"{folder}/accounts.parquet")
        assert sorted(r["user_id"] for r in jobs.current_accounts(spark, folder).collect()) == list(ids)


def test_contest_on_filed_days_equals_the_log(spark, sf_small):
    t = ContestTables(spark, sf_small)
    board = contest.contest_leaderboard(t.game_events, t.accounts, t.banned_ids, DEFAULT_RULES)
    assert rows_of(jobs.archived_contest(spark, sf_small)) == rows_of(board)
