"""Live views: rows arriving in batches, a restart in between, and late rows."""

from collections import Counter
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from podium.operators import scoring
from podium.plans import contest
from podium.rules import DEFAULT_RULES
from podium.sources.sinks import Publication
from podium.streaming import changes, live, sessions
from podium.streaming.changes import current_rows

from . import builders as b


def land(df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def arrivals(spark):
    late = b.MID + timedelta(days=6)  # received after the window closed, created inside it
    first = b.events(spark, [("1", "ClaimQuestAction", b.direct(10)), ("2", "SpendLootAction", b.items(2, 1)),
                             (None, "ClaimQuestAction", b.direct(3))])
    second = b.events(spark, [("1", "SpendLootAction", b.items(2)), ("3", "UnlockQuestAction", b.nested("7")),
                              ("2", "SpendLootAction", b.items()), ("1", "ClaimQuestAction", b.direct(10))])
    third = b.events(spark, [("4", "ClaimQuestAction", b.direct(50), b.MID, late), (None, "SpendLootAction", b.items(2)),
                             ("1", "LoginAction", "{bad")])
    return [first, second, third]


def test_live_scores_survive_a_restart(spark, scratch, arrivals):
    landing, table = str(scratch / "landing"), Publication(spark, str(scratch / "metrics"))
    checkpoint = str(scratch / "checkpoint")
    for i, batch in enumerate(arrivals):
        land(batch, landing, f"part{i}")
        # Each arrival is processed by a fresh query that resumes from the checkpoint.
        live.start_live_scores(live.event_stream(spark, landing, max_files_per_trigger=1), table, checkpoint).awaitTermination()
    # A rerun with nothing new adds nothing.
    live.start_live_scores(live.event_stream(spark, landing), table, checkpoint).awaitTermination()
    everything = arrivals[0].unionByName(arrivals[1]).unionByName(arrivals[2])
    expected = rows(scoring.raw_scores(everything, DEFAULT_RULES))
    assert rows(live.scores_from_metrics(current_rows(table), DEFAULT_RULES)) == expected
    assert sum(expected.values()) == 6


def test_live_leaderboard_republishes_each_batch(spark, scratch, arrivals):
    landing = str(scratch / "landing")
    scores, board = Publication(spark, str(scratch / "metrics")), Publication(spark, str(scratch / "board"))
    acc = b.accounts(spark, [("1", "one", b.OLD), ("2", "two", b.OLD), ("3", "three", b.OLD), ("4", "four", b.CUTOFF)])
    bans = b.bans(spark, ["3"])
    for i, batch in enumerate(arrivals):
        land(batch, landing, f"part{i}")
        live.start_live_scores(live.event_stream(spark, landing), scores, str(scratch / "cp"), board=(board, acc, bans)).awaitTermination()
    everything = arrivals[0].unionByName(arrivals[1]).unionByName(arrivals[2])
    expected = contest.contest_leaderboard(everything, acc, bans, DEFAULT_RULES)
    assert rows(board.read_latest().select(*contest.LEADERBOARD_COLUMNS)) == rows(expected)
    assert board.committed().count() == 3


def test_malformed_counted_payload_stops_the_stream(spark, scratch):
    landing = str(scratch / "landing")
    # A made-up corrupted payload for the test.
    land(b.events(spark, [("1", "ClaimQuestAction", "{bad")]), landing, "part0")
    query = live.start_live_scores(live.event_stream(spark, landing), Publication(spark, str(scratch / "m")), str(scratch / "cp"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        query.awaitTermination()


def test_live_counts_put_late_rows_in_their_own_hour(spark, scratch, arrivals):
    landing, table = str(scratch / "landing"), Publication(spark, str(scratch / "counts"))
    for i, batch in enumerate(arrivals):
        land(batch, landing, f"part{i}")
        live.start_live_event_counts(live.event_stream(spark, landing), table, str(scratch / "cp")).awaitTermination()
    got = {(r["name"], r["events"]) for r in current_rows(table).collect()}
    assert got == {("ClaimQuestAction", 4), ("SpendLootAction", 4), ("UnlockQuestAction", 1)}


def test_a_table_of_part_files_is_read_once(spark, data_dir, scratch):
    events = spark.read.parquet(str(data_dir / "sf0.001" / "game_events.parquet"))
    events.repartition(3).write.parquet(str(scratch / "game_events.parquet"))
    events.write.parquet(str(scratch / "old" / "game_events.parquet"))
    counted = {tuple(r) for r in live.live_event_counts(spark, str(scratch)).collect()}
    assert counted == {tuple(r) for r in live.live_event_counts(spark, str(data_dir / "sf0.001")).collect()} and counted


def plain_sessions(events):
    """Sessions by walking through each player's sorted events."""
    found, by_player = Counter(), {}
    for r in events.where("user_id IS NOT NULL AND created_at IS NOT NULL").select("user_id", "created_at").collect():
        by_player.setdefault(r[0], []).append(r[1])
    for player, times in by_player.items():
        times.sort()
        starts = [0, *(k for k in range(1, len(times)) if times[k] - times[k - 1] > timedelta(minutes=30)), len(times)]
        found.update((player, times[a], times[e - 1], e - a) for a, e in zip(starts, starts[1:]))
    return found


def test_late_events_correct_published_sessions(spark, scratch, monkeypatch):
    monkeypatch.setattr(changes, "WHOLE_EVERY", 2)
    landing, table = str(scratch / "landing"), Publication(spark, str(scratch / "sessions"))
    at = lambda user, *minutes: [(user, "LoginAction", None, b.MID + timedelta(minutes=m)) for m in minutes]
    parts = [
        at("1", 0, 20, 75) + at("2", 5) + [(None, "x", None, b.MID), ("3", "x", None, None)],
        at("1", 500) + at("4", 1, 31, 61.5),
        at("1", 47) + at("2", -60, 5),  # joins the first two sessions of player 1
        at("1", -10, 10),
        at("5", 7),
    ]
    seen = []
    for i, part in enumerate(parts):
        land(b.events(spark, part), landing, f"part{i}")
        # A fresh query resumes from the checkpoint each time.
        sessions.start_live_sessions(live.event_stream(spark, landing), table, str(scratch / "cp")).awaitTermination()
        seen.append(rows(sessions.current_sessions(table)))
        assert seen[-1] == plain_sessions(b.events(spark, [e for p in parts[:i + 1] for e in p]))
    assert [sum(1 for s in now if s[0] == "1") for now in seen] == [2, 3, 2, 2, 2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sessions_of_the_whole_log(spark, data_dir, folder):
    if not (data_dir / folder).is_dir():
        pytest.skip("no such tables")
    events = spark.read.parquet(str(data_dir / folder / "game_events.parquet"))
    assert rows(sessions.live_sessions(spark, str(data_dir / folder))) == plain_sessions(events)
