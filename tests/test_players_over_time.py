"""Retention, players of ranges of days and change points against plain versions."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest

from podium.operators import changes, retention
from podium.operators.scoring import score_event_rows
from podium.plans import jobs
from podium.rules import DEFAULT_RULES
from podium.sources.sinks import Publication
from podium.sources.tables import ContestTables

from . import builders as b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    if not (data_dir / request.param).is_dir():
        pytest.skip("no such tables")
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def players(spark, tables):
    """The days of each day's players."""
    rows = ContestTables(spark, tables).game_events.where("user_id IS NOT NULL AND created_at IS NOT NULL")
    days = defaultdict(set)
    for r in rows.selectExpr("user_id", "to_date(created_at) AS day").distinct().collect():
        days[r["user_id"]].add(r["day"])
    return days


def test_retention(spark, tables, players):
    size = Counter(min(days) for days in players.values())
    back = Counter((min(days), (day - min(days)).days) for days in players.values() for day in days)
    expected = {(first, later, size[first], n, n / size[first]) for (first, later), n in back.items()}
    assert {tuple(r) for r in jobs.retention_by_cohort(spark, tables).collect()} == expected


def test_players_of_every_range(spark, tables, players):
    found = {(r[0], r[1]): r[2] for r in jobs.daily_player_sketches(spark, tables).collect()}
    days = sorted(set().union(*players.values()))
    assert set(found) == {(a, z) for a in days for z in days if a <= z}
    for (first, last), estimate in found.items():
        exact = sum(any(first <= day <= last for day in played) for played in players.values())
        assert abs(estimate - exact) <= 0.05 * exact


def test_new_events_change_only_their_days(spark, scratch):
    store = Publication(spark, str(scratch))
    play = lambda *rows: b.events(spark, [(user, None, None, b.MID + timedelta(days=d)) for user, d in rows])
    assert retention.summarize_players(store, play(("1", 0), ("2", 0), ("1", 1), ("1", 1))) == ["2025-09-24", "2025-09-25"]
    assert retention.summarize_players(store, play(("3", 1), ("1", 1))) == ["2025-09-25"]
    assert retention.summarize_players(store, play()) == []
    day = lambda d: date(2025, 9, 24 + d)
    found = {(r[0], r[1]): round(r[2]) for r in retention.players_by_range(store).collect()}
    assert found == {(day(0), day(0)): 2, (day(0), day(1)): 3, (day(1), day(1)): 2}


def test_change_points(spark, tables):
    hourly = defaultdict(lambda: [0] * 144)
    for r in score_event_rows(ContestTables(spark, tables).game_events, DEFAULT_RULES, keep=("created_at",)).where("is_reward AND user_id IS NOT NULL").selectExpr("user_id", "unix_micros(created_at) AS at", "points").collect():
        hourly[r["user_id"]][(r["at"] - int(b.START.timestamp()) * 1_000_000) // 3_600_000_000] += int(r["points"])
    found = {r["user_id"]: r for r in jobs.score_change_points(spark, tables).collect()}
    assert set(found) == {user for user, x in hourly.items() if len(set(x)) > 1}
    for user, row in found.items():
        x, total, running, far = hourly[user], sum(hourly[user]), 0, []
        for k in range(1, 144):
            running += x[k - 1]
            far.append(abs(running - Fraction(k * total, 144)))
        k = far.index(max(far)) + 1
        spread = (sum((v - total / 144) ** 2 for v in x) / 144) ** 0.5
        expected = sum(x[:k]) / k, sum(x[k:]) / (144 - k), float(max(far)) / (12 * spread)
        assert int(row["changed_at"].timestamp()) == int((b.START + timedelta(hours=k)).timestamp())
        assert tuple(row)[2:5] == pytest.approx(expected) and row["flagged"] == (row["strength"] > 1.63)


def test_planted_jump_is_flagged(spark):
    at = lambda h: b.START + timedelta(hours=h)
    rows = [("steady", "ClaimQuestAction", b.direct(5 + h % 2), at(h)) for h in range(144)]
    rows += [("sold", "ClaimQuestAction", b.direct(5 if h < 100 else 50), at(h)) for h in range(144)]
    found = {r["user_id"]: r for r in changes.score_change_points(b.events(spark, rows), DEFAULT_RULES).collect()}
    assert found["sold"]["flagged"] and not found["steady"]["flagged"]
    assert (found["sold"]["points_before"], found["sold"]["points_after"]) == (5, 50)
