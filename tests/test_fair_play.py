"""Lucky draws, late points, look-alike names, linked accounts and scoring trials against plain versions."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from podium.operators import fairness, lateness, links, lookalikes
from podium.operators.eligibility import current_accounts
from podium.operators.scoring import explode_items
from podium.plans import custom, jobs
from podium.rules import DEFAULT_RULES
from podium.sources.tables import ContestTables

from . import builders as b

CLAIM, DRAW = "ClaimQuestAction", "SpendLootAction"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    if not (data_dir / request.param).is_dir():
        pytest.skip("no such tables")
    return str(data_dir / request.param)


def test_chances_follow_published_tables():
    # Critical values of the chi-square distribution at 5 % and 1 %.
    for freedom, five, one in [(1, 3.841, 6.635), (2, 5.991, 9.210), (3, 7.815, 11.345), (4, 9.488, 13.277), (9, 16.919, 21.666), (30, 43.773, 50.892)]:
        assert fairness.chance_of_more(five, freedom) == pytest.approx(0.05, rel=1e-3)
        assert fairness.chance_of_more(one, freedom) == pytest.approx(0.01, rel=2e-3)
    assert fairness.chance_of_more(0.0, 4) == 1 and fairness.chance_of_more(5000.0, 4) == 0


def test_fairness_of_draws(spark, tables):
    events = ContestTables(spark, tables).game_events
    items = explode_items(events, DEFAULT_RULES, keep=("platform", "created_at")).where("rarity IS NOT NULL")
    cells = defaultdict(Counter)
    for platform, day, kind in items.select("platform", F.to_date("created_at").cast("string"), "rarity").collect():
        cells["platform", platform][kind] += 1
        cells["day", day][kind] += 1
    kinds = sum((n for (dimension, _), n in cells.items() if dimension == "day"), Counter())
    total = kinds.total()
    found = {(r["dimension"], r["value"]): r for r in jobs.draw_fairness(spark, tables).collect()}
    assert found.keys() == cells.keys()
    for group, n in cells.items():
        share = n.total() / total
        expected = sum(
            (o - s * kinds[k]) ** 2 / (s * kinds[k])
            for k in kinds for o, s in ((n[k], share), (kinds[k] - n[k], 1 - share))
        )
        assert found[group]["items"] == n.total()
        assert found[group]["chi_square"] == pytest.approx(expected, rel=1e-9)


def test_unfair_platform_is_flagged(spark):
    rng = random.Random(5)
    rows = [("1", DRAW, b.items(*(rng.choice([0, 1, 2]) for _ in range(10)))) for _ in range(300)]
    lucky = [("2", DRAW, b.items(*(rng.choice([0, 1, 2, 2, 2]) for _ in range(10)))) for _ in range(100)]
    events = b.events(spark, rows).unionByName(b.events(spark, lucky).withColumn("platform", F.lit(None).cast("string")))
    found = {(r["dimension"], r["value"]): r for r in fairness.draw_fairness(events, DEFAULT_RULES).collect()}
    assert found["platform", None]["flagged"] and found["platform", "ios"]["flagged"]
    only_day = found["day", str(b.MID.date())]
    assert (only_day["items"], only_day["chi_square"], only_day["p_value"], only_day["flagged"]) == (4000, None, None, False)
    assert fairness.draw_fairness(events.limit(0), DEFAULT_RULES).count() == 0


def test_late_points_are_forecast(spark, tables):
    events = ContestTables(spark, tables).game_events
    rows = {r["day"]: r for r in jobs.lateness_forecast(spark, tables).collect()}
    points = jobs.sum_points(spark, tables).agg(F.sum("points")).first()[0]
    assert sum(r["points_received"] + r["points_late"] for r in rows.values()) == points
    known = lateness.lateness_forecast(events.where(F.col("received_at") < F.lit(jobs.AS_OF)), DEFAULT_RULES, jobs.AS_OF)
    for r in known.collect():
        assert r["points_late"] == 0 and r["points_forecast"] == pytest.approx(rows[r["day"]]["points_forecast"])


def test_forecast_is_close_where_delays_are_steady(spark):
    rng = random.Random(3)
    rows, squares = [], 0
    for _ in range(20_000):
        created = b.END - timedelta(minutes=rng.uniform(0, 9 * 1440))
        received = created + timedelta(minutes=rng.uniform(60, 5 * 1440) if rng.random() < 0.2 else 0.05)
        amount = rng.randint(1, 9)
        rows.append(("1", CLAIM, b.direct(amount), created, received))
        squares += amount**2 if received >= b.END else 0
    found = lateness.lateness_forecast(b.events(spark, rows), DEFAULT_RULES, b.END).collect()
    late = int(sum(r["points_late"] for r in found))
    assert late > 1000
    assert abs(sum(r["points_forecast"] for r in found) - late) <= 0.1 * late + 4 * squares**0.5


def edits(a: str, z: str) -> int:
    row = list(range(len(z) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(z, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lookalikes_equal_a_full_search(spark):
    rng = random.Random(1)
    names = ["".join(rng.choice("abé😀") for _ in range(rng.randint(1, 9))) for _ in range(250)] + ["Straße", "STRASSE", "strase", " a"]
    people = spark.createDataFrame([(str(i), name) for i, name in enumerate(names)], "user_id string, username string")
    winners = people.where("user_id % 5 = 0 OR username = 'Straße'")
    expected = {
        (w["user_id"], str(i), d)
        for w in winners.collect() for i, name in enumerate(names)
        if str(i) != w["user_id"] and (d := edits(w["username"].upper(), name.upper())) <= 2
    }
    found = lookalikes.name_lookalikes(winners, people).collect()
    assert {(r["winner_id"], r["user_id"], r["distance"]) for r in found} == expected
    assert len(found) == len(expected)


def test_lookalikes_of_paid_players(spark, tables):
    stored = {r["user_id"]: r["username"] for r in current_accounts(ContestTables(spark, tables).accounts).collect()}
    paid = {r["user_id"] for r in jobs.payout_report(spark, tables).collect() if r["tokens"] or r["usd"]}
    for r in jobs.name_lookalikes(spark, tables).collect():
        assert r["winner_id"] in paid and r["winner_id"] != r["user_id"]
        assert (stored[r["winner_id"]], stored[r["user_id"]]) == (r["winner_name"], r["username"])
        assert edits(r["winner_name"].upper(), r["username"].upper()) == r["distance"] <= 2


def test_linked_accounts_equal_a_full_comparison(spark):
    rng = random.Random(2)
    played = {}
    for person in range(60):
        seconds = rng.sample(range(100_000), rng.randint(3, 40))
        for account in range(rng.randint(1, 5)):
            played[f"{person}-{account}"] = {s for s in seconds if rng.random() < 0.9}
    played |= {f"copy-{i}": set(range(10)) for i in range(50)}
    rows = [(u, None, None, b.MID + timedelta(seconds=s, milliseconds=rng.randint(0, 900))) for u, at in played.items() for s in at for _ in range(2)]
    group = {u: u for u, at in played.items() if len(at) >= 5}
    for _ in range(6):
        for a in group:
            near = [group[z] for z in group if 2 * len(played[a] & played[z]) >= len(played[a] | played[z])]
            group[a] = min(near)
    sizes = Counter(group.values())
    found = {tuple(r) for r in links.linked_accounts(b.events(spark, [*rows, (None, None, None), ("x", None, None, None)])).collect()}
    assert found == {(u, g, sizes[g]) for u, g in group.items() if sizes[g] > 1}
    assert links.linked_accounts(b.events(spark, rows).limit(0)).count() == 0


def test_trial_shows_changed_prizes(spark, tables):
    t = ContestTables(spark, tables)
    now = {r["user_id"]: r for r in jobs.payout_report(spark, tables).collect()}
    columns = [c for c in t.game_events.columns if c != "received_at"]
    once = spark.createDataFrame([], t.game_events.schema).unionByName(t.game_events.dropDuplicates(columns))
    board = jobs.contest.contest_leaderboard(once, t.accounts, t.banned_ids, DEFAULT_RULES)
    trial = {r["user_id"]: r for r in jobs.contest.payout_report(board, jobs._prizes(t), DEFAULT_RULES).collect()}
    prize = lambda report, u: (report[u]["tokens"], report[u]["usd"]) if u in report else (0, 0)
    rank = lambda report, u: report[u]["rank"] if u in report else None
    expected = {
        (u, rank(now, u), rank(trial, u), prize(now, u)[0], prize(trial, u)[0], prize(now, u)[1], prize(trial, u)[1])
        for u in now.keys() | trial.keys() if prize(now, u) != prize(trial, u)
    }
    assert {tuple(r) for r in jobs.scoring_trial(spark, tables).collect()} == expected
    assert jobs.scoring_trial(spark, tables, custom.SCORING_SQL).count() == 0


def test_trial_needs_every_column(spark, sf_small):
    with pytest.raises(ValueError, match="bonus_items"):
        jobs.scoring_trial(spark, sf_small, "SELECT user_id, 1 AS score, 1 AS points FROM {events}")
    with pytest.raises(ValueError, match="username"):
        jobs.scoring_trial(spark, sf_small, eligibility_query="SELECT user_id FROM {accounts}")
