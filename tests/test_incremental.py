"""Scores made from stored daily sums equal scores of the whole log."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from podium.operators.scoring import raw_scores
from podium.plans import incremental, jobs
from podium.rules import DEFAULT_RULES
from podium.sources.sinks import Publication
from podium.sources.tables import ContestTables

from . import builders as b


def bag(df):
    return Counter(map(tuple, df.collect()))


def log(spark, n=200):
    """Made-up events of a few players over all contest days, odd ones included."""
    rng = random.Random(4)
    rows = []
    for _ in range(n):
        user, when = rng.choice(["1", "2", "3", "x ", None]), b.START + timedelta(minutes=rng.randrange(-100, 9_000))
        kind = rng.choice([("ClaimQuestAction", b.both(rng.randrange(-5, 50), "7")), ("SpendLootAction", b.items(2, 1, "2")),
                           ("SpendLootAction", b.items()), ("LoginAction", "{bad")])
        rows.append((user, *kind, when))
    return b.events(spark, [*rows, *rows[:20], ("4", "ClaimQuestAction", None), ("1", "ClaimQuestAction", b.direct(1), None)])


def test_split_and_order_of_deliveries_change_nothing(spark, scratch):
    events = log(spark).cache()
    expected = bag(raw_scores(events, DEFAULT_RULES))
    for case, order in enumerate([(0, 1, 2), (2, 0, 1)]):
        store = Publication(spark, f"{scratch}/{case}")
        for part in order:
            incremental.add_delivery(store, f"part {part}", events.where(f"event_id % 3 = {part}"), DEFAULT_RULES)
        assert bag(incremental.current_scores(store, DEFAULT_RULES)) == expected


def test_only_changed_days_are_written(spark, scratch):
    events, store = log(spark).cache(), Publication(spark, str(scratch))
    assert incremental.current_scores(store, DEFAULT_RULES).collect() == []
    assert len(incremental.add_delivery(store, "first", events, DEFAULT_RULES)) == 7
    days, scores = incremental.stored_days(store), bag(incremental.current_scores(store, DEFAULT_RULES))
    # Handed in again, without events, and without counted events.
    assert incremental.add_delivery(store, "first", events, DEFAULT_RULES) == []
    assert incremental.add_delivery(store, "none", events.limit(0), DEFAULT_RULES) == []
    assert incremental.add_delivery(store, "logins", events.where("name = 'LoginAction'"), DEFAULT_RULES) == []
    assert incremental.stored_days(store) == days
    late = b.events(spark, [("1", "ClaimQuestAction", b.direct(5), b.START + timedelta(days=2))])
    assert incremental.add_delivery(store, "late", late, DEFAULT_RULES) == ["2025-09-25"]
    changed = {day for day, version in incremental.stored_days(store).items() if version != days[day]}
    assert changed == {"2025-09-25"}
    bad = b.events(spark, [("1", "ClaimQuestAction", b.direct(5)), ("2", "ClaimQuestAction", b.direct("x"))])
    after = bag(incremental.current_scores(store, DEFAULT_RULES))
    assert after != scores and after == bag(raw_scores(events.union(late), DEFAULT_RULES))
    with pytest.raises(Exception, match="invalid amount"):
        incremental.add_delivery(store, "bad", bad, DEFAULT_RULES)
    assert bag(incremental.current_scores(store, DEFAULT_RULES)) == after


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_log(spark, data_dir, folder):
    if not (data_dir / folder).is_dir():
        pytest.skip("no such tables")
    tables = str(data_dir / folder)
    expected = bag(raw_scores(ContestTables(spark, tables).game_events, DEFAULT_RULES))
    assert bag(jobs.incremental_scores(spark, tables)) == expected
