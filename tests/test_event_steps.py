"""The single scoring steps against a plain reading of every counted event."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from podium.plans import contest, jobs
from podium.sources.tables import ContestTables

from .builders import END, START

REWARDS = ("ClaimQuestAction", "UnlockQuestAction")


def text(value):
    return None if value is None else value if isinstance(value, str) else json.dumps(value)


def member(value, *names):
    for name in names:
        value = value.get(name) if isinstance(value, dict) else None
    return value


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    """The tables' folder and their counted events, payloads read with the json module."""
    folder = data_dir / request.param
    if not folder.is_dir():
        pytest.skip("no such tables")
    rows = ContestTables(spark, str(folder)).game_events.selectExpr("event_id", "user_id", "unix_micros(created_at) AS at", "name", "payload").collect()
    first, last = (int(t.timestamp()) * 1_000_000 for t in (START, END))
    counted = [r for r in rows if r["at"] is not None and first <= r["at"] < last and r["name"] in (*REWARDS, "SpendLootAction")]
    return str(folder), [(r["event_id"], r["user_id"], r["name"] in REWARDS, json.loads(r["payload"] or "null")) for r in counted]


def amounts(doc):
    return text(member(doc, "output", "points", "amount")), text(member(doc, "output", "rewards", "points", "amount"))


def drawn(doc):
    output = member(doc, "output")
    return [member(i, "rarity") for i in output] if isinstance(output, list) else []


def number(value):
    return None if value is None else int(value)


def same(found, expected):
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_reward_steps(spark, case):
    folder, events = case
    rewards = [(e, u, amounts(doc)) for e, u, is_reward, doc in events if is_reward]
    points = lambda found: sum(int(a or 0) for a in found)
    same(jobs.json_path_text_job(spark, folder), [(e, *a) for e, _, a in rewards])
    same(jobs.strict_amount_job(spark, folder), [(e, *(int(x or 0) for x in a)) for e, _, a in rewards])
    same(jobs.event_points_job(spark, folder), [(e, u, points(a)) for e, u, a in rewards])
    sums = defaultdict(int)
    for _, user, found in rewards:
        sums[user] += points(found)
    same(jobs.sum_points(spark, folder), sums.items())


def test_draw_steps(spark, case):
    folder, events = case
    draws = [(e, u, drawn(doc)) for e, u, is_reward, doc in events if not is_reward]
    items = [(e, u, k, number(r)) for e, u, found in draws for k, r in enumerate(found, 1)]
    same(jobs.json_array_or_empty_job(spark, folder), [(e, u, len(found)) for e, u, found in draws])
    same(jobs.explode_items(spark, folder), items)
    same(jobs.json_item_int_job(spark, folder), [(e, k, r) for e, _, k, r in items])
    bonus = defaultdict(int)
    for _, user, _, rarity in items:
        bonus[user] += rarity == 2
    same(jobs.count_bonus_items(spark, folder), bonus.items())


def test_both_metrics(spark, case):
    folder, events = case
    routed, points, bonus = [], defaultdict(int), defaultdict(int)
    for event, user, is_reward, doc in events:
        if is_reward:
            value = sum(int(a or 0) for a in amounts(doc))
            routed.append((event, user, "reward", value, None))
            points[user] += value
        else:
            found = drawn(doc)
            value = sum(number(r) == 2 for r in found)
            routed.append((event, user, "draw", None, value))
            if found:
                bonus[user] += value
    same(jobs.route_event_types(spark, folder), routed)
    merged = [(u, points.get(u), bonus.get(u)) for u in {*points, *bonus} - {None}]
    merged += [(None, points[None], None)] * (None in points) + [(None, None, bonus[None])] * (None in bonus)
    same(jobs.merge_metrics(spark, folder), merged)
    same(jobs.fill_missing_metrics(spark, folder), [(u, p or 0, b or 0) for u, p, b in merged])


def test_late_events_change_ranks_as_two_runs_show(spark, case):
    folder, _ = case
    t = ContestTables(spark, folder)
    cut = datetime(2025, 9, 29, 16, tzinfo=timezone.utc)
    boards = [
        {r["user_id"]: (r["position"], r["score"]) for r in contest.contest_leaderboard(e, t.accounts, t.banned_ids, jobs.RULES).collect()}
        for e in (t.game_events.where(t.game_events["received_at"] < cut), t.game_events)
    ]
    none = (None, None)
    pairs = {u: (boards[0].get(u, none), boards[1].get(u, none)) for u in boards[0].keys() | boards[1].keys()}
    same(jobs.late_event_rank_changes(spark, folder), [(u, b[0], a[0], b[1], a[1]) for u, (b, a) in pairs.items()])
