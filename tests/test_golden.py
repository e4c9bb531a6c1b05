"""A hand-derived contest: every scoring, eligibility and ranking rule on a few rows."""

from dataclasses import replace
from decimal import Decimal

import pytest

from podium.operators import eligibility, ranking, scoring
from podium.plans import contest
from podium.rules import DEFAULT_RULES

from . import builders as b

RULES = replace(DEFAULT_RULES, paid_ranks=4)


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up players, names and payloads, some deliberately corrupted.
    ev = b.events(spark, [
        ("10", "ClaimQuestAction", b.both(60, "40"), b.START),            # start is inclusive; both paths add
        ("10", "SpendLootAction", '{"output":[{"rarity":2},{"rarity":"2"},{"rarity":1},7,null]}'),
        ("10", "ClaimQuestAction", b.direct(999), b.END),                  # end is exclusive
        ("9", "UnlockQuestAction", b.nested(100)),
        ("9", "SpendLootAction", b.items(2, 2)),                           # full tie with 10
        ("20", "ClaimQuestAction", b.direct(120)),                         # same score, more points
        ("20", "SpendLootAction", '{"output":{"rarity":2}}'),              # an object is not an array
        ("30", "SpendLootAction", b.items(2)),                             # draws only
        ("31", "ClaimQuestAction", b.direct("")),                          # empty amount
        ("32", "SpendLootAction", b.items()),                              # absent from scores
        ("33", "SpendLootAction", b.items(0)),                             # present with zeros
        ("34", "LoginAction", "{bad"),                                     # never parsed
        ("35", "claimquestaction", b.direct(70)),                          # type case matters
        ("36", "ClaimQuestAction", b.direct(70), None),                    # null time never counts
        ("LINE1", "ClaimQuestAction", b.direct(500)),                      # excluded prefix
        ("40", "ClaimQuestAction", b.direct(400)),                         # too new and blocked
        ("50", "ClaimQuestAction", b.direct(300)),                         # blocked
        ("60", "ClaimQuestAction", b.direct(200)),                         # no account row
        (None, "ClaimQuestAction", b.direct(5)),                           # null key
        (None, "SpendLootAction", b.items(2)),                             # null keys stay apart
    ])
    acc = b.accounts(spark, [
        ("9", "amy", b.OLD), ("10", "Zed", b.OLD), ("20", "Hidden Hero", b.OLD), ("30", "", b.OLD),
        ("31", None, b.OLD), ("32", "Idle", b.OLD), ("33", " ", b.OLD), ("40", "Late", b.CUTOFF),
        ("50", "Blocked", b.OLD), ("LINE1", "Lin", b.OLD),
    ])
    bans = b.bans(spark, ["40", " 50\t"])
    prizes = b.prize_rows(spark, [("1", "1,000", "31"), ("2", "600", "18.6"), ("3", "400", "12.4"), ("5", "100", "3.1")])
    return ev, acc, bans, prizes


def test_raw_scores(tables):
    ev, *_ = tables
    got = sorted((tuple(r) for r in scoring.raw_scores(ev, RULES).collect()), key=repr)
    D = Decimal
    want = sorted([
        ("10", D("120.00"), D(100), 2), ("9", D("120.00"), D(100), 2), ("20", D("120.00"), D(120), 0),
        ("30", D("0.00"), D(0), 1), ("31", D("0.00"), D(0), 0), ("33", D("0.00"), D(0), 0),
        ("LINE1", D("500.00"), D(500), 0), ("40", D("400.00"), D(400), 0), ("50", D("300.00"), D(300), 0),
        ("60", D("200.00"), D(200), 0), (None, D("5.00"), D(5), 0), (None, D("0.00"), D(0), 1),
    ], key=repr)
    assert got == want


def test_single_pass_equals_metric_by_metric(tables):
    ev, *_ = tables
    a = sorted((tuple(r) for r in scoring.raw_scores(ev, RULES).collect()), key=repr)
    c = sorted((tuple(r) for r in scoring.raw_scores_by_metric(ev, RULES).collect()), key=repr)
    assert a == c


def test_exclusions(tables):
    ev, acc, bans, _ = tables
    reasons = contest.exclusions(ev, acc, bans, RULES)
    funnel = eligibility.exclusion_funnel(reasons).first().asDict()
    assert funnel == {"raw_rows": 12, "kept": 6, "ineligible": 5, "blocked": 1}
    status = {r["user_id"]: r["status"] for r in reasons.collect() if r["user_id"] is not None}
    assert status["40"] == "ineligible" and status["50"] == "blocked" and status["LINE1"] == "ineligible"


def test_leaderboard_order_uses_id_tie_break(tables):
    ev, acc, bans, _ = tables
    board = contest.contest_leaderboard(ev, acc, bans, RULES).orderBy("position").collect()
    assert [r["user_id"] for r in board] == ["20", "10", "9", "30", "31", "33"]
    assert [r["position"] for r in board] == [1, 2, 3, 4, 5, 6]
    assert [r["username"] for r in board] == ["20", "Zed", "amy", "30", "31", " "]


def test_payout_report_uses_name_tie_break(tables):
    ev, acc, bans, prizes = tables
    board = contest.contest_leaderboard(ev, acc, bans, RULES)
    report = contest.payout_report(board, ranking.read_prize_schedule(prizes), RULES).orderBy("rank").collect()
    assert [(r["rank"], r["user_id"], r["username"]) for r in report] == [
        (1, "20", "20"), (2, "9", "amy"), (3, "10", "Zed"), (4, "30", "30"), (5, "33", " "), (6, "31", "31"),
    ]
    assert [r["tokens"] for r in report] == [Decimal(x) for x in ("1000", "600", "400", "0", "0", "0")]
    assert [r["usd"] for r in report] == [Decimal(x) for x in ("31", "18.6", "12.4", "0", "0", "0")]


def test_search_keeps_ranks(spark, tables):
    from podium.plans.jobs import search_report

    ev, acc, bans, prizes = tables
    board = contest.contest_leaderboard(ev, acc, bans, RULES)
    report = contest.payout_report(board, ranking.read_prize_schedule(prizes), RULES)
    found = search_report(report, "ZE").collect()
    assert [(r["rank"], r["username"]) for r in found] == [(3, "Zed")]
    assert search_report(report, "").count() == 6
    assert search_report(report, "%").count() == 0


def test_cut_happens_after_exclusion(tables):
    ev, acc, bans, _ = tables
    board = contest.contest_leaderboard(ev, acc, bans, replace(RULES, top_n=2)).orderBy("position").collect()
    assert [r["user_id"] for r in board] == ["20", "10"]


def test_display_cap_applies_after_the_cut(tables):
    ev, acc, bans, prizes = tables
    rules = replace(RULES, display_n=3)
    board = contest.contest_leaderboard(ev, acc, bans, rules)
    report = contest.payout_report(board, ranking.read_prize_schedule(prizes), rules)
    assert report.count() == 3


def test_missing_scoring_column_fails_by_name(spark):
    scores = spark.createDataFrame([("1", 2)], "user_id string, points bigint")
    with pytest.raises(ValueError, match="score.*bonus_items|bonus_items.*score"):
        contest.require_columns(scores, ("user_id", "score", "points", "bonus_items"))


def test_unreadable_schedule_pays_nothing(spark, tables):
    ev, acc, bans, _ = tables
    wrong = spark.createDataFrame([(2, "1", "100")], "line_no bigint, place string, tokens string")  # no usd column
    prizes = ranking.prize_schedule_or_empty(lambda: wrong, spark)
    assert prizes.count() == 0
    report = contest.payout_report(contest.contest_leaderboard(ev, acc, bans, RULES), prizes, RULES).collect()
    assert len(report) == 6 and all(r["tokens"] == 0 and r["usd"] == 0 for r in report)
    with pytest.raises(Exception):
        ranking.prize_schedule_or_empty(lambda: wrong, spark, strict=True)


def test_sql_scoring_runs_through_the_same_report(spark, tables):
    from podium.plans import custom

    ev, acc, bans, prizes = tables
    for rules in (RULES, replace(RULES, bonus_step=Decimal("0.25"), top_n=4, placeholder_names=("Hidden Hero", "amy"))):
        args = custom.sql_args(rules)
        scores = spark.sql(custom.SCORING_SQL, args=args, events=ev)
        eligible = spark.sql(custom.ELIGIBILITY_SQL, args=args, accounts=acc)
        schedule = ranking.read_prize_schedule(prizes)
        got = contest.custom_scoring(scores, eligible, eligibility.distinct_ids(bans), schedule, rules).collect()
        want = contest.payout_report(contest.contest_leaderboard(ev, acc, bans, rules), schedule, rules).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))
