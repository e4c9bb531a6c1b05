"""Exports and publication: the CSV dialect, one-file leaderboards and committed runs."""

from decimal import Decimal
from pathlib import Path

from podium.plans import contest
from podium.plans.jobs import run_contest, upsert_current_accounts, write_leaderboard_export, write_raw_export
from podium.rules import DEFAULT_RULES
from podium.sources import sinks
from podium.sources.tables import ContestTables

from . import builders as b

BOARD_SCHEMA = "position int, username string, score decimal(38,2), points decimal(29,0), bonus_items bigint, user_id string"


def files(folder, suffix=".csv"):
    return sorted(p for p in Path(folder).iterdir() if p.name.endswith(suffix))


def test_leaderboard_round_trip(spark, scratch):
    # Made-up names that need quoting or keep their spaces.
    names = ["a,b", 'x"y', "  padded  ", "Ünïcødé 名字 🎮", ""]
    rows = [(i + 1, n, Decimal("10.50") - i, Decimal(10 - i), i, str(100 + i)) for i, n in enumerate(names)]
    board = spark.createDataFrame(rows, BOARD_SCHEMA).repartition(3)
    folder = write_leaderboard_export(board, str(scratch / "board"))
    parts = files(folder)
    assert len(parts) == 1
    raw = parts[0].read_bytes()
    assert raw.startswith(b"username,score,points,bonus_items,userId\r\n")
    assert b'"a,b",10.50,10,0,100\r\n' in raw and b'"x""y",9.50' in raw and b"  padded  ,8.50" in raw
    back = sinks.read_csv_text(spark, folder, contest.PUBLISHED_HEADER).collect()
    assert [r["username"] for r in back] == names[:-1] + [None]
    assert [r["userId"] for r in back] == ["100", "101", "102", "103", "104"]


def test_empty_leaderboard_writes_header_only(spark, scratch):
    folder = write_leaderboard_export(spark.createDataFrame([], BOARD_SCHEMA), str(scratch / "empty"))
    assert [p.read_bytes() for p in files(folder)] == [b"username,score,points,bonus_items,userId\r\n"]


def test_raw_export_keeps_null_ids_as_empty_fields(spark, scratch):
    scores = spark.createDataFrame([(None, Decimal("5.00"), Decimal(5), 0), ("7", Decimal("0.00"), Decimal(0), 1)],
                                   "user_id string, score decimal(38,2), points decimal(29,0), bonus_items bigint")
    folder = write_raw_export(scores, str(scratch / "raw"))
    text = b"".join(p.read_bytes() for p in files(folder)).decode()
    assert "userId,score,points,bonus_items\r\n" in text and ",5.00,5,0\r\n" in text and "7,0.00,0,1\r\n" in text


def test_publication_shows_only_committed_versions(spark, scratch):
    pub = sinks.Publication(spark, str(scratch / "pub"))
    assert pub.latest() is None
    first = pub.new_version()
    spark.range(3).write.parquet(pub.folder(first))
    assert pub.latest() is None  # written but not committed: not published
    pub.commit(first)
    second = pub.new_version()
    spark.range(5).write.parquet(pub.folder(second))
    assert pub.latest() == first
    pub.commit(second)
    assert pub.latest() == second


def test_contest_run_publishes_a_pair_and_reruns_identically(spark, sf_small, scratch):
    t = ContestTables(spark, sf_small)
    pub = sinks.Publication(spark, str(scratch / "run"))
    first = {tuple(r) for r in run_contest(t, pub).collect()}
    v1 = pub.latest()
    second = {tuple(r) for r in run_contest(t, pub).collect()}
    v2 = pub.latest()
    assert first == second and v2 > v1
    for part in ("raw_scores", "leaderboard"):
        a = b"".join(p.read_bytes() for p in files(pub.folder(v1, part)))
        c = b"".join(p.read_bytes() for p in files(pub.folder(v2, part)))
        assert a == c and a
    facts = pub.committed().where(f"version = '{v2}'").first()["facts"]
    assert '"raw_rows"' in facts and '"qualifying_players"' in facts


def test_current_accounts_upsert_is_idempotent(spark, scratch):
    pub = sinks.Publication(spark, str(scratch / "accounts"))
    from datetime import datetime, timezone

    early, late = datetime(2025, 9, 1, tzinfo=timezone.utc), datetime(2025, 9, 2, tzinfo=timezone.utc)
    rows = b.accounts(spark, [("1", "old", b.OLD, early), ("1", "new", b.OLD, late), ("2", None, None, early),
                              ("2", "b", None, early), (" 2", "c", None, early)])
    once = {tuple(r) for r in upsert_current_accounts(pub, rows).collect()}
    twice = {tuple(r) for r in upsert_current_accounts(pub, rows).collect()}
    assert once == twice
    assert {(r[0], r[1]) for r in once} == {("1", "new"), ("2", "b"), (" 2", "c")}


def test_rules_reject_bad_parameters():
    import pytest
    from dataclasses import replace

    with pytest.raises(ValueError):
        replace(DEFAULT_RULES, top_n=-1)
    with pytest.raises(ValueError):
        replace(DEFAULT_RULES, draw_types=DEFAULT_RULES.reward_types)


def test_missing_ban_list_and_schedule_read_as_empty(spark, sf_small, scratch):
    import shutil

    import pytest
    from pyspark.sql.utils import AnalysisException

    folder = scratch / "tables"
    folder.mkdir()
    for name in ("game_events", "accounts"):
        shutil.copy(f"{sf_small}/{name}.parquet", folder / f"{name}.parquet")
    t = ContestTables(spark, str(folder))
    assert t.banned_ids.count() == 0 and t.prize_schedule.count() == 0
    with pytest.raises(AnalysisException):
        ContestTables(spark, str(folder), strict=True).banned_ids


def test_formatted_export_is_one_file_in_rank_order(spark, sf_small):
    import csv
    import io

    from podium.plans import jobs
    from podium.session import job_dir

    rows = jobs.formatted_payout_export(spark, sf_small).collect()
    pub = sinks.Publication(spark, job_dir(spark, "formatted_payout_export", sf_small))
    folder = pub.folder(pub.latest(), "report").removeprefix("file:")
    parts = files(folder)
    assert len(parts) == 1
    text = parts[0].read_bytes().decode("utf-8")
    table = list(csv.reader(io.StringIO(text)))
    assert table[0] == ["rank", "username_html", "score_text", "points_text", "bonus_items_text", "tokens_text", "usd_text"]
    ranks = [int(r[0]) for r in table[1:]]
    assert ranks == sorted(ranks) == list(range(1, len(rows) + 1))
    assert all("<" not in r[1] and ">" not in r[1] for r in table[1:])


def test_tables_missing_columns(spark, sf_small, scratch):
    import pytest

    from podium.sources.tables import MissingColumns

    folder = scratch / "thin"
    spark.read.parquet(f"{sf_small}/prize_schedule.parquet").drop("usd").write.parquet(str(folder / "prize_schedule.parquet"))
    spark.read.parquet(f"{sf_small}/game_events.parquet").drop("payload").write.parquet(str(folder / "game_events.parquet"))
    t = ContestTables(spark, str(folder))
    assert t.prize_schedule.count() == 0  # a schedule without USD pays nothing
    with pytest.raises(MissingColumns, match="payload"):
        t.game_events
    with pytest.raises(MissingColumns, match="usd"):
        ContestTables(spark, str(folder), strict=True).prize_schedule


def test_read_latest_publication(spark, sf_small, scratch):
    t = ContestTables(spark, sf_small)
    pub = sinks.Publication(spark, str(scratch / "published"))
    assert pub.read_latest("leaderboard", "csv") is None
    board = run_contest(t, pub)
    published = pub.read_latest("leaderboard", "csv")
    assert published.columns == list(contest.PUBLISHED_HEADER)
    assert {r["userId"] for r in published.collect()} == {r["user_id"] for r in board.collect()}
