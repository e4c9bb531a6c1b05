"""Uploaded CSV parsing, checked against straightforward per-character parsers."""

import csv
import io
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from podium.operators import ranking
from podium.plans.jobs import standings_report
from podium.sources import uploads

from . import builders as b


def brute_delimited(content: str):
    """Brute-force parse: trim, pick the delimiter from the first line, then one pass over characters."""
    text = content.replace("\r", "").strip(" \t\n\x0b\x0c﻿ ")
    if not text:
        return None, []
    counts = {",": 0, "\t": 0, ";": 0}
    quoted, first = False, text.split("\n")[0]
    i = 0
    while i < len(first):
        ch = first[i]
        if ch == '"':
            if quoted and i + 1 < len(first) and first[i + 1] == '"':
                i += 1
            else:
                quoted = not quoted
        elif not quoted and ch in counts:
            counts[ch] += 1
        i += 1
    delim, best = ",", -1
    for c in (",", "\t", ";"):
        if counts[c] > best:
            delim, best = c, counts[c]
    records, fields, cur, raw, quoted, i = [], [], "", "", False, 0
    while i < len(text):
        ch = text[i]
        if ch == '"':
            if quoted and i + 1 < len(text) and text[i + 1] == '"':
                cur += '"'
                raw += '""'
                i += 2
                continue
            quoted = not quoted
        elif ch == delim and not quoted:
            fields.append(cur)
            cur = ""
        elif ch == "\n" and not quoted:
            fields.append(cur)
            records.append((raw, fields))
            fields, cur, raw = [], "", ""
            i += 1
            continue
        else:
            cur += ch
        raw += ch
        i += 1
    fields.append(cur)
    records.append((raw, fields))
    return delim, [f for r, f in records if r.strip()]


def spark_delimited(spark, content):
    rows = uploads.read_delimited(b.uploads(spark, [("x.csv", content)])).collect()
    delim = rows[0]["delimiter"] if rows else None
    grid = {}
    for r in rows:
        grid.setdefault(r["row_no"], {})[r["col_no"]] = r["value"]
    return delim, [[cells[c] for c in sorted(cells)] for _, cells in sorted(grid.items())]


@pytest.mark.parametrize("content,delimiter", [
    ('"a,b,c";x\n1;2', ";"), ("a,b;c\n1,2", ","), ("a\n1", ","), ("a\tb;c\n1\t2", "\t"), ("a;b\tc\n", "\t"),
])
def test_delimiter_detection(spark, content, delimiter):
    assert spark_delimited(spark, content)[0] == delimiter


def test_quotes_newlines_and_blank_records(spark):
    content = '﻿name,score\r\n"Fox ""the"" Quick, II",12\r\n\r\n"two\nlines",3\n  \n,\n'
    assert spark_delimited(spark, content) == brute_delimited(content)
    delim, rows = spark_delimited(spark, content)
    assert rows == [["name", "score"], ['Fox "the" Quick, II', "12"], ["two\nlines", "3"], ["", ""]]


@pytest.mark.parametrize("content", ['",', 'a,",', '"a;b";', 'x\t"\t'])
def test_open_quote_swallowing_a_delimiter(spark, content):
    assert spark_delimited(spark, content) == brute_delimited(content)


def test_empty_content_gives_no_rows(spark):
    assert spark_delimited(spark, "  \r\n ") == (None, [])


@settings(max_examples=150, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.text(alphabet='ab ,;\t"\n\r', min_size=1, max_size=30))
def test_matches_brute_force(spark, content):
    assert spark_delimited(spark, content) == brute_delimited(content)


def brute_ids(content: str) -> set[str]:
    """Ban-list ids as Python's csv module reads them, with the header rules applied."""
    rows = list(csv.reader(io.StringIO(content.removeprefix("﻿"))))
    if not rows:
        return set()
    if not rows[0]:
        return {r[0].strip() for r in rows if r and r[0].strip()}
    aliases = ("userid", "user_id", "user id")
    column = next((i for i, h in enumerate(rows[0]) if h.strip('"').strip().lower() in aliases), 0)
    return {r[column].strip() for r in rows[1:] if len(r) > column and r[column].strip()}


# Made-up ban-list files for the test.
ID_FILES = {
    "bom_alias": '﻿x,"User ID"\n a, 007 \nb,\n,\nc,007\n',
    "no_header": "1\n2\n3\n",
    "blank_first": "\n1\n2\n",
    "empty": "",
    "semicolon_header": "USER_ID;why\nline1;cheat\n2;x\n",
    "crlf": "userid\r\n10\r\n 11 \r\n",
    "short_rows": "a,userid\n1\n2,3\n",
}


@pytest.mark.parametrize("name", sorted(ID_FILES))
def test_read_id_list(spark, name):
    content = ID_FILES[name]
    got = {r["user_id"] for r in uploads.read_id_list(b.uploads(spark, [(f"bans/{name}.csv", content)])).collect()}
    assert got == brute_ids(content)


def test_read_id_list_examples(spark):
    files = b.uploads(spark, [("bans/a.csv", ID_FILES["bom_alias"]), ("bans/b.csv", ID_FILES["no_header"]),
                              ("bans/c.csv", ID_FILES["blank_first"])])
    got = sorted((r["path"], r["user_id"]) for r in uploads.read_id_list(files).collect())
    assert got == [("bans/a.csv", "007"), ("bans/b.csv", "2"), ("bans/b.csv", "3"), ("bans/c.csv", "1"), ("bans/c.csv", "2")]


def test_read_standings_tolerates_missing_columns(spark):
    files = b.uploads(spark, [("standings/p.csv", " SCORE \n12.5\n1 000\n$5\n")])
    rows = uploads.read_standings(files).orderBy("row_no").collect()
    assert [(r["row_no"], r["username"], r["score"], r["points"], r["user_id"]) for r in rows] == [
        (2, "", Decimal("12.5"), Decimal(0), None), (3, "", Decimal(1000), Decimal(0), None), (4, "", Decimal(0), Decimal(0), None),
    ]


def test_read_standings_without_header_fails(spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        uploads.read_standings(b.uploads(spark, [("standings/e.csv", "")])).collect()


def test_prize_file_needs_all_columns(spark):
    files = b.uploads(spark, [("prizes/no_usd.csv", "rank,tokens\n1,100\n")])
    assert uploads.read_prize_file(files).count() == 0


def test_prize_schedule_last_line_wins(spark):
    rows = b.prize_rows(spark, [("1", "10", "0.31"), ("0", "5", "1"), ("x", "5", "1"), ("12.5", "9", "1"), (" 1 ", "1,000", "31"),
                                ("", "", "")])
    got = [tuple(r) for r in ranking.read_prize_schedule(rows).collect()]
    assert got == [(1, Decimal(1000), Decimal(31))]


def test_report_from_uploaded_files(spark):
    # Made-up standings and prize files for the test.
    standings = 'username,score,points,bonus_items,userId\r\n"b, x",10,10,0,2\r\na,10,10,0,1\r\nZ,20,20,0,3\r\n'
    prizes = 'rank;tokens;usd\n1;"1,000";31\n2;600;18.6\n2;700;21.7\n'
    files = b.uploads(spark, [("standings/result_data.csv", standings), ("prizes/schedule.csv", prizes)])
    rows = standings_report(files, "standings/result_data.csv", "prizes/schedule.csv").orderBy("rank").collect()
    assert [(r["rank"], r["username"], r["user_id"], r["tokens"]) for r in rows] == [
        (1, "Z", "3", Decimal(1000)), (2, "a", "1", Decimal(700)), (3, "b, x", "2", Decimal(0)),
    ]


def test_source_last_modified(spark):
    from datetime import datetime, timezone

    now = datetime(2025, 10, 5, tzinfo=timezone.utc)
    files = b.uploads(spark, [("standings/result_data.csv", "a")])
    row = uploads.source_last_modified(files, "standings/result1_data.csv", "standings/result_data.csv", now).first()
    assert row["source"] == "standings/result_data.csv"
    none = uploads.source_last_modified(files.limit(0), "p", "f", now).first()
    assert none["source"] is None and none["updated_at"].replace(tzinfo=timezone.utc) == now


def test_uploaded_ban_ids_match_a_brute_force_reconciliation(spark, sf_small):
    import pyarrow.parquet as pq

    from podium.plans.jobs import uploaded_ban_ids

    files = pq.read_table(f"{sf_small}/upload_files.parquet").to_pylist()
    per_id = {}
    for f in files:
        if f["path"].startswith("bans/"):
            for uid in brute_ids(f["content"]):
                per_id.setdefault(uid, set()).add(f["path"])
    table = {v.strip() for v in pq.read_table(f"{sf_small}/banned_ids.parquet").column("userid").to_pylist()
             if v is not None and v.strip()}
    expected = set()
    for uid in set(per_id) | table:
        n = len(per_id.get(uid, ()))
        status = "new" if uid not in table else ("table_only" if n == 0 else "listed")
        expected.add((uid, n, uid in table, status))
    got = {tuple(r) for r in uploaded_ban_ids(spark, sf_small).collect()}
    assert got == expected


def test_upload_folder_reads_files_as_upload_rows(spark, scratch):
    from datetime import datetime, timezone

    # Made-up uploaded files for the test.
    (scratch / "bans").mkdir()
    (scratch / "bans" / "list.csv").write_text('\ufeffnote,"User ID"\r\nx, 7 \r\n', encoding="utf-8")
    (scratch / "standings").mkdir()
    (scratch / "standings" / "result_data.csv").write_text("username,score\nAmy,10\n", encoding="utf-8")
    files = uploads.read_upload_folder(spark, str(scratch))
    rows = {r["path"]: r for r in files.collect()}
    assert set(rows) == {"bans/list.csv", "standings/result_data.csv"}
    assert rows["standings/result_data.csv"]["content"] == "username,score\nAmy,10\n"
    assert {r["user_id"] for r in uploads.read_id_list(files.where("path like 'bans/%'")).collect()} == {"7"}
    now = datetime(2100, 1, 1, tzinfo=timezone.utc)
    latest = uploads.source_last_modified(files, "standings/result1_data.csv", "standings/result_data.csv", now).first()
    assert latest["source"] == "standings/result_data.csv"
    assert latest["updated_at"] == rows["standings/result_data.csv"]["modified_at"]


def test_long_fields_and_lines_parse(spark):
    long = "x" * 100_000
    for content, want in ((f'a,"{long}"\nb,c', 4), (f"a,{long}\nb,c", 4), (f'a,"{long}', 2)):
        rows = uploads.read_delimited(spark.createDataFrame([("f.csv", content)], "path string, content string")).collect()
        assert len(rows) == want and max(len(r["value"]) for r in rows) == len(long)


def test_first_line_of_spaces_loses_no_id(spark):
    files = spark.createDataFrame([("bans.csv", "  \n11\n22\n")], "path string, content string")
    assert {r["user_id"] for r in uploads.read_id_list(files).collect()} == {"11", "22"}
