"""Scalar rules: strict payload reads, number reading, formatting, labels and escaping."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from podium.functions import numbers, payload, text
from podium.operators import scoring
from podium.rules import DEFAULT_RULES
from podium.sources import uploads

from . import builders as b

RUN_FAILED = (PySparkException, Py4JJavaError)


def one(spark, expr, value, kind="string"):
    if kind.startswith("decimal") and value is not None:
        value = Decimal(value)
    return spark.createDataFrame([(value,)], f"x {kind}").select(expr(F.col("x")).alias("y")).first()["y"]


def raw(spark, rows):
    return scoring.raw_scores(b.events(spark, rows), DEFAULT_RULES).collect()


# Made-up corrupted payloads for the test.
@pytest.mark.parametrize("bad", ["{bad", "", '{"output":{"points":{"amount":1.5}}}', b.direct("x"), b.direct(True),
                                 b.nested("1.5"), b.direct(" ")])
def test_bad_reward_payload_fails_the_run(spark, bad):
    with pytest.raises(RUN_FAILED):
        raw(spark, [("1", "ClaimQuestAction", bad)])


def test_bad_rarity_fails_only_in_draws(spark):
    with pytest.raises(RUN_FAILED):
        raw(spark, [("1", "SpendLootAction", b.items(""))])
    with pytest.raises(RUN_FAILED):
        raw(spark, [("1", "SpendLootAction", b.items("x"))])
    # A draw-shaped payload in a reward event is never read as a draw.
    rows = raw(spark, [("1", "ClaimQuestAction", '{"output":[{"rarity":""}]}')])
    assert [(r["user_id"], r["points"]) for r in rows] == [("1", Decimal(0))]


def test_bad_payload_outside_window_or_type_is_ignored(spark):
    late = datetime(2025, 10, 1, tzinfo=timezone.utc)
    rows = raw(spark, [("1", "ClaimQuestAction", "{bad", late), ("1", "LoginAction", "{bad"), ("1", "ClaimQuestAction", b.direct(3))])
    assert [(r["user_id"], r["points"]) for r in rows] == [("1", Decimal(3))]


def test_amounts_are_exact_and_never_overflow(spark):
    big = 2**63 - 1
    rows = raw(spark, [("1", "ClaimQuestAction", b.direct(big)), ("1", "ClaimQuestAction", b.direct(1))])
    assert rows[0]["points"] == Decimal(2**63)


def test_amount_forms(spark):
    rows = raw(spark, [
        ("1", "ClaimQuestAction", b.direct(5)), ("1", "ClaimQuestAction", b.direct("5")),
        ("1", "ClaimQuestAction", b.direct(None)), ("1", "ClaimQuestAction", b.direct(" -2 ")),
        ("1", "ClaimQuestAction", '{"output":{"points":{"amount":3},"points":{"amount":4}}}'),  # last key wins
        ("1", "UnlockQuestAction", None),
    ])
    assert rows[0]["points"] == Decimal(12)


def test_bonus_adds_without_compounding(spark):
    rows = raw(spark, [("1", "ClaimQuestAction", b.direct(100)), ("1", "SpendLootAction", b.items(2, 2, 2, "2", 1))])
    assert (rows[0]["score"], rows[0]["bonus_items"]) == (Decimal("140.00"), 4)
    rows = raw(spark, [("1", "ClaimQuestAction", b.direct(-10)), ("1", "SpendLootAction", b.items(2))])
    assert rows[0]["score"] == Decimal("-11.00")


def test_json_helpers(spark):
    df = spark.createDataFrame([('{"output":[1,{"rarity":" 3 "}]}',), ('{"output":{"a":1}}',), (None,), ('{"output":null}',)], "p string")
    got = df.select(
        F.size(payload.json_array_or_empty(F.parse_json("p"), "$.output")).alias("n"),
        payload.json_type(payload.json_member(F.try_parse_json("p"), "$.output")).alias("t"),
        payload.payload_is_valid("p").alias("v"),
    ).collect()
    assert [(r["n"], r["t"], r["v"]) for r in got] == [(2, "array", True), (0, "object", True), (0, None, None), (0, "null", True)]
    rarity = df.limit(1).select(F.transform(payload.json_array_or_empty(F.parse_json("p"), "$.output"),
                                            lambda x: payload.json_item_int(x, "rarity")).alias("r")).first()["r"]
    assert rarity == [None, 3]
    assert one(spark, payload.payload_is_valid, "") is False


@pytest.mark.parametrize("value,expected", [("1.50", "1.5"), ("1,000", "0"), (None, "0"), (" 7 ", "7"), ("NaN", "0"),
                                            ("1e3", "1000"), ("-.5", "-0.5"), ("abc", "0"), ("", "0")])
def test_decimal_or_zero(spark, value, expected):
    assert one(spark, numbers.decimal_or_zero, value) == Decimal(expected)


@pytest.mark.parametrize("value,expected", [("1 000", "1000"), ("1,5", "15"), ("$5", "0"), ("", "0"), (" 44 ", "44"),
                                            ("9,500", "9500"), ("1 000", "1000")])
def test_clean_number(spark, value, expected):
    assert one(spark, numbers.clean_number, value) == Decimal(expected)


@pytest.mark.parametrize("value,expected", [("1234.5", "1,234.5"), ("60000", "60,000"), ("0", "0"), (None, "0"),
                                            ("0.0005", "0.001"), ("-1234.5678", "-1,234.568")])
def test_format_numbers(spark, value, expected):
    assert one(spark, numbers.format_number_text, value, "decimal(38,6)") == expected


@pytest.mark.parametrize("value,expected", [("1860", "$1,860"), ("201.5", "$201.5"), ("0.125", "$0.13"), (None, "$0"), ("0", "$0")])
def test_format_usd(spark, value, expected):
    assert one(spark, numbers.format_usd_text, value, "decimal(38,6)") == expected


def test_age_labels(spark):
    now = datetime(2025, 10, 5, tzinfo=timezone.utc)
    ages = [timedelta(seconds=-5), timedelta(seconds=59), timedelta(seconds=60), timedelta(hours=24),
            timedelta(days=359), timedelta(days=360), timedelta(seconds=59, microseconds=999999)]
    df = spark.createDataFrame([(now - a,) for a in ages], "t timestamp")
    got = [r[0] for r in df.select(text.age_label("t", now)).collect()]
    assert got == ["0 sec ago", "59 sec ago", "1 min ago", "1 d ago", "11 mo ago", "1 y ago", "59 sec ago"]


def test_escape_html(spark):
    assert one(spark, text.escape_html, "<a&'>\"") == "&lt;a&amp;&#39;&gt;&quot;"
    assert one(spark, text.escape_html, None) is None


def test_normalize_key_trims_unicode_space(spark):
    assert one(spark, text.normalize_key, "  007\t\n") == "007"
    assert one(spark, text.normalize_key, " \t") == ""


def test_prefix_rule(spark):
    df = spark.createDataFrame([("line1",), ("LINE2",), ("Line_3",), (" line4",), ("lin",), ("5",)], "u string")
    kept = [r[0] for r in df.where(~text.has_prefix_ignoring_case("u", "line")).collect()]
    assert kept == [" line4", "lin", "5"]


def test_utc_instant_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime(2025, 9, 13, 1, 2, 3, 456789),)], "t timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        micros = df.select(F.unix_micros(text.utc_instant("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = datetime(2025, 9, 13, 1, 2, 3, 456789, tzinfo=timezone.utc)
    assert micros == int(expected.timestamp()) * 1_000_000 + 456789


# Made-up payloads, several deliberately corrupted, for the test.
TRICKY = [
    b.direct(5), b.direct("5"), b.direct(" -3 "), b.direct(""), b.direct(None), b.direct(1.5), b.direct("1.5"),
    b.direct(True), b.direct("abc"), b.direct(2**63), b.direct({"a": 1}), b.nested("7"), b.nested("x"),
    '{"output":[1,2]}', '{"output":null}', "{bad", "", "null", "[]", None,
    b.items(2, "2", None), b.items(""), b.items("x"), b.items(2.5), b.items({"a": 1}), b.items(" 3 "),
    b.items(2.0), '{"output":[{"rarity":1e2}]}', '{"output":{"points":{"amount":1e2}}}', b.direct(5) + " x",
    '{"output":[7,null,{"itemId":"a"}]}', '{"output":{"rarity":"x"}}', '{"output":[{"rarity":true}]}',
]


@pytest.mark.parametrize("name", ["ClaimQuestAction", "SpendLootAction"])
def test_quarantine_flags_exactly_what_fails_scoring(spark, name):
    from podium.operators import audit

    for p in TRICKY:
        events = b.events(spark, [("1", name, p)])
        flagged = audit.invalid_payloads(events, DEFAULT_RULES).count() > 0
        try:
            scoring.raw_scores(events, DEFAULT_RULES).collect()
            failed = False
        except RUN_FAILED:
            failed = True
        assert flagged == failed, (name, p)


def test_text_after_a_json_value_is_malformed(spark):
    texts = ['{"a":1}', '{"a":1} x', '{"a":1}{"b":2}', "1 2", '1,"end-of-payload"', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    assert [r[0] for r in df.select(payload.payload_is_valid("p")).collect()] == [True, False, False, False, False, False, None]


def test_amounts_with_a_fraction_are_not_integers(spark):
    df = spark.createDataFrame([('{"a":5.0}',)], "p string")
    text = payload.json_path_text(payload.parse_payload("p"), "$.a")
    assert df.select(text).first()[0] == "5.0"
    with pytest.raises(Exception, match="invalid amount"):
        df.select(payload.strict_amount(text)).collect()


def test_numbers_stay_as_written(spark):
    written = ["1e2", "5.00", "-1.50", "0", "12345678901234567890123", "true"]
    texts = ['{"note":"a\\\\\\" 7, :8","output":{"points":{"amount":%s}, "n":[1,-2,"3"]}}' % w for w in written]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    doc = payload.parse_payload(payload.with_quoted_numbers("p"))
    found = df.select(payload.json_path_text(doc, "$.output.points.amount"), payload.json_path_text(doc, "$.note")).collect()
    assert [tuple(r) for r in found] == [(w, 'a\\" 7, :8') for w in written]


def test_output_type_only_of_valid_payloads(spark, scratch):
    from podium.plans import jobs

    b.events(spark, [("1", "x", '{"output":{}} x'), ("1", "x", '{"output":{}}')]).write.parquet(f"{scratch}/game_events.parquet")
    rows = {(r["valid"], r["output_type"]) for r in jobs.parse_payload(spark, str(scratch)).collect()}
    assert rows == {(False, None), (True, "object")}


def test_trimming_takes_time_in_proportion(spark):
    inner = "a" + " " * 300_000 + "b"
    df = spark.createDataFrame([(f"\t {inner} \n",)], "t string")
    assert df.select(numbers.strip_outer_space("t")).first()[0] == inner
    assert df.select(uploads.normalized_content(F.col("t"))).first()[0] == inner
