"""Runnable contest jobs.

Each job takes a Spark session and the folder holding the contest tables
(``game_events``, ``accounts``, ``banned_ids``, ``prize_schedule`` and
``upload_files`` as Parquet), applies the default ``ContestRules`` and returns
a DataFrame. Jobs that publish files write them under the session's shared
folder (``spark.checkpoint.dir``) in folders no other run uses.
"""

from __future__ import annotations

import logging
from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.numbers import clean_number, decimal_or_zero, format_number_text, format_usd_text
from podium.functions.payload import (
    event_points,
    json_array_or_empty,
    json_item_int,
    json_member,
    json_path_text,
    json_type,
    payload_is_valid,
    strict_amount,
    with_quoted_numbers,
)
from podium.functions.text import age_label as age_label_expr
from podium.functions.text import escape_html as escape_html_expr
from podium.functions.text import utc_instant
from podium.operators import (
    audit, changes, eligibility, fairness, history, lateness, lookalikes, profiles, ranking, retention, risk, scoring,
)
from podium.plans import contest, custom, incremental, payouts
from podium.rules import DEFAULT_RULES, UTC, ContestRules
from podium.session import configure, job_dir, new_run_dir, shared_dir
from podium.sources import archive, sinks, uploads
from podium.sources.tables import ContestTables

log = logging.getLogger(__name__)

RULES = DEFAULT_RULES
EVENT_COLUMNS = ("event_id", "user_id", "created_at", "name", "payload", "received_at")
# Fixed "now" for file ages and update times in the reports, so they repeat.
REPORT_NOW = datetime(2025, 10, 5, 0, 0, tzinfo=UTC)
SEARCH_TERM = "ka"
AS_OF = datetime(2025, 9, 29, 16, 0, tzinfo=UTC)
# Contests that are run together over one event log, each under its own rules.
SERIES = {
    "opening": ContestRules(
        start=datetime(2025, 9, 23, 16, 0, tzinfo=UTC), end=datetime(2025, 9, 25, 16, 0, tzinfo=UTC), top_n=500
    ),
    "weekend": ContestRules(
        start=datetime(2025, 9, 27, 0, 0, tzinfo=UTC), end=datetime(2025, 9, 29, 0, 0, tzinfo=UTC), top_n=100,
        created_before=datetime(2025, 9, 20, 0, 0), item_value=4, bonus_step=Decimal("0.25"),
    ),
}
# A window that holds no events, to publish an empty leaderboard.
EMPTY_WINDOW = (datetime(2025, 10, 10, 0, 0, tzinfo=UTC), datetime(2025, 10, 11, 0, 0, tzinfo=UTC))


def _tables(spark: SparkSession, tables_dir: str) -> ContestTables:
    configure(spark)
    return ContestTables(spark, tables_dir)


def _raw(t: ContestTables) -> DataFrame:
    return scoring.raw_scores(t.game_events, RULES)


def _eligible(t: ContestTables, rules: ContestRules = RULES) -> DataFrame:
    return eligibility.eligible_accounts(t.accounts, rules)


def _banned(t: ContestTables) -> DataFrame:
    return eligibility.distinct_ids(t.banned_ids)


def _board(t: ContestTables, scores: DataFrame | None = None) -> DataFrame:
    scores = _raw(t) if scores is None else scores
    return contest.leaderboard_from_scores(scores, _eligible(t), _banned(t), RULES)


def _prizes(t: ContestTables) -> DataFrame:
    return ranking.prize_schedule_or_empty(lambda: t.prize_schedule, t.spark)


def _report(t: ContestTables) -> DataFrame:
    return contest.payout_report(_board(t), _prizes(t), RULES)


def _counted_rewards(t: ContestTables) -> DataFrame:
    events = scoring.filter_time_window(t.game_events, RULES)
    return scoring.with_parsed_payload(scoring.filter_event_types(events, RULES.reward_types))


def _counted_draws(t: ContestTables) -> DataFrame:
    events = scoring.filter_time_window(t.game_events, RULES)
    return scoring.with_parsed_payload(scoring.filter_event_types(events, RULES.draw_types))


# ---------------------------------------------------------------- scans


def scan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log as stored: every row, nothing parsed or filtered."""
    return _tables(spark, tables_dir).game_events.select(*EVENT_COLUMNS)


def scan_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account export rows with id, name and zoneless creation time."""
    return _tables(spark, tables_dir).accounts.select("user_id", "username", "created_at")


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring input bound by exact column names; fails naming a missing one."""
    events = _tables(spark, tables_dir).game_events
    return contest.require_columns(events, ("user_id", "created_at", "name", "payload"))


def utc_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account creation times as UTC instants, whatever the session time zone."""
    accounts = _tables(spark, tables_dir).accounts
    return accounts.select("user_id", utc_instant("created_at").alias("created_utc"))


# ---------------------------------------------------------------- filters and payloads


def filter_time_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events created inside the contest window, start inclusive, end exclusive."""
    return scoring.filter_time_window(_tables(spark, tables_dir).game_events, RULES).select(*EVENT_COLUMNS)


def filter_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the scoring types, at any time, names compared exactly."""
    events = _tables(spark, tables_dir).game_events
    return scoring.filter_event_types(events, RULES.scoring_types).select(*EVENT_COLUMNS)


def route_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counted event with its metric: points for rewards, bonus items for draws."""
    return scoring.route_event_types(_tables(spark, tables_dir).game_events, RULES)


def parse_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each payload is valid JSON, and the JSON type of its output member."""
    events = _tables(spark, tables_dir).game_events
    typed = events.select(
        "event_id", payload_is_valid("payload").alias("valid"), json_member(F.try_parse_json("payload"), "$.output").alias("output")
    )
    return typed.select("event_id", "valid", F.when(F.col("valid"), json_type(F.col("output"))).alias("output_type"))


def json_path_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text at both amount paths of every counted reward event, numbers as written."""
    rewards = _counted_rewards(_tables(spark, tables_dir))
    written = F.when(F.col("doc").isNotNull(), F.parse_json(with_quoted_numbers("payload")))
    direct, nested = (json_path_text(F.col("written"), path) for path in RULES.amount_paths)
    return rewards.withColumn("written", written).select("event_id", direct.alias("direct"), nested.alias("nested"))


def strict_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both amounts of every counted reward event as 64-bit integers; junk fails the run."""
    texts = json_path_text_job(spark, tables_dir)
    return texts.select(
        "event_id",
        strict_amount(F.col("direct")).alias("direct_points"),
        strict_amount(F.col("nested")).alias("nested_points"),
    )


def event_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of every counted reward event: both amounts added."""
    rewards = _counted_rewards(_tables(spark, tables_dir))
    return rewards.select("event_id", "user_id", event_points(F.col("doc"), RULES.amount_paths).alias("points"))


def json_array_or_empty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of drawn items of every counted draw event, 0 when output is no array."""
    draws = _counted_draws(_tables(spark, tables_dir))
    items = json_array_or_empty(F.col("doc"), RULES.items_path)
    return draws.select("event_id", "user_id", F.size(items).cast("int").alias("n_items"))


def explode_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per drawn item of every counted draw event, with its rarity."""
    return scoring.explode_items(_tables(spark, tables_dir).game_events, RULES)


def json_item_int_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rarity of every drawn item as an integer."""
    draws = _counted_draws(_tables(spark, tables_dir))
    exploded = draws.select("event_id", F.posexplode(json_array_or_empty(F.col("doc"), RULES.items_path)).alias("p", "item"))
    return exploded.select(
        "event_id", (F.col("p") + 1).cast("int").alias("pos"), json_item_int(F.col("item"), RULES.item_field).alias("rarity")
    )


# ---------------------------------------------------------------- scoring


def sum_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per player over the counted reward events."""
    return scoring.sum_points(_tables(spark, tables_dir).game_events, RULES)


def count_bonus_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bonus-rarity items per player over the counted draw events."""
    events = _tables(spark, tables_dir).game_events
    return scoring.count_bonus_items(scoring.explode_items(events, RULES), RULES)


def merge_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-player points and bonus items joined in full; a missing side is null."""
    events = _tables(spark, tables_dir).game_events
    return scoring.merge_metrics(
        scoring.sum_points(events, RULES), scoring.count_bonus_items(scoring.explode_items(events, RULES), RULES)
    )


def fill_missing_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and bonus items per player, a missing metric as zero, from one scan of the log."""
    return _raw(_tables(spark, tables_dir)).select("user_id", "points", "bonus_items")


def boosted_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points, bonus items and the boosted score per player."""
    return _raw(_tables(spark, tables_dir)).select("user_id", "points", "bonus_items", "score")


def raw_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every participant and publishes the raw export; returns the scores."""
    t = _tables(spark, tables_dir)
    pub = sinks.Publication(spark, job_dir(spark, "raw_scores", tables_dir))
    version = pub.new_version()
    scores = _materialize(_raw(t), pub.folder(version, "scores.parquet"))
    write_raw_export(scores, pub.folder(version, "raw_scores"))
    pub.commit(version)
    return scores


def scores_as_of_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw scores as a run at the cutoff would have seen them: rows received before it."""
    events = _tables(spark, tables_dir).game_events.where(F.col("received_at") < F.lit(AS_OF))
    return scoring.raw_scores(events, RULES)


def incremental_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores after two deliveries of the log: what arrived by the contest's end, and the rest."""
    events = _tables(spark, tables_dir).game_events
    store = sinks.Publication(spark, new_run_dir(spark, "incremental_scores"))
    in_time = F.col("received_at") < F.lit(AS_OF)
    incremental.add_delivery(store, "in time", events.where(in_time), RULES)
    incremental.add_delivery(store, "late", events.where(~in_time | in_time.isNull()), RULES)
    return incremental.current_scores(store, RULES)


# ---------------------------------------------------------------- eligibility


def filter_account_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account rows created strictly before the eligibility cutoff."""
    return eligibility.filter_account_age(_tables(spark, tables_dir).accounts, RULES)


def filter_id_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account rows whose id does not start with the excluded prefix, in any case."""
    return eligibility.filter_id_prefix(_tables(spark, tables_dir).accounts, RULES)


def display_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name to show for every account row."""
    return eligibility.display_names(_tables(spark, tables_dir).accounts, RULES)


def escape_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames escaped for HTML."""
    accounts = _tables(spark, tables_dir).accounts
    return accounts.select("user_id", escape_html_expr("username").alias("username_html"))


def last_value_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last recorded username of every account id."""
    return eligibility.last_value_per_key(_tables(spark, tables_dir).accounts)


def current_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts the account export into the current-accounts table; returns the export's own current rows."""
    t = _tables(spark, tables_dir)
    upsert_current_accounts(sinks.Publication(spark, job_dir(spark, "current_accounts", tables_dir)), t.accounts)
    return eligibility.current_accounts(t.accounts)


def upsert_current_accounts(table: sinks.Publication, accounts: DataFrame) -> DataFrame:
    """Merges new export rows into the keyed table: one current row per id.

    The newest committed version is merged with the new rows and written as the
    next version. Keeping the greatest row per id is idempotent, so running the
    same input again changes nothing.
    """
    previous = table.latest()
    rows = accounts.select(*eligibility.ACCOUNT_COLUMNS)
    if previous is not None:
        rows = table.spark.read.parquet(table.folder(previous)).select(*eligibility.ACCOUNT_COLUMNS).unionByName(rows)
    version = table.new_version()
    eligibility.current_accounts(rows).write.mode("errorifexists").parquet(table.folder(version))
    table.commit(version)
    return table.spark.read.parquet(table.folder(version))


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ban entries with their ids trimmed of outer white space."""
    return eligibility.normalize_keys(_tables(spark, tables_dir).banned_ids)


def distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of banned ids."""
    return _banned(_tables(spark, tables_dir))


def join_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account row of every scored player."""
    t = _tables(spark, tables_dir)
    return eligibility.join_users(_raw(t), t.accounts)


def keep_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw scores of eligible players."""
    t = _tables(spark, tables_dir)
    return eligibility.keep_eligible(_raw(t), _eligible(t))


def drop_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw scores of players not on the ban list."""
    t = _tables(spark, tables_dir)
    return eligibility.drop_blocked(_raw(t), _banned(t))


def attach_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw scores with display names."""
    t = _tables(spark, tables_dir)
    return eligibility.attach_names(_raw(t), t.accounts, RULES).select("user_id", "username", "score")


def exclusion_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw score row labelled kept, ineligible or blocked."""
    t = _tables(spark, tables_dir)
    return contest.exclusions(t.game_events, t.accounts, t.banned_ids, RULES).select("user_id", "score", "status")


def exclusion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of raw score rows kept, ineligible and blocked."""
    return eligibility.exclusion_funnel(exclusion_reasons(spark, tables_dir))


# ---------------------------------------------------------------- ranking


def sort_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw score row with its position in score order, numbered across partitions."""
    return ranking.sort_scores(_raw(_tables(spark, tables_dir)))


def assign_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw score row numbered in the cut order."""
    return ranking.assign_ordinal(_raw(_tables(spark, tables_dir)))


def restore_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible players in candidate order, gaps left by removed rows kept."""
    t = _tables(spark, tables_dir)
    ordinals = ranking.assign_ordinal(_raw(t))
    eligible = _eligible(t)
    return ordinals.join(eligible, "user_id", "inner").select("ord", "user_id", "username").orderBy("ord")


def top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first raw scores in the cut order, before any exclusion."""
    return ranking.top_n(_raw(_tables(spark, tables_dir)), RULES.top_n).select(
        "position", "user_id", "score", "points", "bonus_items"
    )


def contest_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the leaderboard CSV and logs the exclusion counts; returns the rows."""
    t = _tables(spark, tables_dir)
    return publish_leaderboard(t, _raw(t), sinks.Publication(spark, job_dir(spark, "contest_leaderboard", tables_dir)))


def publish_leaderboard(
    t: ContestTables, scores: DataFrame, pub: sinks.Publication, rules: ContestRules = RULES
) -> DataFrame:
    """Writes the labelled scores once, then the leaderboard and its export, logs the counts and commits."""
    version = pub.new_version()
    labels = eligibility.label_scores(scores, _eligible(t, rules), _banned(t))
    labelled = _materialize(labels, pub.folder(version, "_work/labels.parquet"))
    board = _materialize(contest.leaderboard_from_labels(labelled, rules), pub.folder(version, "leaderboard.parquet"))
    write_leaderboard_export(board, pub.folder(version, "leaderboard"))
    funnel = eligibility.exclusion_funnel(labelled).first()
    log.info("leaderboard %s: kept=%s ineligible=%s blocked=%s of %s", version, funnel["kept"], funnel["ineligible"],
             funnel["blocked"], funnel["raw_rows"])
    pub.commit(version, **funnel.asDict())
    return board


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to a new Parquet folder and reads it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def daily_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published leaderboard as it stood at the end of every contest day."""
    t = _tables(spark, tables_dir)
    return contest.daily_standings(t.game_events, t.accounts, t.banned_ids, RULES)


def empty_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard for a window without events: no rows, a header-only export."""
    t = _tables(spark, tables_dir)
    rules = RULES.with_window(*EMPTY_WINDOW)
    pub = sinks.Publication(spark, job_dir(spark, "empty_leaderboard", tables_dir))
    return publish_leaderboard(t, scoring.raw_scores(t.game_events, rules), pub, rules)


def project_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard in its five published columns."""
    return contest.published_projection(_board(_tables(spark, tables_dir)))


def display_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard re-sorted for display with the name tie-break."""
    board = _board(_tables(spark, tables_dir))
    return ranking.display_order(board, RULES.display_n).select("position", "user_id", "username", "score")


def assign_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display ranks of the published players."""
    board = _board(_tables(spark, tables_dir))
    return ranking.assign_rank(ranking.display_order(board, RULES.display_n)).select("rank", "user_id")


def read_prize_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One prize per rank from the raw schedule lines."""
    return _prizes(_tables(spark, tables_dir))


def prize_schedule_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule lines that do not pay as written, with the issue."""
    return ranking.prize_schedule_issues(_tables(spark, tables_dir).prize_schedule, RULES)


def attach_prizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prize of every display rank."""
    return _report(_tables(spark, tables_dir)).select("rank", "user_id", "tokens", "usd")


def payout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display ranks, names, scores and prizes of the published players."""
    return _report(_tables(spark, tables_dir))


def search_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows whose name contains the search term, ranks kept."""
    report = _report(_tables(spark, tables_dir))
    return search_report(report, SEARCH_TERM).select("rank", "user_id", "username", "score", "tokens", "usd")


def search_report(report: DataFrame, term: str) -> DataFrame:
    """Rows whose name contains ``term`` as a literal, case-insensitive piece; ranks kept."""
    return report.where(F.upper(F.col("username")).contains(F.upper(F.lit(term))))


def prize_pool_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled and awarded prize totals and schedule lines off the USD rate."""
    t = _tables(spark, tables_dir)
    return ranking.prize_pool_totals(_prizes(t), _report(t), RULES)


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every stage of a contest run."""
    t = _tables(spark, tables_dir)
    shared_dir(spark)
    labelled = eligibility.label_scores(_raw(t), _eligible(t), _banned(t)).checkpoint(eager=True)
    return contest_stage_counts(t, labelled, contest.leaderboard_from_labels(labelled, RULES))


def contest_stage_counts(
    t: ContestTables, labelled: DataFrame, board: DataFrame, rules: ContestRules = RULES
) -> DataFrame:
    """Row counts of each stage of a contest run, one row per stage, from its labelled scores."""
    eligible = F.col("user_id").isNotNull() & (F.col("status") != "ineligible")
    eligible_ids = labelled.where(eligible).select("user_id").distinct()
    report = contest.payout_report(board, _prizes(t), rules)
    stages = [
        ("raw_rows", labelled),
        ("eligible_ids", eligible_ids),
        ("blocked_ids", _banned(t)),
        ("written_rows", board),
        ("qualifying_players", report),
    ]
    counts = None
    for stage, df in stages:
        one = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(stage).alias("stage"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# ---------------------------------------------------------------- numbers and display


def decimal_or_zero_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule token amounts read as exact decimals, 0 for junk."""
    prizes = _tables(spark, tables_dir).prize_schedule
    return prizes.select("line_no", decimal_or_zero("tokens").alias("tokens_num"))


def clean_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule fields read as loosely written numbers."""
    prizes = _tables(spark, tables_dir).prize_schedule
    return prizes.select(
        "line_no",
        clean_number("place").alias("place_num"),
        clean_number("tokens").alias("tokens_num"),
        clean_number("usd").alias("usd_num"),
    )


def format_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report numbers as display text with thousands separators."""
    report = _report(_tables(spark, tables_dir))
    return report.select(
        "rank",
        format_number_text("score").alias("score_text"),
        format_number_text("points").alias("points_text"),
        format_number_text("bonus_items").alias("bonus_items_text"),
        format_number_text("tokens").alias("tokens_text"),
    )


def format_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report USD prizes as display text."""
    report = _report(_tables(spark, tables_dir))
    return report.select("rank", format_usd_text("usd").alias("usd_text"))


def formatted_report(report: DataFrame) -> DataFrame:
    """The payout report as display text."""
    return report.select(
        "rank",
        escape_html_expr("username").alias("username_html"),
        format_number_text("score").alias("score_text"),
        format_number_text("points").alias("points_text"),
        format_number_text("bonus_items").alias("bonus_items_text"),
        format_number_text("tokens").alias("tokens_text"),
        format_usd_text("usd").alias("usd_text"),
    )


def formatted_payout_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the display-text report as one CSV in rank order and returns its rows."""
    t = _tables(spark, tables_dir)
    pub = sinks.Publication(spark, job_dir(spark, "formatted_payout_export", tables_dir))
    version = pub.new_version()
    rows = _materialize(formatted_report(_report(t)), pub.folder(version, "report.parquet"))
    sinks.write_csv(rows, pub.folder(version, "report"), single_file=True, order=[F.col("rank")])
    pub.commit(version)
    return rows


def age_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long ago every uploaded file was modified, in coarse units."""
    files = _tables(spark, tables_dir).upload_files
    return files.select("file_id", age_label_expr("modified_at", REPORT_NOW).alias("label"))


# ---------------------------------------------------------------- uploaded files


def read_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every uploaded CSV file, delimiter detected per file."""
    return uploads.read_delimited(_tables(spark, tables_dir).upload_files)


def read_id_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every uploaded ban-list file."""
    files = _tables(spark, tables_dir).upload_files
    return uploads.read_id_list(files.where(F.col("path").startswith("bans/")))


def uploaded_ban_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciles the ids of uploaded ban-list files with the ban table."""
    t = _tables(spark, tables_dir)
    uploaded = uploads.read_id_list(t.upload_files.where(F.col("path").startswith("bans/")))
    return eligibility.reconcile_ban_lists(uploaded, _banned(t))


def read_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every uploaded standings file."""
    files = _tables(spark, tables_dir).upload_files
    return uploads.read_standings(files.where(F.col("path").startswith("standings/")))


def source_last_modified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the published standings were last updated."""
    files = _tables(spark, tables_dir).upload_files
    return uploads.source_last_modified(
        files, "standings/result1_data.csv", "standings/result_data.csv", REPORT_NOW
    )


def report_from_uploaded_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payout report built from an uploaded standings file and prize file."""
    files = _tables(spark, tables_dir).upload_files
    return standings_report(files, "standings/result_data.csv", "prizes/schedule.csv")


def standings_report(files: DataFrame, standings_path: str, prizes_path: str) -> DataFrame:
    """Ranks an uploaded standings file and pays it from an uploaded prize file."""
    standings = uploads.read_standings(uploads.latest_file(files, standings_path)).drop("path", "row_no")
    prize_rows = uploads.read_prize_file(uploads.latest_file(files, prizes_path))
    prizes = ranking.read_prize_schedule(prize_rows)
    ranked = ranking.assign_rank(ranking.display_order(standings, RULES.display_n))
    return ranking.attach_prizes(ranked, prizes, RULES.paid_ranks).select(
        "rank", "username", "score", "points", "bonus_items", "user_id", "tokens", "usd"
    )


# ---------------------------------------------------------------- exports and runs


RAW_EXPORT_HEADER = ("userId", "score", "points", "bonus_items")


def write_raw_export(scores: DataFrame, folder: str) -> str:
    """All raw scores as CSV, in as many files as partitions, each highest score first."""
    out = scores.sortWithinPartitions(*ranking.cut_order()).select(
        F.col("user_id").alias("userId"), "score", "points", "bonus_items"
    )
    out.write.mode("errorifexists").options(**sinks.CSV_WRITE_OPTIONS).csv(folder)
    return folder


def write_leaderboard_export(board: DataFrame, folder: str) -> str:
    """The leaderboard as one CSV file in position order; only the header when empty.

    The leaderboard is cut to ``top_n`` rows, so one task writes it.
    """
    out = board.select("position", "username", "score", "points", "bonus_items", F.col("user_id").alias("userId"))
    out = out.coalesce(1).sortWithinPartitions("position").drop("position")
    out.write.mode("errorifexists").options(**sinks.CSV_WRITE_OPTIONS).csv(folder)
    return folder


def write_raw_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports all raw scores and returns them as read back from the written files."""
    t = _tables(spark, tables_dir)
    pub = sinks.Publication(spark, job_dir(spark, "write_raw_scores", tables_dir))
    version = pub.new_version()
    folder = write_raw_export(_raw(t), pub.folder(version, "raw_scores"))
    pub.commit(version)
    return sinks.read_csv_text(spark, folder, RAW_EXPORT_HEADER)


def write_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the leaderboard as one file and returns it as read back."""
    t = _tables(spark, tables_dir)
    pub = sinks.Publication(spark, job_dir(spark, "write_leaderboard", tables_dir))
    version = pub.new_version()
    folder = write_leaderboard_export(_board(t), pub.folder(version, "leaderboard"))
    pub.commit(version)
    return sinks.read_csv_text(spark, folder, contest.PUBLISHED_HEADER)


def contest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores, publishes raw scores and leaderboard as one committed pair; returns the leaderboard."""
    t = _tables(spark, tables_dir)
    return run_contest(t, sinks.Publication(spark, job_dir(spark, "contest_run", tables_dir)))


def run_contest(
    t: ContestTables, pub: sinks.Publication, rules: ContestRules = RULES, events: DataFrame | None = None
) -> DataFrame:
    """Scores, exports raw scores, publishes the leaderboard, then commits both.

    ``events`` stands in for the event log, such as the filed days of the window.
    The labelled scores are written once as typed Parquet, which cuts the lineage:
    the export, the leaderboard and the counts all read that copy, so the event
    log is scanned once and a lost executor never re-runs the scoring. The pair
    becomes visible only at the commit, so a failed run publishes nothing and a
    rerun after a stop publishes a complete new pair.
    """
    version = pub.new_version()
    scores = scoring.raw_scores(t.game_events if events is None else events, rules)
    board, counts = _write_contest(t, pub, version, rules, scores)
    pub.commit(version, **counts)
    return board


def _write_contest(
    t: ContestTables, pub: sinks.Publication, version: str, rules: ContestRules, scores: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Writes a version's raw scores and leaderboard; returns the leaderboard and the stage counts."""
    labels = eligibility.label_scores(scores, _eligible(t, rules), _banned(t))
    labelled = _materialize(labels, pub.folder(version, "_work/labels.parquet"))
    write_raw_export(labelled, pub.folder(version, "raw_scores"))
    board = _materialize(contest.leaderboard_from_labels(labelled, rules), pub.folder(version, "_work/leaderboard.parquet"))
    write_leaderboard_export(board, pub.folder(version, "leaderboard"))
    counts = {r["stage"]: r["row_count"] for r in contest_stage_counts(t, labelled, board, rules).collect()}
    log.info("contest run %s stage counts: %s", version, counts)
    return board, counts


def contest_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs each contest of the series under its own rules; returns all leaderboards."""
    return run_series(_tables(spark, tables_dir), job_dir(spark, "contest_series", tables_dir), SERIES)


def run_series(t: ContestTables, folder: str, series: dict[str, ContestRules]) -> DataFrame:
    """Publishes every contest in a place of its own below ``folder``, where a rerun replaces it.

    The event log is read once for all of them, and none is published before all are written.
    """
    scores = scoring.raw_scores_of_series(t.game_events, series)
    boards, written = [], []
    for name, rules in series.items():
        pub = sinks.Publication(t.spark, f"{folder}/{name}")
        version = pub.new_version()
        board, counts = _write_contest(t, pub, version, rules, scores[name])
        boards.append(board.select(F.lit(name).alias("contest"), *contest.LEADERBOARD_COLUMNS))
        written.append((pub, version, counts))
    for pub, version, counts in written:
        pub.commit(version, **counts)
    return reduce(DataFrame.unionByName, boards)


def event_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the event log by UTC day and reports the filed days."""
    t = _tables(spark, tables_dir)
    filed = sinks.Publication(spark, job_dir(spark, "event_archive", tables_dir))
    archive.file_events(filed, t.game_events)
    return archive.day_report(archive.filed_events(filed))


def archived_contest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brings the archive of filed days up to date and runs the contest on the days of its window alone."""
    t = _tables(spark, tables_dir)
    filed = sinks.Publication(spark, job_dir(spark, "event_archive", tables_dir))
    archive.file_events(filed, t.game_events)
    published = sinks.Publication(spark, job_dir(spark, "archived_contest", tables_dir))
    return run_contest(t, published, RULES, archive.filed_events(filed, RULES))


def score_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event by event, how each prize winner's score came about."""
    t = _tables(spark, tables_dir)
    return payouts.score_statement(t.game_events, _report(t), RULES)


def payout_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What players are owed or must return once events and bans after the window end count."""
    t = _tables(spark, tables_dir)
    return payouts.payout_corrections(t.game_events, t.accounts, t.banned_ids, _prizes(t), RULES, AS_OF)


def player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity, account and ban status of every player in the event log."""
    t = _tables(spark, tables_dir)
    return profiles.player_profiles(t.game_events, t.accounts, _banned(t))


def retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many players come back on each later day, by the day they first played."""
    return retention.retention_by_cohort(_tables(spark, tables_dir).game_events)


def daily_player_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores a summary of each day's players and estimates the players of every range of days."""
    t = _tables(spark, tables_dir)
    store = sinks.Publication(spark, new_run_dir(spark, "daily_player_sketches"))
    retention.summarize_players(store, t.game_events)
    return retention.players_by_range(store)


def score_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each player's hourly points changed most, strong changes flagged."""
    return changes.score_change_points(_tables(spark, tables_dir).game_events, RULES)


def draw_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether item draws were equally lucky on every platform and day."""
    return fairness.draw_fairness(_tables(spark, tables_dir).game_events, RULES)


def lateness_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many points of each day are still to arrive when the contest ends."""
    return lateness.lateness_forecast(_tables(spark, tables_dir).game_events, RULES, AS_OF)


def name_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose name is at most two edits from a prize winner's."""
    t = _tables(spark, tables_dir)
    named = F.col("username").isNotNull() & ~F.col("username").isin("", *RULES.placeholder_names)
    names = eligibility.last_value_per_key(t.accounts).where(named)
    paid = _report(t).where("tokens != 0 OR usd != 0").select("user_id")
    winners = _materialize(names.join(paid, "user_id"), f"{new_run_dir(spark, 'name_lookalikes')}/winners")
    return lookalikes.name_lookalikes(winners, names)


def standings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard place and score that every eligible, unbanned player had at each log-in."""
    t = _tables(spark, tables_dir)
    players = _eligible(t).select("user_id").join(_banned(t), "user_id", "left_anti")
    logins = t.game_events.where((F.col("name") == "LoginAction") & F.col("created_at").isNotNull())
    logins = logins.join(players, "user_id", "left_semi").select("event_id", "user_id", "created_at")
    logins = _materialize(logins.withColumn("question", F.monotonically_increasing_id()), f"{new_run_dir(spark, 'standings_history')}/logins")
    questions = logins.select("question", "user_id", F.unix_micros("created_at").alias("at"))
    places = history.places_at(t.game_events, questions, players, RULES)
    return logins.join(places, "question", "left").select("event_id", "user_id", "created_at", "position", "score")


def late_event_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How rows received after the window end move players on the leaderboard."""
    t = _tables(spark, tables_dir)
    early, full = scoring.raw_scores_before_and_after(t.game_events, RULES, AS_OF)
    before, after = _board(t, early), _board(t, full)
    b, a = before.alias("b"), after.alias("a")
    return b.join(a, F.col("b.user_id") == F.col("a.user_id"), "full").select(
        F.coalesce(F.col("b.user_id"), F.col("a.user_id")).alias("user_id"),
        F.col("b.position").cast("int").alias("position_before"),
        F.col("a.position").cast("int").alias("position_after"),
        F.col("b.score").alias("score_before"),
        F.col("a.score").alias("score_after"),
    )


def custom_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard and report steps run on SQL scoring and eligibility queries."""
    t = _tables(spark, tables_dir)
    return custom.report_from_queries(t, RULES, _prizes(t))


def scoring_trial(
    spark: SparkSession, tables_dir: str, scoring_query: str = custom.SCORING_ONCE_SQL, eligibility_query: str = custom.ELIGIBILITY_SQL
) -> DataFrame:
    """Whose prize would change if another scoring query had been used, by default one that counts redelivered events once."""
    t = _tables(spark, tables_dir)
    return custom.prize_changes(_report(t), custom.report_from_queries(t, RULES, _prizes(t), scoring_query, eligibility_query))


# ---------------------------------------------------------------- audits


def invalid_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the failing scoring events to a quarantine table and returns them."""
    t = _tables(spark, tables_dir)
    pub = sinks.Publication(spark, job_dir(spark, "invalid_payloads", tables_dir))
    version = pub.new_version()
    audit.invalid_payloads(t.game_events, RULES).write.mode("errorifexists").parquet(pub.folder(version))
    pub.commit(version)
    return spark.read.parquet(pub.folder(version))


def repeated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids stored more than once, with copies and distinct rows."""
    return audit.repeated_events(_tables(spark, tables_dir).game_events.select(*EVENT_COLUMNS, "platform"))


def approx_player_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per scoring event type in the window."""
    return audit.approx_player_counts(_tables(spark, tables_dir).game_events, RULES)


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw score values at fixed quantiles."""
    return audit.approx_score_quantiles(_raw(_tables(spark, tables_dir)))


def approx_heaviest_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten players with the most events in the window."""
    return audit.heaviest_players(_tables(spark, tables_dir).game_events, RULES)


def ban_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every unbanned player's ban risk with a model learned from the ban list."""
    t = _tables(spark, tables_dir)
    scored, auc = risk.ban_risk(t.game_events, t.accounts, _banned(t), RULES)
    log.info("ban risk model: held-out AUC %.3f", auc)
    return scored.withColumn("held_out_auc", F.lit(auc))
