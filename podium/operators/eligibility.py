"""Eligibility: which scored players may be published, and under what name.

Accounts arrive as repeated export rows, so everything keys off one current row
per id (``current_accounts``). Ban entries are typed by hand, so ids are
trimmed and de-duplicated before matching. Joins here are equi-joins on the id;
the adaptive planner turns them into broadcasts when a side proves small at run
time and keeps shuffled joins otherwise, so no side is assumed small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.text import display_name, has_prefix_ignoring_case, normalize_key, ntz_literal
from podium.rules import ContestRules

ACCOUNT_COLUMNS = ("user_id", "username", "created_at", "updated_at")


def filter_account_age(accounts: DataFrame, rules: ContestRules) -> DataFrame:
    """Accounts created strictly before the cutoff; a null creation time fails."""
    return accounts.where(F.col("created_at") < ntz_literal(rules.created_before))


def filter_id_prefix(df: DataFrame, rules: ContestRules, column: str = "user_id") -> DataFrame:
    """Rows whose id does not start with the excluded prefix in any letter case."""
    return df.where(~has_prefix_ignoring_case(column, rules.excluded_prefix))


def display_names(accounts: DataFrame, rules: ContestRules) -> DataFrame:
    """Every account row with the name to show."""
    return accounts.select(
        "user_id", display_name("user_id", "username", rules.placeholder_names).alias("display_name")
    )


def current_accounts(accounts: DataFrame) -> DataFrame:
    """One row per id: greatest ``updated_at``, then greatest username, then created_at.

    Nulls rank lowest. ``max_by`` aggregates partially before the shuffle, so an
    id exported many times costs one partial row per input partition.
    """
    order = F.struct("updated_at", "username", "created_at")
    rest = [c for c in ACCOUNT_COLUMNS if c != "user_id"]
    latest = F.max_by(F.struct(*rest), order).alias("row")
    # The grouping key itself is returned, so the result stays partitioned by id
    # and a later join on the id needs no further shuffle.
    return accounts.groupBy("user_id").agg(latest).select("user_id", *(F.col(f"row.{c}").alias(c) for c in rest))


def last_value_per_key(accounts: DataFrame) -> DataFrame:
    """The last recorded username per id, as a map assignment in export order would keep."""
    return current_accounts(accounts).select("user_id", "username")


def eligible_accounts(accounts: DataFrame, rules: ContestRules) -> DataFrame:
    """Ids whose current row passes the age cutoff and the prefix rule, with display names."""
    current = current_accounts(accounts)
    eligible = filter_id_prefix(filter_account_age(current, rules), rules)
    return eligible.select(
        "user_id", display_name("user_id", "username", rules.placeholder_names).alias("username")
    )


def normalize_keys(banned_ids: DataFrame) -> DataFrame:
    """Each ban entry's id with outer white space removed."""
    return banned_ids.select("entry_id", normalize_key("userid").alias("user_id"))


def distinct_ids(banned_ids: DataFrame) -> DataFrame:
    """The set of banned ids: trimmed, blanks and nulls dropped, case and zeros kept."""
    ids = normalize_keys(banned_ids).where(F.col("user_id") != "")
    return ids.select("user_id").distinct()


def join_users(scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account row of every scored, non-null id, matched exactly as text."""
    candidates = scores.where(F.col("user_id").isNotNull()).select("user_id")
    return candidates.join(accounts, "user_id", "inner").select(*ACCOUNT_COLUMNS)


def keep_eligible(scores: DataFrame, eligible: DataFrame) -> DataFrame:
    """Score rows whose id is eligible; a semi join never multiplies rows."""
    return scores.join(eligible.select("user_id"), "user_id", "left_semi")


def drop_blocked(scores: DataFrame, banned: DataFrame) -> DataFrame:
    """Score rows whose id is not banned; null ids match nothing and are kept."""
    return scores.join(banned.select("user_id"), "user_id", "left_anti")


def attach_names(scores: DataFrame, accounts: DataFrame, rules: ContestRules) -> DataFrame:
    """Each score row with the display name of its current account, else its id."""
    names = current_accounts(accounts).select(
        "user_id", display_name("user_id", "username", rules.placeholder_names).alias("name")
    )
    return scores.join(names, "user_id", "left").withColumn("username", F.coalesce("name", "user_id"))


def label_scores(scores: DataFrame, eligible: DataFrame, banned: DataFrame) -> DataFrame:
    """Each score row with its display name (when eligible) and its status.

    ``status`` is ineligible, blocked or kept; ineligible wins over blocked. Both
    lookups are unique per id, so no row is multiplied.
    """
    flags_e = eligible.select("user_id", "username", F.lit(True).alias("is_eligible"))
    flags_b = banned.select("user_id", F.lit(True).alias("is_banned"))
    labelled = scores.join(flags_e, "user_id", "left").join(flags_b, "user_id", "left")
    status = (
        F.when(F.col("is_eligible").isNull(), "ineligible")
        .when(F.col("is_banned").isNotNull(), "blocked")
        .otherwise("kept")
    )
    return labelled.withColumn("status", status).drop("is_eligible", "is_banned")


def exclusion_reasons(scores: DataFrame, eligible: DataFrame, banned: DataFrame) -> DataFrame:
    """Each score row labelled kept, ineligible or blocked; ineligible wins over blocked."""
    return label_scores(scores, eligible, banned).drop("username")


def exclusion_funnel(reasons: DataFrame) -> DataFrame:
    """One row of counts: raw rows, kept, ineligible and blocked."""
    return reasons.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("status") == "kept").cast("bigint").alias("kept"),
        F.count_if(F.col("status") == "ineligible").cast("bigint").alias("ineligible"),
        F.count_if(F.col("status") == "blocked").cast("bigint").alias("blocked"),
    )


def reconcile_ban_lists(uploaded: DataFrame, banned: DataFrame) -> DataFrame:
    """Every id from uploaded ban-list files or the ban table, and where it is listed.

    ``uploaded`` holds (path, user_id) pairs, ``banned`` the table's distinct ids.
    ``status`` is ``new`` for an id only in files, ``listed`` for one in both and
    ``table_only`` for one only in the table; ``files`` counts the files naming it.
    """
    per_id = uploaded.groupBy("user_id").agg(F.count_distinct("path").cast("bigint").alias("files"))
    table = banned.select("user_id", F.lit(True).alias("in_table"))
    joined = per_id.join(table, "user_id", "full")
    status = (
        F.when(F.col("in_table").isNull(), "new")
        .when(F.col("files").isNull(), "table_only")
        .otherwise("listed")
    )
    return joined.select(
        "user_id",
        F.coalesce(F.col("files"), F.lit(0).cast("bigint")).alias("files"),
        F.coalesce(F.col("in_table"), F.lit(False)).alias("in_table"),
        status.alias("status"),
    )
