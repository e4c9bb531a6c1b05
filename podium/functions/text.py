"""Text, id and time expressions shared by the contest jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.functions.numbers import strip_outer_space


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: Column | str) -> Column:
    """Id text with outer Unicode white space removed; inner text, case and zeros kept."""
    return strip_outer_space(_col(c).cast("string"))


def has_prefix_ignoring_case(c: Column | str, prefix: str) -> Column:
    """Whether the first ``len(prefix)`` characters, lower-cased, equal ``prefix``."""
    return F.lower(F.left(_col(c), F.lit(len(prefix)))) == F.lit(prefix.lower())


def display_name(user_id: Column | str, username: Column | str, placeholders: tuple[str, ...]) -> Column:
    """The username, or the id when the name is null, empty or a placeholder; nothing is trimmed."""
    name = _col(username)
    missing = name.isNull() | name.isin("", *placeholders)
    return F.when(missing, _col(user_id)).otherwise(name)


def escape_html(c: Column | str) -> Column:
    """Escape ``& < > " '`` for HTML, ampersand first; null stays null."""
    out = _col(c)
    for raw, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def ntz_literal(value: datetime) -> Column:
    """A zoneless wall-clock literal, compared without any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_instant(c: Column | str) -> Column:
    """The instant whose UTC wall-clock time equals a zoneless timestamp, whatever the session zone."""
    t = _col(c)
    return F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
        F.date_part(F.lit("SECOND"), t), F.lit("UTC"),
    )


def age_label(ts: Column | str, now: datetime) -> Column:
    """How long before ``now`` a time lies, in coarse units: ``59 sec ago`` ... ``1 y ago``.

    Whole seconds round down and future times count as 0. A month is 30 days and
    a year is 12 such months.
    """
    micros = (F.lit(int(now.timestamp() * 1_000_000)) - F.unix_micros(_col(ts))).cast("decimal(20,0)")
    s = F.greatest(F.floor(micros / F.lit(1_000_000)), F.lit(0)).cast("bigint")
    d = F.floor(s / 86400).cast("bigint")

    def label(n: Column, unit: str) -> Column:
        return F.concat(n.cast("string"), F.lit(f" {unit} ago"))

    return (
        F.when(s < 60, label(s, "sec"))
        .when(s < 3600, label(F.floor(s / 60).cast("bigint"), "min"))
        .when(s < 86400, label(F.floor(s / 3600).cast("bigint"), "h"))
        .when(d < 30, label(d, "d"))
        .when(d < 360, label(F.floor(d / 30).cast("bigint"), "mo"))
        .otherwise(label(F.floor(d / 360).cast("bigint"), "y"))
    )
