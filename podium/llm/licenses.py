"""Finds documents that are a known licence text, by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import ascii_lower, read_table

# Spellings that licence matching treats as the same: (variant, canonical form).
SPELLINGS = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("acknowledgement", "acknowledgment"),
    ("favour", "favor"),
    ("non infringement", "noninfringement"),
    ("https", "http"),
    ("copyright owner", "copyright holder"),
)

# A copyright notice names a sign, a year or a placeholder for one. Sentences can also be
# wrapped before the word "copyright" or an item "(c)"; those lines are no notices.
_NOTICE = (
    r"[ \t]*+(?:copyright[ \t:]*+(?:\(c\)|©|\d\d|yyyy|year\b|[<\[{])"
    r"|\(c\)[ \t]*+(?:copyright\b|\d{4}|[<\[{])|©)[^\n]*+"
)
# A line after a comma or a word like "are" goes on with a sentence, unless that line is
# a notice too. A paragraph's first line is not wrapped, so there the word alone tells.
NOTICES = (
    rf"(?mi)^(?<!(?:,|\b(?:are|is|by|the|of|and))[ \t\r]{{0,9}}\n){_NOTICE}(?:\n{_NOTICE})*+"
    r"|(?:\A|(?<=\n[ \t\r]{0,9}\n))[ \t]*+copyright\b[^\n]*+"
)


def canonical_text(text: Column) -> Column:
    """Licence text without what may differ between copies of one licence.

    Lines that are a copyright notice are dropped, A-Z is lower-cased,
    punctuation and white space become single spaces, and spellings are unified.
    """
    kept = F.regexp_replace(text, NOTICES, "")
    plain = F.trim(F.regexp_replace(ascii_lower(F.replace(kept, F.lit("&"), F.lit(" and "))), r"[^\p{L}\p{N}]++", " "))
    for variant, form in SPELLINGS:
        plain = F.replace(plain, F.lit(variant), F.lit(form))
    return plain


def bundled_licences(spark: SparkSession) -> DataFrame:
    """The licence texts shipped with the library: ``license_id`` and ``license_text``."""
    files = sorted((Path(__file__).parent / "licences").glob("*.txt"))
    return spark.createDataFrame([(p.stem, p.read_text("utf-8")) for p in files], "license_id string, license_text string")


def license_scan(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """One row per document: the digest of its canonical text and the licence it equals.

    Reads ``doc_id`` and ``text``, and ``license_id`` and ``license_text``. If several
    licences share a canonical text, the smallest id is given. ``license_id`` is null
    where none matches; null texts have no digest, blank ones match nothing.
    """
    digest = lambda c: F.sha2(canonical_text(F.col(c)), 256)
    known = (
        licences.filter(canonical_text(F.col("license_text")) != "")
        .groupBy(digest("license_text").alias("known_digest"))
        .agg(F.min("license_id").alias("license_id"))
    )
    scanned = docs.select("doc_id", digest("text").alias("digest"))
    return scanned.join(known, F.col("digest") == F.col("known_digest"), "left").select("doc_id", "digest", "license_id")


def document_licences(spark: SparkSession, folder: str, further: DataFrame | None = None) -> DataFrame:
    """Which rows of the ``documents`` table are, as a whole, a known licence text.

    ``further`` has licences beyond the bundled ones: ``license_id`` and ``license_text``.
    """
    licences = bundled_licences(spark)
    if further is not None:
        licences = licences.union(further.select("license_id", "license_text"))
    return license_scan(read_table(spark, folder, "documents"), licences)
