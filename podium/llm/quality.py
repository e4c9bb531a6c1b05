"""Heuristic quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import let, read_table, split_words

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "for", "a", "it",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "en", "est", "pour", "dans",
    "der", "die", "das", "und", "ein", "eine", "zu", "von", "mit", "den", "ist",
    "el", "los", "las", "y", "por", "con", "para", "se", "al",
)
_STOP_FORMS = [form for word in STOP_WORDS for form in (word, word.capitalize())]


class Rule(NamedTuple):
    """A document passes when ``low <= metric <= high``; either bound may be None."""

    metric: str
    low: float | None
    high: float | None


# Wide bounds: each rejects text that no ordinary prose in these languages reaches.
RULES = (
    Rule("n_words", 50, None),
    Rule("repeat_word_ratio", None, 0.5),
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbol_ratio", None, 0.3),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.5),
)


def _repeat_words(words: Column) -> Column:
    """Words that lie in a 3-word window which occurs twice or more in the text.

    Texts whose window hashes all differ need no more work. In the others, windows
    are sorted by hash with their positions; equal neighbours are repeats, and the
    union of the windows that start at the sorted positions is counted.
    """
    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def repeated_starts(ordered: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(ordered, a)["h"] == F.get(ordered, b)["h"], F.lit(False))
        flagged = F.transform(
            ordered, lambda x, k: F.when(same(k, k + 1) | ((k > 0) & same(k, F.greatest(k - 1, F.lit(0)))), x["i"])
        )
        return F.sort_array(F.array_compact(flagged))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

    def repeats(h: Column) -> Column:
        windows = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        return F.when(
            F.size(F.array_distinct(h)) < F.size(h), let(let(F.sort_array(windows), repeated_starts), covered)
        ).otherwise(F.lit(0).cast("long"))

    return let(hashes, repeats)


def measures(text: Column) -> Column:
    """A struct of the counts that the rules need, from one text column."""
    text = F.coalesce(text, F.lit(""))
    symbols = F.size(F.split(text, "[#*$%&|<>]")) - 1
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        stops = F.filter(words, lambda w: w.isin(*_STOP_FORMS))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            F.size(stops).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    return let(split_words(text), counts)


def _metric(name: str, m: Column) -> Column:
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    ratios = {
        "mean_word_length": m["word_chars"] / words,
        "symbol_ratio": m["n_symbols"] / words,
        "stop_word_ratio": m["n_stop_words"] / words,
        "dup_line_ratio": m["n_dup_lines"] / lines,
        "repeat_word_ratio": m["n_repeat_words"] / words,
    }
    return ratios.get(name, m[name] if name not in ratios else None)


def failed_rules(m: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The names of the rules that a struct of ``measures`` breaks."""
    checks = []
    for rule in rules:
        value = _metric(rule.metric, m)
        broken = F.lit(False)
        if rule.low is not None:
            broken = broken | (value < rule.low)
        if rule.high is not None:
            broken = broken | (value > rule.high)
        checks.append(F.when(broken, F.lit(rule.metric)))
    return F.array_compact(F.array(*checks))


def quality_report(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: its counts, the rules it breaks, and the verdict.

    Only ``doc_id`` and ``text`` are read. Null and blank texts have no words and
    fail; repeated rows are judged each on their own; an empty table gives no rows.
    Everything is one projection over the scan, without a shuffle.
    """
    m = F.col("m")
    base_failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return (
        docs.select("doc_id", measures(F.col("text")).alias("m"))
        .select("doc_id", "m.*", base_failed.alias("base_failed"), failed_rules(m, rules).alias("failed_rules"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs``, all columns included, whose text breaks no rule."""
    return docs.filter(let(measures(docs["text"]), lambda m: F.size(failed_rules(m, rules)) == 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all rows of the ``documents`` table."""
    return quality_report(read_table(spark, folder, "documents"))
