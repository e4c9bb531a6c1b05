"""Finds benchmark passages in a corpus through a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.common import ascii_lower, let, read_table, split_words, stored

# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE = 13
SLOP = 20
# Bits that tell which documents may have candidates, 64 to a row. They are sent to every
# task, whatever the size of the corpus.
MARKS = 1 << 24


def _words(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def _row_key() -> Column:
    """Names a row in the index. Rows that share a key only share candidates, not matches."""
    return F.xxhash64("doc_id", "text")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term``, ``doc``, ``at`` of the terms in question, stored in the shared folder.

    Each task indexes its own documents and writes its lists sorted by term, so no
    term's list is gathered in one place, however frequent the term is.
    """
    tokens = docs.select(_row_key().alias("doc"), F.posexplode(_words(F.col("text"))).alias("at", "word"))
    postings = tokens.join(terms, F.col("word") == F.col("term")).select("term", "doc", "at")
    return stored(postings.sortWithinPartitions("term"), "postings")


def _rare_terms(items: DataFrame, index: DataFrame, length: int) -> DataFrame:
    """The two rarest terms of every window of every item, with their place in the item."""
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    placed = items.select("item", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    placed = placed.join(counts, F.col("word") == F.col("term"), "left")
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, length - 1)
    rarest = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "word")).over(ahead))
    windows = placed.select("item", "size", "place", F.slice(rarest, 1, 2).alias("rare"))
    windows = windows.filter((F.col("place") == 0) | (F.col("place") + length <= F.col("size")))
    # A window with a term that no document has occurs nowhere.
    windows = windows.filter(F.col("rare")[0]["n"] > 0)
    return windows.select("item", F.explode("rare").alias("r")).select("item", "r.place", F.col("r.word").alias("rare_term")).distinct()


def candidates(items: DataFrame, index: DataFrame, length: int = PHRASE, slop: int = SLOP) -> DataFrame:
    """Per document, where items may occur (``exact``) and which items come close (``near``).

    Subtracting a term's place in the item from its postings gives where the item
    would start. Lists of a window's two rarest terms that give the same start make
    an exact candidate; starts within ``slop`` words of each other are a proximity match.
    So are equal starts: all rare terms keep their distance if another word is replaced.
    """
    rare = stored(_rare_terms(items, index, length), "rare-terms")
    starts = index.join(rare, F.col("term") == F.col("rare_term"))
    starts = starts.select("doc", "item", "place", "term", (F.col("at") - F.col("place")).alias("start"))
    order = Window.partitionBy("doc", "item").orderBy("start", "place")
    meets = lambda shift: (F.col("start") - F.lag("start", shift).over(order), F.col("term") != F.lag("term", shift).over(order))
    (back, other), (ahead, _) = meets(1), meets(-1)
    met = starts.select("doc", "item", "start", back.alias("back"), ahead.alias("ahead"), other.alias("other"))
    single = items.filter(F.size("words") == 1).select(F.col("item").alias("single"))
    met = met.join(single, F.col("item") == F.col("single"), "left")
    exact = (F.col("back") == 0) | (F.col("ahead") == 0) | F.col("single").isNotNull()
    # One word can stand for two places of an item, but only with different starts.
    near = exact | ((F.col("back") <= slop) & F.col("other"))
    pairs = met.groupBy("doc", "item").agg(
        F.collect_set(F.when(exact, F.col("start"))).alias("starts"), F.max(F.coalesce(near, F.lit(False))).alias("near")
    )
    pairs = pairs.filter((F.size("starts") > 0) | F.col("near")).join(items, "item")
    found = F.when(F.size("starts") > 0, F.struct("item_id", "words", "starts"))
    return pairs.groupBy("doc").agg(
        F.collect_list(found).alias("exact"), F.count_if("near").alias("n_near_items")
    )


def _occurrences(words: Column, item: Column, length: int) -> Column:
    """Ranges of document words that equal a window of the item, at its candidate starts."""
    size = F.least(F.size(item["words"]), F.lit(length))
    places = F.sequence(F.lit(0), F.size(item["words"]) - size)

    def at(start: Column) -> Column:
        same = lambda p: (start + p >= 0) & (
            F.slice(words, F.greatest(start + p, F.lit(0)) + 1, size) == F.slice(item["words"], p + 1, size)
        )
        return F.transform(F.filter(places, same), lambda p: F.sequence(start + p, start + p + size - 1))

    return F.flatten(F.flatten(F.transform(item["starts"], at)))


def _marked(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Marks all rows whose key ``of`` is a ``doc`` of ``found``, and by chance a few others.

    Only marked texts need to be shuffled to their candidates.
    """
    place = lambda key: F.pmod(key, F.lit(MARKS))
    bit = lambda key: F.call_function("shiftleft", F.lit(1).cast("long"), (place(key) % 64).cast("int"))
    word = lambda key: F.floor(place(key) / 64)
    marks = found.groupBy(word(F.col("doc")).alias("word")).agg(F.bit_or(bit(F.col("doc"))).alias("marks"))
    marks = F.broadcast(stored(marks, "marks"))
    marked = F.coalesce(F.col("marks").bitwiseAND(bit(F.col("of"))) != 0, F.lit(False))
    return rows.join(marks, word(F.col("of")) == F.col("word"), "left").select("row", "of", marked.alias("marked"))


def find_phrases(docs: DataFrame, benchmark: DataFrame, length: int = PHRASE, slop: int = SLOP) -> DataFrame:
    """The rows of ``docs``, all columns kept, with a struct column ``found``.

    A window is ``length`` consecutive words of an item of ``benchmark`` (``item_id``,
    ``text``), or all words of a shorter one. ``found`` holds ``n_words``, ``n_hit``
    (words inside an occurrence of any window), ``item_ids`` (sorted as text; items
    without an id are found but not named) and ``n_near_items``, the items of which
    two rare terms stand as far apart as in the item, or two different ones do within
    ``slop`` words. Items that are found exactly are among them.

    Null and empty texts have no words and match nothing. Repeated documents are each
    judged, repeated items count once. Candidates come from the index and are read
    word by word in the document, so the result is exact.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).filter(F.size("words") > 0).distinct()
    items = stored(items.withColumn("item", F.xxhash64("item_id", "words")), "items")
    terms = stored(items.select(F.explode("words").alias("term")).distinct(), "terms")
    found = stored(candidates(items, build_index(docs, terms), length, slop), "candidates")

    def judged(words: Column) -> Column:
        read = F.transform(
            F.coalesce("exact", F.array().cast(found.schema["exact"].dataType)),
            lambda c: F.struct(c["item_id"].cast("string").alias("id"), _occurrences(words, c, length).alias("hit")),
        )
        return let(F.filter(read, lambda r: F.size(r["hit"]) > 0), lambda r: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(F.array_distinct(F.flatten(r["hit"]))).cast("long").alias("n_hit"),
            F.sort_array(F.array_distinct(F.array_compact(r["id"]))).alias("item_ids"),
            F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
        ))

    # Documents travel as one struct, so that no column of theirs clashes with ours.
    rows = _marked(docs.select(F.struct("*").alias("row"), _row_key().alias("of")), found)
    likely = rows.filter("marked").join(found, F.col("of") == F.col("doc"), "left").select("row", "exact", "n_near_items")
    none = [F.lit(None).cast(found.schema[c].dataType).alias(c) for c in ("exact", "n_near_items")]
    every = likely.union(rows.filter("NOT marked").select("row", *none))
    return every.select("row.*", let(_words(F.col("row.text")), judged).alias("found"))


def is_contaminated(found: Column) -> Column:
    """At least a twentieth of the words lies inside benchmark passages."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns included, that are not contaminated."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return find_phrases(rows, benchmark).filter(~is_contaminated(F.col("found"))).select("row.*")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: word counts, items found, their digest, and the verdict."""
    found = F.col("found")
    return find_phrases(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["item_ids"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["item_ids"], ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"), found["n_near_items"].alias("n_near_items"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each row of ``documents`` repeats the ``benchmark`` table."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
