"""SimHash fingerprints, and the groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import read_table, stored
from podium.llm.components import connected_components

SEED = 42


def _fingerprint(text: str, size: int) -> int:
    """The 64-bit SimHash of one text over its word shingles, as a signed integer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    digest = xxhash.xxh64_digest
    raw = np.frombuffer(b"".join([digest(s, SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(raw), 16384):
        set_bits += np.unpackbits(raw[start:start + 16384], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(raw)).tobytes(), "big", signed=True)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id``, a ``row_key`` and the SimHash ``bits`` of every document (without words: zero)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([_fingerprint(t.as_py() or "", size) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), bits], ["doc_id", "row_key", "bits"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, bits long"
    return docs.select("doc_id", _row_key().alias("row_key"), "text").mapInArrow(run, schema)


def _popcounts(bits: Column) -> Column:
    """The embedding: set bits in each of 32 two-bit segments, two bits each in one integer."""
    odd = F.lit(0x5555555555555555)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(odd)
    low = bits.bitwiseAND(odd)
    # Per segment: 0, 1 or 2 as (both set, exactly one set).
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))


def _manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two embeddings; never more than the differing bits."""
    odd = F.lit(0x5555555555555555)
    ones = a.bitwiseXOR(b).bitwiseAND(odd)
    twos = F.shiftrightunsigned(a.bitwiseXOR(b), 1).bitwiseAND(odd)
    # 0-1 and 1-2 differ by one and flip the low bit; 0-2 flips the high bit alone.
    return F.bit_count(ones) + 2 * F.bit_count(twos.bitwiseAND(F.bitwise_not(ones)))


def near_pairs(points: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``bits`` that differ in at most ``distance`` (0 to 3) bits.

    Two halves of the embedding share the distance, so in one of them the popcounts
    are within one step of each other. The grid has a cell for each half's popcounts;
    a point is looked up in its own cell and in those one step down. What meets is
    filtered by Manhattan distance, a lower bound, and then by the differing bits.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be between 0 and 3")
    at = points.select("bits", _popcounts(F.col("bits")).alias("v"))
    half = lambda k: F.shiftrightunsigned("v", 32 * k).bitwiseAND(F.lit(0xFFFFFFFF))
    cells = at.select("bits", "v", F.posexplode(F.array(half(0), half(1))).alias("half", "cell"))
    # One step down: 2 becomes 1, or 1 becomes 0, in one segment.
    steps = F.transform(F.sequence(F.lit(0), F.lit(15)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), 2 * i))
    down = F.transform(steps, lambda one: F.when(F.col("cell").bitwiseAND(3 * one) != 0, F.col("cell") - one))
    probes = cells.select(
        F.col("bits").alias("b"), F.col("v").alias("w"), F.col("half").alias("side"),
        F.explode(F.array_compact(F.concat(F.array("cell"), down))).alias("near"),
    )
    met = cells.join(probes, (F.col("half") == F.col("side")) & (F.col("cell") == F.col("near")))
    close = (_manhattan(F.col("v"), F.col("w")) <= distance) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("b"))) <= distance)
    return met.filter((F.col("bits") != F.col("b")) & close).select(
        F.greatest("bits", "b").alias("a"), F.least("bits", "b").alias("b")
    )


def _grouped(docs: DataFrame, size: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """The documents' fingerprints, and the distinct ones with the ``root`` of their group."""
    prints = stored(fingerprints(docs, size), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    classes = stored(prints.groupBy("bits").agg(first, F.count("*").alias("n")), "classes")
    roots = connected_components(near_pairs(classes, distance))
    rooted = classes.join(roots, classes["bits"] == roots["node"], "left")
    return prints, rooted.select(F.col("bits").alias("of"), "first", "n", F.coalesce("root", "bits").alias("root"))


def near_duplicates(docs: DataFrame, size: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint``, ``component_id``, ``n_documents``.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links reach, and ``n_documents`` the
    number of rows there. Copies share a fingerprint and meet before the search, so
    a group of copies costs one point. Null and blank texts have fingerprint zero
    and link like others; rows without an id are grouped too but never name a group.
    """
    prints, rooted = _grouped(docs, size, distance)
    named = rooted.groupBy("root").agg(F.min("first")["doc_id"].alias("component_id"), F.sum("n").alias("n_documents"))
    groups = rooted.select("of", "root").join(named, "root").drop("root")
    return prints.join(groups, F.col("bits") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "n_documents"
    )


def keep_one_of_each(docs: DataFrame, size: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs``, all columns included, with the smallest id of each near-duplicate group."""
    _, rooted = _grouped(docs, size, distance)
    keep = stored(rooted.groupBy("root").agg(F.min("first")["row_key"].alias("kept_key")).select("kept_key"), "kept")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), _row_key().alias("key"))
    kept = rows.join(keep, F.col("key") == F.col("kept_key"), "left_semi")
    return kept.dropDuplicates(["key", "id"]).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all rows of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
