"""Removes passages that repeat anywhere in a corpus, by counting only the strings that may repeat.

Every string of full length is filed under its anchor, the part of it with the least
hash. Neighbouring strings mostly have the same anchor and form a stretch. An anchor
that occurs once rules out its whole stretch; equal stretches repeat as a whole. Only
where an anchor's stretches differ are their strings counted one by one. All counts are
summed in every task before the shuffle, so no task holds the places of a passage, and
the work for a place is the same however often it repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import read_table, stored

LENGTH = 200
ANCHOR = 128
# The anchor positions in a string of LENGTH bytes, one of which is picked.
SPAN = LENGTH - ANCHOR + 1
# Long texts are read in sections that begin this many bytes apart.
SECTION = 500_000
# Low bits that hold a position within the sections read at once, at most 2 * SECTION + LENGTH.
POSITION = np.uint64(2**20 - 1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> np.uint64(29))) * FACTOR + right


def string_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """The hash of every string of ``length`` bytes, by joining those of its halves."""
    hashes, size = (raw.astype(np.uint64) + np.uint64(1)) * FACTOR, 1
    while 2 * size <= length:
        hashes, size = _joined(hashes[:-size], hashes[size:]), 2 * size
    if size < length:
        hashes = _joined(hashes[:size - length], hashes[length - size:])
    return hashes ^ (hashes >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def _inside(lengths: np.ndarray) -> np.ndarray:
    """Whether the string that starts at each byte of joined texts ends in the same text."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    return (ends - np.arange(len(ends)) >= LENGTH)[:len(ends) - LENGTH + 1]


def stretches(raw: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings, anchor hash and hash of each stretch of joined texts."""
    anchors, strings, inside = string_hashes(raw, ANCHOR), string_hashes(raw, LENGTH), _inside(lengths)
    # The leftmost of equal anchors is picked, so equal strings have theirs at the same place.
    places = (anchors & ~POSITION) | np.arange(len(anchors), dtype=np.uint64)
    at = (_least(places, SPAN) & POSITION).astype(np.int64)
    change = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(inside & np.concatenate([[True], change]))
    last = np.flatnonzero(inside & np.concatenate([change, [True]]))
    size = last - first + 1
    return first, size, anchors[at[first]], _joined(strings[first], strings[last]) + size.astype(np.uint64)


def _found_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found(sections: list[tuple[bytes, int, bytes]]) -> pa.RecordBatch:
        keys, offsets, pieces = zip(*sections, strict=True)
        lengths = np.array([len(p) for p in pieces])
        ends = np.cumsum(lengths)
        first, size, anchor, stretch = stretches(np.frombuffer(b"".join(pieces), np.uint8), lengths)
        row = np.searchsorted(ends, first, "right")
        start = first - (ends - lengths)[row] + np.array(offsets)[row]
        columns = [start.astype(np.int32), size.astype(np.int32), anchor.view(np.int64), stretch.view(np.int64)]
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()).take(pa.array(row)), *map(pa.array, columns)], ["key", "start", "size", "anchor", "stretch"]
        )

    sections, held = [], 0
    for batch in batches:
        for key, text in zip(batch.column("key"), batch.column("text"), strict=True):
            raw = text.as_py().encode()
            for start in range(0, len(raw) - LENGTH + 1, SECTION):
                sections.append((key.as_py(), start, raw[start:start + SECTION + LENGTH - 1]))
                held += len(sections[-1][2])
                if held >= SECTION:
                    yield found(sections)
                    sections, held = [], 0
    if sections:
        yield found(sections)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of all strings in the wanted stretches of each text."""

    def hashed(wanted: list[dict], pieces: list[bytes]) -> pa.RecordBatch:
        raw, lengths = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
        strings = string_hashes(raw, LENGTH)[_inside(lengths)].view(np.int64)
        offsets = np.cumsum([0, *(lengths - LENGTH + 1)]).astype(np.int32)
        columns = [pa.array([w[c] for w in wanted], pa.int64()) for c in ("anchor", "stretch", "n")]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.ListArray.from_arrays(offsets, pa.array(strings))], ["anchor", "stretch", "n", "strings"]
        )

    before, wanted, pieces, held = None, [], [], 0
    for batch in batches:
        for key, text, places in zip(*(batch.column(c) for c in ("key", "text", "places")), strict=True):
            # Copies of a text follow each other. Their stretches repeat anyway, so one copy is enough.
            if (key := key.as_py()) == before:
                continue
            before, raw = key, text.as_py().encode()
            for place in places.as_py():
                wanted.append(place)
                pieces.append(raw[place["start"]:place["start"] + place["size"] + LENGTH - 1])
                held += len(pieces[-1])
                if held >= SECTION:
                    yield hashed(wanted, pieces)
                    wanted, pieces, held = [], [], 0
    if wanted:
        yield hashed(wanted, pieces)


def _key() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _partly_repeated(texts: DataFrame, kinds: DataFrame) -> DataFrame:
    """Repeated ranges in stretches that occur once, but whose anchor has others."""
    mixed = kinds.groupBy(F.col("anchor").alias("of")).agg(F.count("*").alias("kinds"), F.min("n").alias("fewest"))
    mixed = stored(mixed.filter("kinds > 1 AND fewest = 1").select("of"), "mixed-anchors")
    wanted = kinds.join(mixed, F.col("anchor") == F.col("of"), "left_semi").groupBy(F.col("place.key").alias("of")).agg(
        F.collect_list(F.struct("place.start", "place.size", "anchor", "stretch", "n")).alias("places")
    )
    strings = texts.join(wanted, F.col("key") == F.col("of")).select("key", "text", "places").mapInArrow(
        _strings, "anchor long, stretch long, n long, strings array<long>"
    )
    strings = stored(strings, "strings")
    repeated = strings.select(F.col("anchor").alias("of"), "n", F.explode("strings").alias("repeated")).groupBy(
        "of", "repeated"
    ).agg(F.sum("n").alias("times")).filter("times > 1").select("of", "repeated")
    found = strings.filter("n = 1").select("anchor", "stretch", F.posexplode("strings").alias("at", "string")).join(
        stored(repeated, "repeated-strings"), (F.col("anchor") == F.col("of")) & (F.col("string") == F.col("repeated")), "left_semi"
    ).groupBy("anchor", "stretch").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    # A stretch has fewer than LENGTH strings, so what lies between two of them is covered too.
    start = F.col("place.start")
    return stored(found, "partly-repeated").join(kinds.filter("n = 1"), ["anchor", "stretch"]).select(
        "place.key", (start + F.col("first")).alias("start"), (start + F.col("last") + LENGTH).alias("end")
    )


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``key`` (digest of a text) and ``ranges`` of its bytes that lie in repeated strings.

    Strings are compared by two 64-bit hashes, their anchor's and their own.
    """
    texts = docs.select(_key().alias("key"), "text").filter(F.octet_length("text") >= LENGTH)
    # Found twice rather than stored: there is a stretch for about every 40 bytes.
    places = texts.mapInArrow(_found_stretches, "key binary, start int, size int, anchor long, stretch long")
    shared = places.groupBy(F.col("anchor").alias("of")).agg(F.count("*").alias("places")).filter("places > 1")
    shared = stored(shared.select("of"), "shared-anchors")
    places = stored(places.join(shared, F.col("anchor") == F.col("of"), "left_semi"), "shared-stretches")
    kinds = places.groupBy("anchor", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "size")).alias("place")
    )
    kinds = stored(kinds, "kinds-of-stretches")
    whole = places.join(kinds.filter("n > 1"), ["anchor", "stretch"], "left_semi").select(
        "key", "start", (F.col("start") + F.col("size") + (LENGTH - 1)).alias("end")
    )
    # Strings that start less than LENGTH apart leave no gap, so many ranges become one.
    ranges = whole.union(_partly_repeated(texts, kinds)).groupBy("key", F.expr(f"start div {LENGTH}").alias("part")).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return stored(ranges, "repeated-ranges")


def kept_parts(raw: bytes, ranges: list[dict]) -> tuple[list[bytes], int]:
    """What is left of a text without the ranges, and the number of runs removed."""
    parts, at, runs = [], 0, 0
    for start, end in sorted((r["start"], min(r["end"], len(raw))) for r in ranges):
        if start > at or not runs:
            parts.append(raw[at:start])
            runs += 1
        at = max(at, end)
    return [*parts, raw[at:]], runs


def _with_ranges(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` as a struct ``row``, with the repeated ranges of their text."""
    rows = docs.select(F.struct("*").alias("row"), _key().alias("of"))
    return rows.join(repeated_ranges(docs), F.col("of") == F.col("key"), "left").select("row", "ranges")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns included, their ``text`` without repeated strings.

    A character of which a byte is removed goes as a whole. Null texts stay null.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.column("row").flatten(), strict=True))
            cut = [
                t if t is None or not r else b"".join(kept_parts(t.encode(), r)[0]).decode("utf-8", "ignore")
                for t, r in zip(columns["text"].to_pylist(), batch.column("ranges").to_pylist(), strict=True)
            ]
            columns["text"] = pa.array(cut, columns["text"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return _with_ranges(docs).mapInArrow(run, docs.schema)


def _per_text(work: Callable[[bytes, list[dict]], tuple], names: list[str], kinds: list[pa.DataType]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ranges = batch.column("text"), batch.column("ranges")
            done = [work((t.as_py() or "").encode(), r.as_py() or []) for t, r in zip(texts, ranges, strict=True)]
            columns = [pa.array([d[k] for d in done], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [batch.schema.names[0], *names])

    return run


def repeat_report(docs: DataFrame) -> DataFrame:
    """One row per document: bytes, bytes and runs removed, and the digest of what is left.

    A byte is removed if it lies in a string of 200 bytes that also starts anywhere
    else in the table, in the same document or another; copies and repeated rows are
    therefore removed whole, and shorter texts stay. A null text is empty.
    """

    def work(raw: bytes, ranges: list[dict]) -> tuple:
        parts, runs = kept_parts(raw, ranges)
        left = b"".join(parts)
        return len(raw), len(raw) - len(left), runs, hashlib.sha256(left).hexdigest()

    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    run = _per_text(work, names, [pa.int64(), pa.int64(), pa.int64(), pa.string()])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_ranges(docs.select("doc_id", "text")).select("row.doc_id", "row.text", "ranges").mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What of each row of ``documents`` repeats elsewhere in the table."""
    return repeat_report(read_table(spark, folder, "documents"))
