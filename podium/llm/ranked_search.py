"""Ranks a corpus for each query by term impacts, with hashed sketches as upper bounds."""

from __future__ import annotations

import math
import string
import zlib
from bisect import insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.common import read_table, stored

BEST = 20
# Coordinates of a sketch. More of them make bounds tighter.
BUCKETS = 1 << 14
# Queries that are looked up in one pass over the corpus.
QUERIES = 500
# Documents that are sketched at a time, and bytes of a text that are split at a time.
DOCS, PIECE = 200, 1 << 20
# Lower-cases A-Z and turns all other ASCII but digits and letters into spaces.
TERM_BYTES = bytes(
    ord(chr(b).lower()) if b > 127 or chr(b) in string.ascii_letters + string.digits else 32 for b in range(128)
) + bytes(range(128, 256))


def pieces(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    raw, start = (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES), 0
    while start < len(raw):
        end = raw.find(b" ", start + PIECE)
        end = len(raw) if end < 0 else end
        yield raw[start:end].split()
        start = end


def count_terms(text: str | None) -> Counter[bytes]:
    counts: Counter[bytes] = Counter()
    for part in pieces(text):
        counts.update(part)
    return counts


def corpus_figures(docs: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, terms in all, and how many documents hold each wanted term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        filled = terms = 0
        for batch in batches:
            for text in batch.column("text"):
                found, before = set(), terms
                for part in pieces(text.as_py()):
                    found |= wanted.intersection(part)
                    terms += len(part)
                filled += terms > before
                held.update(found)
        columns = [[None, *held], [filled, *held.values()], [terms, *[0] * len(held)]]
        kinds = [pa.binary(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["term", "docs", "terms"])

    rows = docs.select("text").mapInArrow(run, "term binary, docs long, terms long")
    sums = rows.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms")).collect()
    counts = {None if r["term"] is None else bytes(r["term"]): (r["docs"], r["terms"]) for r in sums}
    filled, terms = counts.pop(None, (0, 0))
    return filled, terms, {t: n for t, (n, _) in counts.items()}


def impact(times: np.ndarray | int, length: np.ndarray | int) -> np.ndarray | int:
    """What a term adds for each unit of its weight; grows with its count, falls with the text's length."""
    return 1_000_000_000 * times // (1000 * times + 12 * length)


def _bucket(term: bytes) -> int:
    return zlib.crc32(term) % BUCKETS


class Ranking:
    """The best documents of each query among those of one task."""

    def __init__(self, queries: list[Counter[bytes]], docs: int, terms: int, held: dict[bytes, int], best: int):
        weight = {t: math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for t, n in held.items()}
        self.docs, self.terms, self.best = docs, max(terms, 1), best
        self.queries = [[(t, n * weight[t]) for t, n in q.items() if weight.get(t)] for q in queries]
        asked = sorted({_bucket(t) for q in self.queries for t, _ in q})
        # Only coordinates that a query asks for are filled.
        self.slot = np.full(BUCKETS, -1)
        self.slot[asked] = np.arange(len(asked))
        self.weights = np.zeros((len(asked), len(queries)))
        for k, query in enumerate(self.queries):
            for term, w in query:
                self.weights[self.slot[_bucket(term)], k] += w
        self.least = np.ones(len(queries))
        self.found: list[list[tuple]] = [[] for _ in queries]

    def sketches(self, counts: list[Counter[bytes]], lengths: list[int]) -> np.ndarray:
        """Per document, the greatest impact of all its terms that share a coordinate."""
        slots = self.slot[np.fromiter((_bucket(t) for c in counts for t in c), np.int64)]
        doc = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
        times = np.fromiter((n for c in counts for n in c.values()), np.int64)
        doc, times, slots = (x[slots >= 0] for x in (doc, times, slots))
        sketch = np.zeros((len(counts), self.weights.shape[0]))
        np.maximum.at(sketch, (doc, slots), impact(times, np.array(lengths, np.int64)[doc]))
        return sketch

    def add(self, ids: list, texts: list[str | None]) -> None:
        """Scores documents exactly, highest bound first, until the bounds fall below the best found."""
        counts = [count_terms(t) for t in texts]
        lengths = [75 + 25 * c.total() * self.docs // self.terms for c in counts]
        # The sum of a bound is exact up to 2**53; beyond that this margin covers its rounding.
        bounds = self.sketches(counts, lengths) @ self.weights * (1 + 1e-12)
        for k in np.flatnonzero((bounds >= self.least).any(axis=0)):
            found, column = self.found[k], bounds[:, k]
            for d in np.argsort(-column, kind="stable"):
                if column[d] < self.least[k]:
                    break
                score = sum(w * impact(counts[d][t], lengths[d]) for t, w in self.queries[k] if t in counts[d])
                if score:
                    insort(found, (-score, ids[d] is not None, ids[d]), key=lambda f: (f[0], f[1], f[2] if f[1] else 0))
                    del found[self.best:]
                    if len(found) == self.best:
                        self.least[k] = -found[-1][0]


def _search_block(docs: DataFrame, queries: list, best: int) -> DataFrame:
    """Each task's best documents for each of the queries, rows of ``query`` and ``text``."""
    keys, terms = [q["query"] for q in queries], [count_terms(q["text"]) for q in queries]
    figures = corpus_figures(docs, set().union(*terms))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking, id_type = Ranking(terms, *figures, best), pa.int64()
        for batch in batches:
            id_type = batch.column("doc_id").type
            for start in range(0, batch.num_rows, DOCS):
                part = batch.slice(start, DOCS)
                ranking.add(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
        rows = [(key, doc, -score) for key, found in zip(keys, ranking.found, strict=True) for score, _, doc in found]
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), id_type, pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"query long, doc_id {kind}, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item by score, at most, as ``item_id, rank, doc_id, score``.

    A document's score adds, over all terms of the item, the term's weight (rare terms
    weigh more) times its impact in the document. Documents that share no term of any
    weight with an item are not listed. Equal scores rank by ascending ``doc_id``, null first.

    Null and empty texts have no terms: such items get no rows and such documents are
    never found. Repeated documents are ranked each, repeated items (same id and text)
    once; items that share an id only are ranked apart.

    Each task keeps its best documents for every query, so what is shuffled does not
    depend on how many documents match. Queries are looked up in blocks of bounded size.
    """
    queries = items.select("item_id", "text").distinct().withColumn("query", F.xxhash64("item_id", "text"))
    queries = stored(queries, "queries")
    blocks = -(-queries.count() // QUERIES)
    found = docs.sparkSession.createDataFrame([], f"query long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    for block in range(blocks):
        found = found.union(_search_block(docs, queries.filter(F.pmod("query", F.lit(blocks)) == block).collect(), best))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``documents`` that are closest to each ``benchmark`` item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
