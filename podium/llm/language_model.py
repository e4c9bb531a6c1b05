"""A bigram model with backoff, run over texts as a weighted automaton."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import read_table, stored

# A pair of words seen this often has an arc of its own, whatever the size of the corpus.
SEEN = 2
# Weights sent to every task: those of the most frequent words and pairs. All others
# are joined to the texts that need them.
SENT = 2_000_000
# Bits that tell which keys may have a weight that is not sent; most pairs have none.
MARKS = 1 << 27
DISCOUNT = 0.5
TEXTS = 500
# The token after a text's last word. It is also the state in which the next text starts.
END = b""


def _hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of all texts, and how many tokens each text has."""
    words = [[*t.encode("utf-8", "surrogatepass").lower().split(), END] for t in texts]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for text in words for w in text], np.uint64).view(np.int64)
    return hashes, np.array([len(text) for text in words], np.int64)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            part = batch.slice(at, TEXTS)
            yield part, *_hashes([t or "" for t in part.column("text").to_pylist()])


def _arcs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of whole texts, the state before it and the key of the arc from there."""
    # The token before a text's first one is the end of another text.
    before = np.roll(hashes, 1)
    bits = before.view(np.uint64)
    turned = (bits << np.uint64(1)) | (bits >> np.uint64(63))
    return before, turned.view(np.int64) ^ hashes


def _arc_key(before: Column, word: Column) -> Column:
    return F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(word)


def _summed(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of all words, whose ``before`` is null, and of all pairs."""
    before, hashes, keys = (np.concatenate(x) for x in zip(*held, strict=True))
    found, n = np.unique(hashes, return_counts=True)
    columns = [pa.nulls(len(found), pa.int64()), pa.array(found), pa.array(n.astype(np.int64))]
    yield pa.RecordBatch.from_arrays(columns, ["before", "word", "n"])
    _, at, n = np.unique(keys, return_index=True, return_counts=True)
    columns = [pa.array(before[at]), pa.array(hashes[at]), pa.array(n.astype(np.int64))]
    yield pa.RecordBatch.from_arrays(columns, ["before", "word", "n"])


def _counted(texts: DataFrame) -> DataFrame:
    """Counts of the words and pairs of all texts, summed in every task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, hashes, _ in _batches(batches):
            before, keys = _arcs(hashes)
            held.append((before, hashes, keys))
            size += len(hashes)
            if size >= 4_000_000:
                yield from _summed(held)
                held, size = [], 0
        if held:
            yield from _summed(held)

    counts = texts.select("text").mapInArrow(run, "before long, word long, n long")
    return counts.groupBy("before", "word").agg(F.sum("n").alias("n"))


def _share(n: Column | int, tokens: int, distinct: int) -> Column:
    """The add-half unigram probability of a word seen ``n`` times."""
    return (n + F.lit(0.5)) / F.lit(tokens + 0.5 * (distinct + 1))


def build_automaton(texts: DataFrame) -> tuple[DataFrame, int, int]:
    """The automaton of all ``texts`` as a table of weights, their tokens and distinct words.

    Every word is a state, reached by reading it. Where a state has no arc for a word,
    the failure arc leads to the root, which has an arc for every word. So a text's
    log-probability is that of the path over all failure arcs, plus what each arc of
    its own (a pair seen SEEN times or more) gains over the way through the root.

    Rows have ``n``, how often a word or pair occurs, and ``key``, the hash of either.
    ``root`` and ``fail`` are a word's log-probability from the root and the cost of
    its failure arc; for a pair, ``root`` is 0 and ``fail`` is the gain.
    """
    counts = stored(_counted(texts).filter(F.col("before").isNull() | (F.col("n") >= SEEN)), "counts")
    words = counts.filter(F.col("before").isNull()).select(F.col("word").alias("key"), "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = words.withColumn("share", _share(F.col("n"), tokens, distinct))
    pairs = counts.filter(F.col("before").isNotNull()).select("before", "word", F.col("n").alias("together"))
    pairs = stored(pairs.join(words, F.col("word") == F.col("key")).select("before", "word", "together", "share"), "pairs")
    arcs = pairs.groupBy("before").agg(F.sum(F.col("together") - DISCOUNT).alias("taken"), F.sum("share").alias("other"))
    left = lambda c: F.greatest(1 - c, F.lit(1e-12))
    fail = F.coalesce(F.log10(left(F.col("taken") / F.col("n")) / left(F.col("other"))), F.lit(0.0))
    states = words.join(arcs, F.col("key") == F.col("before"), "left")
    states = stored(states.select("key", "n", F.log10("share").alias("root"), fail.alias("fail")), "states")
    gain = F.log10((F.col("together") - DISCOUNT) / F.col("n") / F.col("share")) - F.col("fail")
    gains = pairs.join(states, F.col("before") == F.col("key")).select(
        _arc_key(F.col("before"), F.col("word")).alias("key"), F.col("together").alias("n"), F.lit(0.0).alias("root"), gain.alias("fail")
    )
    weights = states.withColumn("is_word", F.lit(1)).union(gains.withColumn("is_word", F.lit(0)))
    return stored(weights, "weights"), tokens, distinct


def _least_sent(weights: DataFrame) -> int:
    """The count from which on weights are sent to every task: a power of two, for at most SENT weights."""
    sizes = dict(weights.groupBy(F.length(F.bin("n"))).count().collect())
    bits, sent = 64, 0
    while bits and sent + sizes.get(bits, 0) <= SENT:
        sent += sizes.get(bits, 0)
        bits -= 1
    return 2**bits


def _marks(weights: DataFrame) -> np.ndarray:
    """Bits set for all keys of ``weights``, of a size that does not depend on how many there are."""
    place = F.pmod("key", F.lit(MARKS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    found = weights.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return marks


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: its log10-probability under a model of the other documents.

    Learns from all rows where ``held_out`` is false and scores every row. ``score``
    is the automaton's; ``base_score`` that of the unigrams alone. A null text is
    empty: it has only the end token. Repeated rows count and are scored repeatedly.

    The automaton grows with the corpus, beyond what fits in a task. Its most frequent
    part is sent to every task; the other weights are joined to where they are needed
    and summed up per document.
    """
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    weights, tokens, distinct = build_automaton(rows.filter(~F.col("held_out")))
    least = _least_sent(weights)
    sent = weights.filter(F.col("n") >= least).select("key", "root", "fail").toArrow().sort_by("key")
    everything = least == 1
    unsent = weights.filter(F.col("n") < least).select("key", "root", "fail", "is_word")
    arrays = [sent.column(k).to_numpy() for k in range(3)]
    shared = docs.sparkSession.sparkContext.broadcast([*arrays, None if everything else _marks(unsent)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        # One more weight, of nothing, is for what was not sent.
        keys, root, fail = shared.value[0], *(np.append(x, 0.0) for x in shared.value[1:3])
        marks = shared.value[3]

        def find(wanted: np.ndarray) -> np.ndarray:
            if not len(keys):
                return np.zeros(len(wanted), np.int64)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(keys[at] == wanted, at, len(keys))

        for batch, hashes, lengths in _batches(batches):
            wanted = np.stack([hashes, _arcs(hashes)[1]], axis=1)
            words, arcs = find(wanted[:, 0]), find(wanted[:, 1])
            ends = np.cumsum(lengths)
            per_text = lambda x: np.add.reduceat(x, ends - lengths)
            missing = np.stack([words, arcs], axis=1) == len(keys)
            known = per_text((~missing[:, 0]).astype(np.int64))
            if everything:
                missing[:] = False
            else:
                place = wanted[missing] % MARKS
                missing[missing] = (marks[place // 64] >> (place % 64)) & 1 == 1
            offsets = np.concatenate([[0], np.cumsum(missing.sum(axis=1))[ends - 1]]).astype(np.int32)
            columns = [
                pa.array(np.arange(row, row + len(lengths))), batch.column("doc_id"), batch.column("held_out"),
                pa.array(lengths), pa.array(known), pa.array(per_text(root[words])), pa.array(per_text(fail[words] + fail[arcs])),
                pa.ListArray.from_arrays(offsets, pa.array(wanted[missing])),
            ]
            row += len(lengths)
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "held_out", "n_tokens", "known", "base", "more", "rest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, held_out boolean, n_tokens long, known long, base double, more double, rest array<long>"
    scored = stored(rows.mapInArrow(run, schema), "scored")
    rest = scored.select(F.col("row").alias("of"), F.explode("rest").alias("wanted")).join(unsent, F.col("wanted") == F.col("key"))
    rest = rest.groupBy("of").agg(*(F.sum(c).alias(f"rest_{c}") for c in ("root", "fail", "is_word")))
    plus = lambda c, other: F.col(c) + F.coalesce(other, F.lit(0))
    total = scored.join(rest, F.col("row") == F.col("of"), "left").select(
        "doc_id", "held_out", "n_tokens", plus("known", "rest_is_word").alias("n_known"),
        plus("base", "rest_root").alias("base"), plus("more", "rest_fail").alias("more"),
    )
    unseen = (F.col("n_tokens") - F.col("n_known")) * F.log10(_share(0, tokens, distinct))
    return total.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + unseen).alias("base_score"), (F.col("base") + unseen + F.col("more")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all rows of ``documents``; a fifth of them is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(read_table(spark, folder, "documents"), held_out)
