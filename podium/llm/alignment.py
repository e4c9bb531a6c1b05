"""Aligns the tokens of two tokenizers over a corpus, in Arrow tables that Spark splits and merges."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import read_table, stored

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How the byte-level tokenizer splits a text before it merges bytes.
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_BYTES = 1_000_000
# Texts whose links are read at a time, and pairs that are counted in a task before they are handed on.
TEXTS, PAIRS = 200, 1_000_000
# Pair counts sent to every task: the most frequent ones. Others are joined.
SENT = 2_000_000
# Digits of a pair's second id in the pair's number.
SHIFT = 32


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, all other bytes in turn for
    the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@dataclass(frozen=True)
class Tokenizers:
    """Two tokenizers, and the bytes of each id of theirs."""

    first: tiktoken.Encoding
    first_bytes: pa.Array
    second: sentencepiece.SentencePieceProcessor
    second_bytes: pa.Array


def load_tokenizers(byte_json: bytes, piece_model: bytes) -> Tokenizers:
    """The tokenizers of two files, given by their contents."""
    known = byte_of_character()
    vocabulary = json.loads(byte_json)
    special = {t["id"] for t in vocabulary["added_tokens"]}
    ranks = {bytes(known[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if i not in special}
    names = dict.fromkeys(range(max(ranks.values()) + 1), b"") | {i: token for token, i in ranks.items()}
    second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    pieces = [
        bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
        for i in range(second.get_piece_size())
    ]
    first = tiktoken.Encoding("bytes", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
    return Tokenizers(first, pa.array(names.values(), pa.binary()), second, pa.array(pieces, pa.binary()))


@dataclass(frozen=True)
class Side:
    """The tokens of one tokenizer: ids end to end, and how many each text has."""

    ids: pa.Array
    sizes: np.ndarray
    joined: pa.Array

    @classmethod
    def of(cls, lists: list[list[int]], vocabulary: pa.Array) -> Side:
        nested = pa.array(lists, pa.list_(pa.int32()))
        ids = nested.flatten()
        return cls(ids, np.diff(nested.offsets.to_numpy()), vocabulary.take(ids))

    def spells(self, texts: list[bytes]) -> np.ndarray:
        """Whether the tokens of each text, joined, are the text."""
        ends = np.frombuffer(self.joined.buffers()[1], np.int32)[: len(self.ids) + 1]
        data = memoryview(self.joined.buffers()[2] or b"").cast("B")
        cuts = ends[np.concatenate([[0], np.cumsum(self.sizes)])]
        return np.array([data[a:b] == t for a, b, t in zip(cuts, cuts[1:], texts, strict=False)], bool)

    def ends(self, name: str, starts: np.ndarray) -> pa.Table:
        """Each token's place and where it ends, counted through all texts.

        Within a text the end is the running sum of the token lengths before it.
        """
        parents = np.repeat(np.arange(len(self.sizes)), self.sizes)
        running = pc.cumulative_sum(pc.binary_length(self.joined).cast(pa.int64())).to_numpy(zero_copy_only=False)
        before = np.concatenate([[0], running])[np.cumsum(self.sizes) - self.sizes]
        return pa.table({"end": running - before[parents] + starts[parents], name: np.arange(len(self.ids))})


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)


def _spelled_groups(side: Side, last: np.ndarray) -> pa.Array:
    """The ids of every group as text, given the place of each group's last token."""
    return pc.binary_join(_lists(side.ids.cast(pa.string()), np.diff(last, prepend=-1)), ",")


def _packed(a: np.ndarray, b: np.ndarray, per_text: np.ndarray) -> Iterator[bytes]:
    """The linked ids of each text as one compressed value, which Spark stores as it is."""
    cuts = np.cumsum(per_text)[:-1]
    for pair in zip(np.split(a, cuts), np.split(b, cuts), strict=True):
        yield pa.compress(np.concatenate(pair).astype(np.int32).tobytes(), codec="zstd", asbytes=True)


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    """The number of each link's pair of ids, for all texts."""
    found = [np.empty(0, np.int64)]
    for n, links in zip(batch.column("n_links").to_pylist(), batch.column("links").to_pylist(), strict=True):
        a, b = np.frombuffer(pa.decompress(links, 8 * n, codec="zstd"), np.int32).astype(np.int64).reshape(2, n)
        found.append((a << SHIFT) | b)
    return np.concatenate(found)


def align(texts: list[str | None], tokenizers: Tokenizers) -> dict[str, pa.Array]:
    """Token counts, links and the digest of the groups of each text."""
    raw = [b" " + t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    lists = [tokenizers.first.encode_ordinary(" " + t) if t else [] for t in texts], tokenizers.second.encode([t or "" for t in texts], num_threads=1)
    vocabularies = tokenizers.first_bytes, tokenizers.second_bytes
    a, b = (Side.of(x, v) for x, v in zip(lists, vocabularies, strict=True))
    spelled = a.spells(raw) & b.spells(raw)
    if not spelled.all():
        raw = [t if ok else b"" for t, ok in zip(raw, spelled, strict=True)]
        a, b = (Side.of([t if ok else [] for t, ok in zip(x, spelled, strict=True)], v) for x, v in zip(lists, vocabularies, strict=True))
    starts = np.cumsum([0, *map(len, raw)])
    links = a.ends("a", starts).join(b.ends("b", starts), "end", join_type="inner", use_threads=False).sort_by("end")
    at_a, at_b = links.column("a").to_numpy(), links.column("b").to_numpy()
    # Texts end where the next one starts, so no link ends at a text's start.
    per_text = np.diff(np.searchsorted(links.column("end").to_numpy(), starts, side="right"))
    groups = pc.binary_join_element_wise(_spelled_groups(a, at_a), _spelled_groups(b, at_b), "|")
    joined = pc.binary_join(_lists(groups, per_text), ";").to_pylist()
    return {
        "n_a": pa.array(a.sizes.astype(np.int64)), "n_b": pa.array(b.sizes.astype(np.int64)),
        "n_links": pa.array(per_text.astype(np.int64)),
        "links": pa.array(_packed(a.ids.to_numpy()[at_a], b.ids.to_numpy()[at_b], per_text), pa.binary()),
        "groups_sha256": pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in joined], pa.string()),
    }


def aligned_tokens(docs: DataFrame, byte_json: bytes, piece_model: bytes) -> DataFrame:
    """The rows ``doc_id`` of ``docs`` with their token counts and linked ids."""
    names = ["n_a", "n_b", "n_links", "links", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(byte_json, piece_model)
        for batch in batches:
            start, size, texts = 0, 0, []
            for row, text in enumerate(batch.column("text")):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= CHUNK_BYTES or row == batch.num_rows - 1:
                    done = align(texts, tokenizers)
                    ids = batch.column("doc_id").slice(start, len(texts))
                    yield pa.RecordBatch.from_arrays([ids, *(done[n] for n in names)], ["doc_id", *names])
                    start, size, texts = row + 1, 0, []

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_links long, links binary, groups_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(start, TEXTS) for start in range(0, batch.num_rows, TEXTS))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair``, its second id ``b``, how many links hold it (``n``), and whether no pair of ``b`` has more (``best``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def merged() -> pa.Table:
            return pa.concat_tables(held).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])

        for batch in _parts(batches):
            pairs = _pairs(batch)
            held.append(pa.table({"pair": pairs, "n": np.ones(len(pairs), np.int64)}))
            if sum(t.num_rows for t in held) >= PAIRS:
                held = [merged()]
                if held[0].num_rows >= PAIRS // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from merged().to_batches()

    counts = aligned.select("n_links", "links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("b", F.col("pair").bitwiseAND((1 << SHIFT) - 1)), "pairs")
    most = counts.groupBy(F.col("b").alias("of")).agg(F.max("n").alias("most"))
    return counts.join(most, F.col("b") == F.col("of")).select("pair", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def _least_sent(counts: DataFrame) -> int:
    """The count from which on pairs are sent to every task: a power of two, for at most SENT pairs."""
    sizes = dict(counts.groupBy(F.length(F.bin("n"))).count().collect())
    bits, sent = 64, 0
    while bits and sent + sizes.get(bits, 0) <= SENT:
        sent += sizes.get(bits, 0)
        bits -= 1
    return 2**bits


def alignment_report(docs: DataFrame, byte_json: bytes, piece_model: bytes) -> DataFrame:
    """One row per document: how the tokens of two tokenizers line up, and how usual its links are.

    ``byte_json`` and ``piece_model`` are the contents of a byte-level and a piece
    tokenizer file. Both read a space and the text. Where tokens of both end at one
    byte, their ids are linked, and the tokens up to there form a group.

    ``n_best`` counts links whose pair is the most frequent one of its second id over
    the corpus, ties included; ``count_sum`` adds the pair's count over all links.
    Null and empty texts, and texts that either tokenizer changes, have no tokens:
    zeros and an empty digest. Repeated rows count and are reported repeatedly.
    """
    aligned = stored(aligned_tokens(docs, byte_json, piece_model), "aligned")
    counts = stored(count_pairs(aligned), "pair-counts")
    least = _least_sent(counts)
    sent = counts.filter(F.col("n") >= least).select("pair", "n", "best").toArrow().sort_by("pair")
    everything = least == 1
    shared = docs.sparkSession.sparkContext.broadcast([sent.column(c).to_numpy() for c in ("pair", "n", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One more pair, of no link, is for what was not sent.
        keys, n, best = np.append(shared.value[0], -1), *(np.append(x, 0).astype(np.int64) for x in shared.value[1:])
        for batch in _parts(batches):
            pairs = _pairs(batch)
            at = np.searchsorted(keys[:-1], pairs)
            at = np.where(keys[at] == pairs, at, len(keys) - 1)
            ends = np.cumsum(batch.column("n_links").to_numpy())
            per_text = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends], prepend=0).astype(np.int64)
            missing = (at == len(keys) - 1) & (not everything)
            plain = [batch.column(c) for c in ("doc_id", "n_a", "n_b", "groups_sha256", "n_links")]
            sums = [pa.array(per_text(x)) for x in (best[at], n[at])]
            rest = _lists(pa.array(pairs[missing]), per_text(missing))
            yield pa.RecordBatch.from_arrays([*plain, *sums, rest], ["doc_id", "n_a", "n_b", "groups_sha256", "n_links", "n_best", "count_sum", "rest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, groups_sha256 string, n_links long, n_best long, count_sum long, rest array<long>"
    judged = aligned.mapInArrow(run, schema)
    names = ["doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"]
    if everything:
        return judged.select(*names)
    judged = stored(judged.withColumn("row", F.monotonically_increasing_id()), "judged")
    unsent = counts.filter(F.col("n") < least).select("pair", "n", F.col("best").cast("long").alias("best"))
    rest = judged.select(F.col("row").alias("of"), F.explode("rest").alias("wanted")).join(unsent, F.col("wanted") == F.col("pair"))
    rest = rest.groupBy("of").agg(F.sum("best").alias("more_best"), F.sum("n").alias("more"))
    plus = lambda c, other: (F.col(c) + F.coalesce(other, F.lit(0))).alias(c)
    whole = judged.join(rest, F.col("row") == F.col("of"), "left")
    return whole.withColumns({c: plus(c, m) for c, m in (("n_best", "more_best"), ("count_sum", "more"))}).select(*names)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte and piece tokenizers of ``$TOKENIZER_DIR`` line up over all rows of ``documents``."""
    files = []
    for name in (BYTE_TOKENIZER, PIECE_TOKENIZER):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    return alignment_report(read_table(spark, folder, "documents"), *files)
