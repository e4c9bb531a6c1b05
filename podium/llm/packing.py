"""Packs tokenized documents into training sequences of near-equal length."""

from __future__ import annotations

import heapq
import os
import string
import zlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from podium.llm.common import read_table

END_ID = 1
SEQUENCE = 2048
# Documents are cut into pieces of at most this many tokens, so that enough small
# pieces exist to level the sequences.
PIECE = 512
# Pieces of this many full sequences are partitioned together.
GROUP = 512
# Documents split into words at a time.
DOCUMENTS = 100
# Distinct words whose token ids one Python worker remembers.
REMEMBERED = 700_000
# Marks that the tokenizer parts from letters before them; apostrophes may belong to a word.
MARKS = string.punctuation.replace("'", "")


class Piece(NamedTuple):
    doc: int
    start: int
    length: int
    crc: int


def difference(lengths: list[int], windows: int, capacity: int) -> tuple[np.ndarray | None, int]:
    """Karmarkar-Karp multiway differencing: the window of each length, and the fullest one's sum.

    If that sum is above ``capacity``, the windows are not worked out.

    Every length starts as a partition of its own with one filled window. The two
    partitions with the largest imbalance are merged, the fullest windows of one
    with the emptiest of the other, until one partition is left.
    """
    first = np.zeros(windows, np.int64)
    heap, merges = [], []
    for i, length in enumerate(lengths):
        sums = first.copy()
        sums[0] = length
        heap.append((-length, i, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a, x), (_, b, y) = heapq.heappop(heap), heapq.heappop(heap)
        merged = x + y[::-1]
        order = np.argsort(-merged, kind="stable")
        merged = merged[order]
        merged -= merged[-1]
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(merged[0]), len(lengths) + len(merges) - 1, merged))
    above = heap[0][2]
    most = int(above[0]) + (sum(lengths) - int(above.sum())) // windows
    if most > capacity:
        return None, most
    # Back from the last merge to the single lengths: where each partition's windows went.
    places = {heap[0][1]: np.arange(windows)}
    found = np.zeros(len(lengths), np.int64)
    for node in range(len(lengths) + len(merges) - 1, len(lengths) - 1, -1):
        a, b, order = merges[node - len(lengths)]
        place = np.empty(windows, np.int64)
        place[order] = places.pop(node)
        for child, at in ((a, place), (b, place[::-1])):
            if child < len(lengths):
                found[child] = at[0]
            else:
                places[child] = at
    return found, most


def level(lengths: list[int], capacity: int) -> tuple[np.ndarray, int]:
    """Windows for all lengths: as few as hold them when their sums are near-equal."""
    windows = -(-sum(lengths) // capacity)
    while True:
        found, most = difference(lengths, windows, capacity)
        if found is not None:
            return found, windows
        windows += max(1, (most - capacity) * windows // (2 * capacity))


class WordIds:
    """Token ids of texts as little-endian 32-bit integers, by way of distinct words.

    The tokenizer lower-cases and never joins text across a space, a newline, or a
    letter and a punctuation mark. So texts are split at spaces and newlines, and each
    distinct word is encoded once, apart from the marks at its end. Texts that may spell
    a special token are encoded whole, since such tokens are matched before anything is
    lower-cased.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.bytes = Tokenizer.from_str(tokenizer), ByteLevel(add_prefix_space=False, use_regex=False)
        self.model, self.words = self.tokenizer.model, {"": b""}

    def learn(self, new: list[str]) -> None:
        """Encodes new words: plain letters by the model alone, others by the whole tokenizer."""
        words, marked, letters, other = self.words, [], {}, set()
        for word in new:
            plain = word.rstrip(MARKS)
            if plain != word and plain.isalpha():
                end = word[len(plain):]
                marked.append((word, plain, end))
                if end not in words:
                    other.add(end)
                if plain in words:
                    continue
                word = plain
            if word.isalpha() and is_normalized("NFC", word):
                letters[word] = None
            else:
                other.add(word)
        if letters:
            # All words as the model sees their bytes; a space becomes another letter.
            seen, space = (self.bytes.pre_tokenize_str(t)[0][0] for t in (" ".join(letters), " "))
            tokenize = self.model.tokenize
            for word, text in zip(letters, seen.split(space), strict=True):
                words[word] = array("I", [t.id for t in tokenize(text)]).tobytes()
        other = list(other)
        encoded = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        words.update((w, array("I", e.ids).tobytes()) for w, e in zip(other, encoded, strict=True))
        words.update((word, words[plain] + words[end]) for word, plain, end in marked)

    def encode(self, texts: list[str]) -> list[bytes]:
        # The tokenizer lower-cases each character alone, without a form for word ends.
        plain = ["" if "<|" in t else t.replace("\u03a3", "\u03c3").lower().replace("\n", " ") for t in texts]
        split = pc.split_pattern(pa.array(plain, pa.large_string()), " ")
        found = split.flatten().dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.words.get, distinct))
        new = [w for w, known in zip(distinct, ids) if known is None]
        if len(self.words) + len(new) > REMEMBERED:
            self.words = {"": b""}
        self.learn(new)
        ids = [self.words[w] if known is None else known for w, known in zip(distinct, ids)]
        ids = pa.array(ids, pa.large_binary()).take(found.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()
        return [
            array("I", self.tokenizer.encode(t, add_special_tokens=False).ids).tobytes() if "<|" in t else raw
            for t, raw in zip(texts, joined, strict=True)
        ]


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document, with its place in a packed sequence.

    ``tokenizer`` is the content of a tokenizer JSON file that lower-cases and never
    joins text across spaces, newlines, or letters and punctuation. Each document's ids end with id 1 (null text: only that id).
    Every task packs the pieces of its own input split in groups of bounded size, so
    nothing is shuffled and only lengths are held in memory. Rows are packed each on
    their own, so repeated rows appear repeatedly; ``doc_id`` may be null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids, sequence = WordIds(shared.value), TaskContext.get().partitionId() << 40
        end, pieces, keys, sizes, tokens = np.array([END_ID], "<u4").tobytes(), [], [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal pieces, keys, sizes, tokens, sequence
            windows, n = level([p.length for p in pieces], capacity)
            order = np.argsort(windows, kind="stable")
            doc, start, length, crc = np.array(pieces, np.int64)[order].T
            before = np.cumsum(length) - length
            windows = windows[order]
            first = np.searchsorted(windows, windows)
            columns = [
                pa.array(keys, kind).take(pa.array(doc)), start, length, crc, np.array(sizes, np.int64)[doc],
                windows + sequence, before - before[first],
            ]
            pieces, keys, sizes, tokens, sequence = [], [], [], 0, sequence + n
            return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

        def encoded(batch: pa.RecordBatch) -> Iterator[bytes]:
            for at in range(0, batch.num_rows, DOCUMENTS):
                yield from ids.encode([t or "" for t in batch.column("text").slice(at, DOCUMENTS).to_pylist()])

        for batch in batches:
            kind = batch.column("doc_id").type
            for key, raw in zip(batch.column("doc_id").to_pylist(), encoded(batch), strict=True):
                raw += end
                size, step = len(raw) // 4, min(PIECE, capacity)
                keys.append(key)
                sizes.append(size)
                for start in range(0, size, step):
                    part = raw[4 * start:4 * (start + step)]
                    pieces.append(Piece(len(keys) - 1, start, len(part) // 4, zlib.crc32(part)))
                tokens += size
                if tokens >= GROUP * capacity:
                    yield packed()
        if pieces:
            yield packed()

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in names[1:])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file, by default the word BPE in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the ``documents`` table packed into sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), read_tokenizer())
