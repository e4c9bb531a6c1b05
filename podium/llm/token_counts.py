"""Token counts under a unigram segmentation, computed once per distinct pre-token."""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from podium.llm.common import read_table

# The split pattern that belongs to the rank files.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text handled at a time, and distinct pre-tokens remembered, by one Python worker.
CHUNK_CHARS = 2_000_000
REMEMBERED = 300_000


def read_ranks(path: str) -> dict[bytes, float]:
    """Log-probability of each vocabulary piece: by Zipf's law, its rank gives its frequency."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return {piece: -math.log(rank + 1.0) - math.log(math.log(len(ranks) + 1.0)) for piece, rank in ranks.items()}


def segment_counts(tokens: set[str], pieces: dict[bytes, float], longest: int) -> dict[str, int]:
    """Pieces in the likeliest segmentation of each token.

    Tokens are visited in the order of a trie's depth-first walk. ``path`` holds the
    forward score and piece count of every node from the root to the current one, so
    a prefix that many tokens share is scored once; the count at a token's last node
    is its answer.
    """
    counts, path, last = {}, [(0.0, 0)], b""
    for raw, token in sorted((t.encode(), t) for t in tokens):
        shared = len(os.path.commonprefix((last, raw)))
        del path[shared + 1:]
        for end in range(shared + 1, len(raw) + 1):
            best = (-math.inf, 0)
            for start in range(max(0, end - longest), end):
                score = pieces.get(raw[start:end])
                if score is not None:
                    before = path[start]
                    if before[0] + score > best[0]:
                        best = (before[0] + score, before[1] + 1)
            path.append(best)
        counts[token], last = path[-1][1], raw
    return counts


def token_counts(docs: DataFrame, pieces: dict[bytes, float]) -> DataFrame:
    """One row per document: ``doc_id``, ``n_pretokens`` and ``n_tokens``.

    ``pieces`` must hold all 256 single bytes, so every text can be segmented. Null
    and empty texts have no tokens. Workers handle texts in chunks of bounded size
    and keep a bounded number of counted pre-tokens; nothing is shuffled.
    """
    missing = [b for b in range(256) if bytes([b]) not in pieces]
    if missing:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, known = shared.value, {}
        longest, find = max(map(len, vocabulary)), regex.compile(PRE_TOKENS).findall
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            n_pre, n_tokens, start = [], [], 0
            while start < len(texts):
                end, chars = start, 0
                while end < len(texts) and (end == start or chars + len(texts[end]) <= CHUNK_CHARS):
                    chars += len(texts[end])
                    end += 1
                found = [find(t) for t in texts[start:end]]
                distinct = set().union(*found)
                new = {t for t in distinct if t not in known}
                if len(known) + len(new) > REMEMBERED:
                    known, new = {}, distinct
                known.update(segment_counts(new, vocabulary, longest))
                n_pre += map(len, found)
                n_tokens += [sum(map(known.__getitem__, tokens)) for tokens in found]
                start = end
            columns = [batch.column("doc_id"), pa.array(n_pre, pa.int64()), pa.array(n_tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_pretokens", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_pretokens long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token counts of all rows of the ``documents`` table; ``ranks`` is a rank file's path."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts(read_table(spark, folder, "documents"), read_ranks(ranks))
