"""Ranked search, token alignment and personal data against plain versions, on small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from podium.llm import alignment, personal_data, ranked_search

# All texts, numbers and addresses here are made up for the tests.
COLUMNS = "doc_id long, text string, query string, pair long, row string"
ODD = [
    None, "", " \n\t ", "<|endoftext|> <s> <0x41> ▁ x", "a ▁ b", "é🎉 ñ 日本  ﬁ", "x" * 50_000, " " * 5_000, "a\x00b", "one two, ONE_two!",
]


def rows_of(texts):
    return [(i, t, "q", 1, "r") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["ba", "Ka", "lo", "mi", "né", "tu", "4x", "oro", "pim", "sel", "RA", "ut"]
    return [*ODD, *(" ".join(rng.choices(words, k=rng.choice([3, 20, 200]))) for _ in range(120))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = rows_of(texts)
    return spark.createDataFrame([*rows, rows[20], rows[20], (None, texts[20], None, None, None)], COLUMNS).repartition(5)


def best_documents(docs, items, best):
    """Scores every document for every item."""
    low = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    terms = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(low)))
    counts = [(i, terms(t)) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in set(items):
        scores = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n // total
            score = sum(
                k * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, k in terms(text).items() if t in c
            )
            if score:
                scores.append((-score, doc is not None, doc or 0, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores, key=lambda s: s[:3])[:best], 1)]
    return Counter(found)


@pytest.mark.parametrize("buckets, queries", [(1 << 14, 500), (3, 2)])
def test_search_equals_scoring_everything(spark, docs, monkeypatch, buckets, queries):
    # Three coordinates make nearly all terms collide, which must only cost time.
    monkeypatch.setattr(ranked_search, "BUCKETS", buckets)
    monkeypatch.setattr(ranked_search, "QUERIES", queries)
    items = [(1, "ba ka KA né"), (2, "4x-oro, nothing"), (2, "4x-oro, nothing"), (3, None), (4, ""), (5, "unknown"), (None, "one two"), (6, "sel")]
    found = ranked_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    assert Counter(map(tuple, found)) == best_documents([(r["doc_id"], r["text"]) for r in docs.collect()], items, 7)


def aligned(docs, folder):
    """Tokenizes and aligns text by text, then counts pairs."""
    first = Tokenizer.from_file(str(folder / alignment.BYTE_TOKENIZER))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=str(folder / alignment.PIECE_TOKENIZER))
    known = alignment.byte_of_character()
    texts, counts = [], Counter()
    for doc, text in docs:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(known[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            texts.append((doc, 0, 0, [], ""))
            continue
        ends = {len(b"".join(a_bytes[:k + 1])): k for k in range(len(a))} if len(a) < 2_000 else {}
        if not ends:
            at = 0
            for k, x in enumerate(a_bytes):
                at += len(x)
                ends[at] = k
        links, groups, at, last_a, last_b = [], [], 0, 0, 0
        for k, x in enumerate(b_bytes):
            at += len(x)
            if at in ends:
                links.append((a[ends[at]], b[k]))
                groups.append("|".join(",".join(map(str, ids)) for ids in (a[last_a:ends[at] + 1], b[last_b:k + 1])))
                last_a, last_b = ends[at] + 1, k + 1
        counts.update(links)
        texts.append((doc, len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return Counter(
        (doc, a, b, len(x), len(x), sum(counts[p] == most[p[1]] for p in x), sum(counts[p] for p in x), digest)
        for doc, a, b, x, digest in texts
    )


@pytest.mark.parametrize("sent", [2_000_000, 30, 0])
def test_alignment_equals_plain_version(docs, monkeypatch, sent):
    # With fewer counts sent to the tasks, the others are joined.
    monkeypatch.setattr(alignment, "SENT", sent)
    folder = Path(os.environ["TOKENIZER_DIR"])
    files = [(folder / n).read_bytes() for n in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]
    found = alignment.alignment_report(docs, *files).collect()
    assert Counter(map(tuple, found)) == aligned([(r["doc_id"], r["text"]) for r in docs.collect()], folder)


def usual_spans(text):
    """What the plain patterns find, without regard to time."""
    digits = lambda t: re.sub("[^0-9]", "", t)

    def luhn(number):
        doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(number))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    tests = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) < 256 for p in t.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, test in tests for m in re.finditer(pattern, text) if test(m.group())]


def test_patterns_equal_plain_ones():
    rng = random.Random(3)
    parts = ["1", "2", "25", "0", "4111111111111111", "a", "é", "@", "@b", "b", ".", ".", "-", "+", " ", "(", ")", "_", "%", "\n"]
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        assert [(personal_data.KINDS[k], a, b) for k, a, b in personal_data.pattern_spans(text)] == usual_spans(text), text
        words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text) if re.search("[0-9@]", m.group())]
        assert personal_data.telling_words(text) == words


@pytest.fixture(scope="module")
def private(spark):
    rng = random.Random(8)
    cards = []
    while len(cards) < 40:
        number = "4" + "".join(rng.choices("0123456789", k=15))
        if personal_data.passes_luhn(number):
            cards.append(number)
    phone = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    plain = [f"ba lo {c} mi {phone()} tu x{k}@mail.example.com, in {rng.randrange(1900, 2030)} ut 10.0.{k}.7." for k, c in enumerate(cards)]
    odd = ["", None, f"ba {cards[0]} {cards[1]} lo", f"call {cards[2]} +1 (212) 555-0199 {cards[3]} mi", "1" * 50_000, "@" * 50_000, "2 " * 20_000]
    texts = odd + plain + ["in 2024 there were 12 of 300, version 4.0. ba"] * 40
    return spark.createDataFrame([*rows_of(texts), (None, plain[0], None, None, None)], COLUMNS).repartition(3), cards


def test_field_adds_what_patterns_miss(private):
    docs, cards = private
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for doc, text in texts.items():
        base = [f"{kind}:{a}:{b}" for kind, a, b in usual_spans(text)] if len(text) < 10_000 else []
        assert found[doc]["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        spans = [s for s in found[doc]["spans"].split(",") if s]
        assert set(base) <= set(spans) and len(spans) == len(base) + found[doc]["n_added"]
        if doc is None or doc > 3:
            assert not found[doc]["n_added"], text[:100]
    spelled = lambda doc: {texts[doc][int(a):int(b)] for _, a, b in (s.split(":") for s in found[doc]["spans"].split(","))}
    assert spelled(2) == set(cards[:2])
    assert spelled(3) == {cards[2], cards[3], "+1 (212) 555-0199"}


def test_repeated_words_share_labels():
    import numpy as np

    nothing = np.zeros((5, 5))
    agree = personal_data.AGREEMENT * np.eye(5)
    own = np.zeros((3, 5))
    own[0, 3], own[2, 4] = 8, 0.5
    beliefs = personal_data.pass_messages(own, np.array([[0, 1, 1], [1, 2, 1]]), np.array([nothing, agree]))
    assert beliefs.argmax(axis=1).tolist() == [3, 3, 3]
    assert personal_data.pass_messages(own, np.array([[0, 1, 0], [1, 2, 0]]), np.array([nothing, agree])).argmax(axis=1)[2] == 4


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "ba")], "item_id long, text string")
    folder = Path(os.environ["TOKENIZER_DIR"])
    files = [(folder / n).read_bytes() for n in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]
    assert ranked_search.search(none, items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []
    assert alignment.alignment_report(none, *files).collect() == []
    assert personal_data.find_personal_data(none, personal_data.fit_field(none)).collect() == []
