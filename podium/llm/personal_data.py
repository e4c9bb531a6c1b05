"""Finds personal data: by patterns, and by a skip-chain random field that learns from them.

Patterns miss what is written oddly: two card numbers in a row, or a phone number that
is repeated without its country code. The field labels every word that holds a digit or
an ``@``. Words next to each other, and words that repeat in a text up to case and
punctuation, share potentials, so that a label found in one place carries over to others.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import read_table, stored

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
# Documents the field is fitted on, about; they are chosen by a hash of their id.
SAMPLE = 50_000
# Names of features that get a weight, the most frequent ones.
FEATURES = 20_000
# Words that repeat are linked if they have this many letters and digits. Linked ones
# have equal labels with this much more log-probability than the examples show, as few
# texts repeat an entity.
DISTINCTIVE, AGREEMENT = 4, 3.0
ROUNDS, DAMPING = 50, 0.5
LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING, SPACE = re.compile("[0-9@]"), re.compile(r"[\x20\x09-\x0D]")
SPACES = " \t\n\v\f\r"
REPEATS = re.compile(r"(.)\1+")
SHAPES = str.maketrans(dict.fromkeys(string.ascii_letters, "a") | dict.fromkeys(string.digits, "0"))
PUNCTUATION = str.maketrans("", "", string.punctuation)
Span = tuple[int, int, int]


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def is_address(text: str) -> bool:
    parts = [p.lstrip("0") for p in re.split("[^0-9]+", text)]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # A name before the sign cannot reach over an earlier sign or address.
    floor = 0
    for found in DOMAIN.finditer(text):
        floor = max(floor, text.rfind("@", floor, found.start()) + 1)
        name = text[floor:found.start()]
        start = floor + len(name.rstrip(LOCAL_PART))
        floor = found.start()
        if start < found.start():
            yield start, found.end()
            floor = found.end()


def pattern_spans(text: str) -> list[Span]:
    """Personal data that is written as usual: kind, start and end, by kind and start."""
    tested = ((1, ADDRESS, is_address), (2, DIGITS, is_card), (3, PHONE, lambda t: 8 <= len(digits_of(t)) <= 15))
    spans = [(0, *span) for span in _emails(text)] if "@" in text else []
    return spans + [(k, *m.span()) for k, pattern, test in tested for m in pattern.finditer(text) if test(m.group())]


def telling_words(text: str) -> list[tuple[int, int]]:
    """Start and end of every word that holds a digit or an ``@``."""
    words, end = [], 0
    while found := TELLING.search(text, end):
        start = max(end, *(text.rfind(c, end, found.start()) + 1 for c in SPACES))
        after = SPACE.search(text, found.end())
        end = after.start() if after else len(text)
        words.append((start, end))
    return words


def _features(text: str, start: int, end: int) -> list[str]:
    """What a word looks like and stands next to."""
    word = text[start:end]
    digits = digits_of(word)
    shape = REPEATS.sub(r"\1", word.translate(SHAPES))
    before, after = text[max(0, start - 12):start].split(), text[end:end + 2].strip()
    return [
        f"shape={shape[:16]}", f"digits={min(len(digits), 20)}", f"card={is_card(digits)}", f"address={is_address(word.strip(string.punctuation))}",
        f"before={before[-1].translate(SHAPES)[-1] if before else ''}", f"after={after[:1].translate(SHAPES)}",
    ]


@dataclass
class Words:
    """The telling words of a text, what patterns say about them, and their links."""

    places: list[tuple[int, int]]
    labels: list[int | None]
    links: list[tuple[str, int, int]]

    @classmethod
    def of(cls, text: str, spans: list[Span]) -> Words:
        places, last, links = telling_words(text), {}, []
        labels: list[int | None] = [NONE] * len(places)
        starts = np.array([s for s, _ in places], np.int64)
        # Overlong runs of digits may hold several numbers, so nothing is known about them.
        unknown = [(None, *m.span()) for m in DIGITS.finditer(text) if len(digits_of(m.group())) > 19]
        for kind, start, end in [*unknown, *spans]:
            for k in range(max(0, np.searchsorted(starts, start, "right") - 1), np.searchsorted(starts, end)):
                if places[k][1] > start:
                    labels[k] = kind
        for k, (start, end) in enumerate(places):
            if k and not text[places[k - 1][1]:start].strip(SPACES):
                links.append(("next", k - 1, k))
            core = text[start:end].translate(PUNCTUATION).lower()
            if len(core) >= DISTINCTIVE:
                if core in last:
                    links.append(("same", last[core], k))
                last[core] = k
        return cls(places, labels, links)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with a known label: their features, and the labels at the other end of their links.

    Each is there twice, the second time with its links alone. Otherwise a word's own
    look would explain everything, and links would get no weight.
    """
    for batch in batches:
        labels, features = [], []
        for text in filter(None, batch.column("text").to_pylist()):
            words = Words.of(text, pattern_spans(text))
            linked: list[list[str]] = [[] for _ in words.places]
            for kind, a, b in words.links:
                if words.labels[a] is not None and words.labels[b] is not None:
                    linked[a].append(f"{kind}>{words.labels[b]}")
                    linked[b].append(f"{kind}<{words.labels[a]}")
            for (start, end), label, links in zip(words.places, words.labels, linked, strict=True):
                if label is not None:
                    labels += [label] * (1 + bool(links))
                    features += [_features(text, start, end) + links, *([links] if links else [])]
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(features, pa.list_(pa.string()))], ["label", "features"])


@dataclass
class Field:
    """Log-potentials: of labels, of features, and of the labels at both ends of a link."""

    prior: np.ndarray
    weights: dict[str, np.ndarray]

    def link(self, kind: str) -> np.ndarray:
        """Both directions of a link were learned apart; the potential is their mean."""
        nothing = np.zeros(NONE + 1)
        ahead = np.array([self.weights.get(f"{kind}<{a}", nothing) for a in range(NONE + 1)])
        back = np.array([self.weights.get(f"{kind}>{b}", nothing) for b in range(NONE + 1)])
        return (ahead + back.T) / 2 + (AGREEMENT * np.eye(NONE + 1) if kind == "same" else 0)


def fit_field(docs: DataFrame, sample: int = SAMPLE) -> Field:
    """Learns the field from about ``sample`` documents, in which patterns give the labels."""
    telling = docs.filter(F.col("text").rlike("[0-9@]"))
    parts = max(1, telling.count() // sample)
    chosen = telling.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0).select("text")
    examples = chosen.mapInArrow(_examples, "label int, features array<string>")
    examples = examples.groupBy("label", "features").agg(F.count("*").cast("double").alias("n"))
    # One word without features for every label, so that each has some weight.
    each = docs.sparkSession.range(NONE + 1).select(F.col("id").cast("int").alias("label"), F.array(F.lit("any")).alias("features"), F.lit(1.0).alias("n"))
    examples = stored(examples.union(each), "labelled-words")
    names = CountVectorizer(inputCol="features", outputCol="vector", vocabSize=FEATURES).fit(examples)
    learner = LogisticRegression(featuresCol="vector", weightCol="n", regParam=1e-4, standardization=False, maxIter=60, family="multinomial")
    model = learner.fit(names.transform(examples))
    return Field(model.interceptVector.toArray(), dict(zip(names.vocabulary, model.coefficientMatrix.toArray().T, strict=True)))


def pass_messages(own: np.ndarray, links: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Beliefs about every word's label by loopy message passing, in logarithms.

    ``links`` has rows of first word, second word and kind; ``potentials`` a matrix a kind.
    """
    if not len(links):
        return own
    source, target = np.concatenate([links[:, :2], links[:, 1::-1]]).T
    factors = np.exp(np.concatenate([potentials[links[:, 2]], potentials[links[:, 2]].transpose(0, 2, 1)]))
    back = np.roll(np.arange(len(source)), len(links))
    messages = np.zeros((len(source), own.shape[1]))

    def beliefs() -> np.ndarray:
        total = own.copy()
        np.add.at(total, target, messages)
        return total

    for _ in range(ROUNDS):
        sent = beliefs()[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        new = np.log(np.einsum("ea,eab->eb", sent, factors))
        new -= new.max(axis=1, keepdims=True)
        change = np.abs(new - messages).max()
        messages = DAMPING * messages + (1 - DAMPING) * new
        if change < 1e-3:
            break
    return beliefs()


def _plausible(kind: int, text: str) -> bool:
    """Whether a text has what its kind cannot do without, however it is written."""
    n = len(digits_of(text))
    return ("@" in text[1:-1], is_address(text), 12 <= n <= 19, 7 <= n <= 15)[kind]


def _added(text: str, words: Words, found: np.ndarray) -> Iterator[Span]:
    """Spans of words that got a label but lie outside all patterns; neighbours are joined."""
    runs: list[list[int]] = []
    for k, ((start, end), kind) in enumerate(zip(words.places, found, strict=True)):
        if kind == NONE or words.labels[k] not in (None, NONE):
            continue
        whole = kind != 3 and _plausible(kind, text[start:end])
        if runs and runs[-1][0] == kind and runs[-1][3] == k - 1 and not whole and not runs[-1][4] and not text[runs[-1][2]:start].strip(SPACES):
            runs[-1][2:4] = end, k
        else:
            runs.append([kind, start, end, k, whole])
    for kind, start, end, *_ in runs:
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        if _plausible(kind, text[start:end]):
            yield int(kind), start, end


def all_spans(texts: list[str], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """For each text, what patterns find and what the field adds."""
    by_pattern = [pattern_spans(t) for t in texts]
    words = [Words.of(t, s) for t, s in zip(texts, by_pattern, strict=True)]
    offsets = np.cumsum([0, *(len(w.places) for w in words)])
    nothing = np.zeros(NONE + 1)
    own = np.zeros((offsets[-1], NONE + 1))
    row = 0
    for text, known in zip(texts, words, strict=True):
        for (start, end), label in zip(known.places, known.labels, strict=True):
            if label in (None, NONE):
                own[row] = field.prior + sum(field.weights.get(f, nothing) for f in _features(text, start, end))
            else:
                own[row] = np.where(np.arange(NONE + 1) == label, 0.0, -50.0)
            row += 1
    kinds = ("next", "same")
    links = [(a + o, b + o, kinds.index(kind)) for w, o in zip(words, offsets, strict=False) for kind, a, b in w.links]
    beliefs = pass_messages(own, np.array(links, np.int64).reshape(-1, 3), np.array([field.link(k) for k in kinds]))
    found = np.split(beliefs.argmax(axis=1), offsets[1:-1])
    return [(s, list(_added(t, w, f))) for t, s, w, f in zip(texts, by_pattern, words, found, strict=True)]


def _spelled(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """One row per document with the personal data in its text.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count what patterns find,
    ``base_sha256`` is the digest of these spans. ``spans`` lists them and the
    ``n_added`` ones of the field, as ``kind:start:end`` in characters.

    Null and empty texts hold nothing. Repeated rows are reported each.
    """
    names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                telling = [k for k, t in enumerate(texts) if TELLING.search(t)]
                found = dict(zip(telling, all_spans([texts[k] for k in telling], field), strict=True))
                rows = [found.get(k, ([], [])) for k in range(len(texts))]
                counts = [pa.array([sum(s[0] == k for s in base) for base, _ in rows], pa.int64()) for k in range(NONE)]
                digests = pa.array([hashlib.sha256(_spelled(base).encode()).hexdigest() for base, _ in rows])
                spans = pa.array([_spelled(base + more) for base, more in rows])
                added = pa.array([len(more) for _, more in rows], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, digests, spans, added], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {counts}, base_sha256 string, spans string, n_added long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all rows of ``documents``, found by a field that learned from the same table."""
    docs = read_table(spark, folder, "documents")
    return find_personal_data(docs, fit_field(docs))
