"""Corpus operators against plain versions of the same rules, on small made-up rows."""

import hashlib
import os
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest

from podium.llm import (
    chat, language_model, licenses, packing, phrases, quality, repeats, simhash, token_counts, toxicity,
)

COLUMNS = "doc_id long, text string, words int, row string, key string, doc string"
# Made up for the tests: invented words, with copies, nulls and odd texts.
WORDS = [f"{a}{b}" for a in ("lor", "ips", "dol", "sit", "é", "Ame") for b in ("um", "et", "on", "ia", "ex", "or", "is")]


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n)) + "."


SHARED = prose(99, 60)
TEXTS = [
    prose(1, 80), prose(1, 80), prose(2, 120) + "\n" + SHARED, SHARED + " " + prose(3, 90), None, "", " \n\t ",
    "one", prose(4, 3000), "a b c " * 40, prose(1, 80) + " extra", "x" * 500, "Same line here\n" * 30,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "r", "k", "d") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, TEXTS[2], None, None, None, None)], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def plain(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def bag(rows):
    return Counter(map(tuple, rows))


def test_quality_counts(docs, plain):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often, seen, repeated = Counter(windows), set(), 0
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        for line in text.split("\n"):
            if line.split():
                repeated += line in seen
                seen.add(line)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside)

    got = quality.quality_report(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert bag(got.collect()) == bag((i, *expected(t)) for i, t in plain)
    assert quality.keep_good(docs).columns == docs.columns


def test_phrases_match_brute_force(spark, docs, plain):
    items = [(7, prose(2, 120)[40:300]), (8, "one"), (9, None), (9, ", ."), (None, SHARED), (7, SHARED)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = Counter(w for _, text in plain for w in words(text))
    kinds = {(i, *words(t)) for i, t in items if words(t)}

    def near_item(text, kind):
        item, rare = kind[1:], set()
        for s in range(max(len(item) - 13, 0) + 1):
            window = sorted((counts[w], s + k, w) for k, w in enumerate(item[s:s + 13]))[:2]
            rare |= set(window) if window[0][0] else set()
        starts = [(at - place, place, w) for _, place, w in rare for at, word in enumerate(text) if word == w]
        return bool(starts) and len(item) == 1 or any(
            a == b and p != q or abs(a - b) <= 20 and v != w for a, p, v in starts for b, q, w in starts
        )

    expected = []
    for doc, text in plain:
        w, hit, found = words(text), set(), set()
        for item, phrase in items:
            p = words(phrase)
            size = min(13, len(p))
            for s in range(len(p) - size + 1 if p else 0):
                for at in range(len(w) - size + 1):
                    if w[at:at + size] == p[s:s + size]:
                        hit |= set(range(at, at + size))
                        found.add(item)
        ids = sorted(str(i) for i in found if i is not None)
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        near = sum(near_item(w, p) for p in kinds)
        expected.append((doc, len(w), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(w), near))
    assert bag(phrases.contamination_report(docs, bench).collect()) == bag(expected)


def test_phrase_with_a_replaced_word_is_near(spark):
    phrase = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu".split()
    swapped = [*phrase[:6], "other", *phrase[7:]]
    texts = [" ".join(phrase), " ".join(swapped), "alpha", "eta eta"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    got = {r["doc_id"]: (r["n_hit"], r["n_near_items"]) for r in phrases.contamination_report(frame, bench).collect()}
    assert got == {0: (13, 1), 1: (0, 1), 2: (0, 0), 3: (0, 0)}


def test_simhash_groups_match_all_pairs(docs, plain):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(plain)
    bits = {int(r["fingerprint"], 16) for r in got}
    group = {b: b for b in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (a ^ b).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    first = {}
    for r in got:
        root = group[int(r["fingerprint"], 16)]
        first[root] = min(first.get(root, 10**9), 10**9 if r["doc_id"] is None else r["doc_id"])
    assert all(r["component_id"] == first[group[int(r["fingerprint"], 16)]] for r in got)
    assert simhash.keep_one_of_each(docs).count() == len(set(group.values()))


def test_near_pairs_find_every_pair(spark):
    rng = np.random.default_rng(5)
    points = set()
    for base in rng.integers(-(2**63), 2**63 - 1, 60):
        points |= {int(np.int64(base) ^ np.int64(sum(1 << int(b) for b in set(rng.integers(0, 63, k))))) for k in range(5)}
    found = {(r["a"], r["b"]) for r in simhash.near_pairs(spark.createDataFrame([(p,) for p in points], "bits long")).collect()}
    close = {(a, b) for a in points for b in points if a > b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert found == close


def expected_repeats(rows):
    """What is left of each text, by counting every string of 200 bytes."""
    raws = [(i, t.encode()) for i, t in rows]
    counts = Counter(raw[s:s + 200] for _, raw in raws for s in range(len(raw) - 199))
    expected = []
    for doc, raw in raws:
        gone = np.zeros(len(raw), bool)
        for s in range(len(raw) - 199):
            if counts[raw[s:s + 200]] > 1:
                gone[s:s + 200] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        left = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        expected.append((doc, len(raw), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()))
    return bag(expected)


@pytest.mark.parametrize("section", [500_000, 333])
def test_repeats_match_brute_force(docs, plain, monkeypatch, section):
    monkeypatch.setattr(repeats, "SECTION", section)
    assert bag(repeats.repeat_report(docs).collect()) == expected_repeats(plain)
    assert repeats.remove_repeats(docs).columns == docs.columns


def test_passages_shared_in_part_match_brute_force(spark):
    passage = prose(50, 200)
    rows = [(i, f"{prose(1000 + i, 60)} {passage[i % 90:len(passage) - i % 70]} {prose(2000 + i, 60)}") for i in range(150)]
    # Exactly 200 shared bytes, one byte fewer, a text that repeats itself, and periods that differ in one byte.
    edge, period = prose(51, 80)[:200], "ab" * 200
    rows += [(200, "1" + edge + "2"), (201, "3" + edge + "4"), (202, "5" + prose(52, 80)[:199] + "6"), (203, "7" + prose(52, 80)[:199] + "8")]
    rows += [(204, prose(53, 50) + prose(53, 50)), (205, period + "c" + period), (206, "é" * 150 + period[:150])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert bag(repeats.repeat_report(frame).collect()) == expected_repeats(rows)


def test_long_run_of_one_character(spark):
    frame = spark.createDataFrame([(1, "x" * 2_000_000), (2, "y" * 199)], "doc_id long, text string")
    assert [r[1:4] for r in repeats.repeat_report(frame).orderBy("doc_id").collect()] == [(2_000_000, 2_000_000, 1), (199, 0, 0)]


def test_packing_round_trip(docs, plain):
    from tokenizers import Tokenizer

    content = packing.read_tokenizer()
    encoder, rows = Tokenizer.from_str(content), packing.pack(docs.filter("doc_id > 0"), content).collect()
    for doc, text in plain:
        if not doc:
            continue
        ids = np.array([*encoder.encode(text, add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    places = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == places.get(r["sequence_id"], 0)
        places[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(places.values()) <= 2048


def test_model_scores_are_probabilities(spark):
    # All continuations of a start: known words, the end, and one unseen word.
    texts = ["a b", "a b", "a c", "b a", "a b c", ""]
    train = [(i, t, False) for i, t in enumerate(texts)]
    probes = [(100 + i, t, True) for i, t in enumerate(["", "a", "b", "c", "zz"])]
    from pyspark.sql import functions as F

    frame = spark.createDataFrame([*train, *probes], "doc_id long, text string, out boolean")
    rows = {r["doc_id"]: r for r in language_model.score_texts(frame, F.col("out")).collect()}
    total = sum(len(t.split()) + 1 for t in texts)
    assert all(r["train_tokens"] == total for r in rows.values())
    assert sum(10 ** rows[100 + i]["base_score"] for i in range(5)) < 1
    assert rows[104]["n_known"] == 1 and rows[101]["n_known"] == 2
    assert rows[0]["score"] > rows[0]["base_score"]


@pytest.mark.parametrize("sent", [2_000_000, 3, 0])
def test_model_keeps_rare_pairs_of_a_large_corpus(spark, monkeypatch, sent):
    from pyspark.sql import functions as F

    monkeypatch.setattr(language_model, "SENT", sent)
    train = ["w " * 1_600_000, "rare pair", "a rare pair", "a b", "b a b", "pair", ""]
    probes = ["rare pair", "a b c", "b rare w w", "", "zz a"]
    split = lambda t: ["", *t.split(), ""]
    words = Counter(w for t in train for w in split(t)[1:])
    pairs = Counter(p for t in train for p in zip(split(t), split(t)[1:]))
    arcs = {p: n for p, n in pairs.items() if n >= 2}
    share = lambda w: (words[w] + 0.5) / (words.total() + 0.5 * (len(words) + 1))

    def chance(a, b):
        if (a, b) in arcs:
            return (arcs[a, b] - 0.5) / words[a]
        after = {w: n for (x, w), n in arcs.items() if x == a}
        spare = 1 - sum(n - 0.5 for n in after.values()) / max(words[a], 1)
        return spare / (1 - sum(map(share, after))) * share(b)

    rows = [*((i, t, False) for i, t in enumerate(train)), *((100 + i, t, True) for i, t in enumerate(probes))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, out boolean")
    got = {r["doc_id"]: r for r in language_model.score_texts(frame, F.col("out")).collect()}
    for i, text in enumerate(probes):
        said = split(text)
        assert got[100 + i]["score"] == pytest.approx(sum(np.log10(chance(*p)) for p in zip(said, said[1:])))
        assert got[100 + i]["base_score"] == pytest.approx(sum(np.log10(share(w)) for w in said[1:]))
        assert got[100 + i]["n_known"] == sum(w in words for w in said[1:])


def test_toxicity_learns_words_and_finds_sentences():
    clean = [toxicity.sentences(prose(i, 40) + " " + prose(i + 500, 30)) for i in range(60)]
    toxic = [toxicity.sentences(prose(i + 900, 40) + " You vile thing. " + prose(i + 700, 30)) for i in range(60)]
    model = toxicity.fit(clean + toxic, [0] * 60 + [1] * 60)
    scorer = toxicity.Scorer(model)
    logits = scorer.logits(toxicity.sentences(prose(5000, 30) + " A vile thing. " + prose(5001, 20)))
    assert toxicity.noisy_or(logits) > 0.5 and int(np.argmax(logits)) == 1
    assert toxicity.noisy_or(scorer.logits(toxicity.sentences(prose(5002, 60)))) < 0.5
    assert toxicity.noisy_or(scorer.logits([])) == 0


def test_token_counts_match_plain_segmentation():
    pieces = {bytes([b]): -9.0 for b in range(256)} | {b"ab": -3.0, b"abc": -4.0, b"cd": -3.5, b"bcd": -2.0}

    def plain(raw):
        best = [(0.0, 0)]
        for end in range(1, len(raw) + 1):
            best.append(max(((best[s][0] + pieces[raw[s:end]], -best[s][1] - 1) for s in range(end) if raw[s:end] in pieces), key=lambda x: x[0]))
            best[-1] = (best[-1][0], -best[-1][1])
        return best[-1][1]

    tokens = {"abcd", "abc", "ab", "abcdabcd", "zé", "b", "bcdcd"}
    assert token_counts.segment_counts(tokens, pieces, 3) == {t: plain(t.encode()) for t in tokens}


def test_licences_match_in_other_spellings(spark):
    text = dict(licenses.bundled_licences(spark).collect())["MIT"]
    changed = text.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2020 A. PERSON").replace("SUBLICENSE", "sub-licence")
    rows = [(1, text), (2, changed), (3, text + " more"), (4, None), (5, "")]
    got = licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string"), licenses.bundled_licences(spark))
    assert {r["doc_id"]: r["license_id"] for r in got.collect()} == {1: "MIT", 2: "MIT", 3: None, 4: None, 5: None}


def test_common_and_further_licences_are_found(spark, scratch):
    texts = dict(licenses.bundled_licences(spark).collect())
    assert {"Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    own = "Made up for this test: do as you like."
    rows = [*texts.items(), ("own", own)]
    spark.createDataFrame(rows, "doc_id string, text string").write.parquet(f"{scratch}/documents.parquet")
    further = spark.createDataFrame([("own", own)], "license_id string, license_text string")
    got = licenses.document_licences(spark, str(scratch), further).collect()
    assert len(got) == len(rows) and all(r["license_id"] == r["doc_id"] for r in got)


def test_licences_match_however_they_are_wrapped(spark):
    bundled = licenses.bundled_licences(spark)
    notice = re.compile(r"\s*copyright (\(c\)|[<\[])", re.I)

    def wrapped(text, width):
        lines = text.split("\n")
        return "\n".join(line if notice.match(line) else textwrap.fill(line, width, break_long_words=False, break_on_hyphens=False) for line in lines)

    rows = [(f"{name} {width}", wrapped(text, width)) for name, text in bundled.collect() for width in (*range(44, 80, 3), 100)]
    isc = dict(bundled.collect())["ISC"].replace("the above copyright", "the above\ncopyright")
    rows += [("ISC -", isc), ("ISC -", isc.replace("(c) <year> <copyright holders>", "A. Person and others"))]
    got = licenses.license_scan(spark.createDataFrame(rows, "doc_id string, text string"), bundled).collect()
    assert [r["doc_id"] for r in got if r["license_id"] != r["doc_id"].split()[0]] == []


def test_every_speaker_sees_the_dialogue(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "ann", None), (1, 1, "ann", "Hi"), (None, None, None, "?")]
    got = {r["participant"]: r for r in chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {"ann", "bob"}
    assert [(m["role"], m["name"], m["train"]) for m in got["bob"]["messages"]] == [
        ("system", None, False), ("user", "ann", False), ("assistant", None, True), ("user", "ann", False)]


def test_every_part_of_a_dialogue_has_its_opening(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be kind."), *((1, i, ("ann", "bob")[i % 2], f"t{i}") for i in range(1, 150))]
    got = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert len(got) == 6
    for r in got:
        first = max(64 * r["part"], 1)
        assert [m["content"] for m in r["messages"]] == ["Be kind.", *(f"t{i}" for i in range(first, min(64 * r["part"] + 64, 150)))]


def test_parts_are_rendered_for_those_who_speak_in_them(spark):
    # Made-up chat turns: each speaker has one turn, but for the host.
    turns = [(1, i, "host" if i % 2 else f"guest {i}", f"t{i}") for i in range(100)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    expected = Counter()
    for start in range(0, 100, 10):
        part = turns[start:start + 10]
        for me in {t[2] for t in turns}:
            expected[me, start // 10, tuple((("assistant", None) if t[2] == me else ("user", t[2])) + (t[3],) for t in part)] += 1
    found = chat.perspectives(frame, turns_per_part=10).collect()
    assert Counter((r["participant"], r["part"], tuple((m["role"], m["name"], m["content"]) for m in r["messages"])) for r in found) == expected


def test_silent_participants_see_the_whole_dialogue(spark):
    # Made-up chat turns: cat speaks once, in the first part, and dan only in a turn without a number.
    turns = [(1, 0, "cat", "t0"), *((1, i, ("ann", "bob")[i % 2], f"t{i}") for i in range(1, 200)), (1, None, "dan", "Bye")]
    got = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    for me in ("ann", "bob", "cat", "dan"):
        seen = [m for r in sorted(got, key=lambda r: r["part"]) if r["participant"] == me for m in r["messages"]]
        assert [(m["content"], m["train"]) for m in seen] == [(t[3], t[2] == me) for t in turns]


def test_turns_without_a_number_are_kept_in_parts(spark):
    # Made-up chat turns.
    turns = [*((1, None, "ann", f"t{i}") for i in range(1000)), *[(1, None, "ann", "Yes")] * 1000]
    got = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert Counter(m["content"] for r in got for m in r["messages"]) == Counter(t[3] for t in turns)
    assert max(len(r["messages"]) for r in got) < 500


def test_empty_tables(docs):
    none = docs.limit(0)
    for frame in (
        quality.quality_report(none), phrases.contamination_report(none, none.selectExpr("doc_id item_id", "text")),
        simhash.near_duplicates(none), simhash.keep_one_of_each(none), repeats.repeat_report(none),
        packing.pack(none, packing.read_tokenizer()), language_model.score_texts(none, none["doc_id"] == 1),
        token_counts.token_counts(none, token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))),
        toxicity.score(none, toxicity.train(none, none.selectExpr("doc_id", "1 toxic"))),
    ):
        assert frame.count() == 0
