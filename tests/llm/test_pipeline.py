"""What each pipeline stage keeps, and whole queries over stored tables."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from podium.llm import packing, phrases, quality, repeats, simhash, token_counts, toxicity


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(rows):
    return sorted(r["doc_id"] for r in rows.select("doc_id").collect())


def test_stages_keep_what_their_reports_say(spark, folder, docs):
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    # A long passage of the benchmark makes this made-up document contaminated.
    leak = benchmark.orderBy(F.length("text").desc()).limit(1).select(F.lit(-1).cast("long").alias("doc_id"), "text")
    docs = docs.unionByName(leak, allowMissingColumns=True)

    good = corpus_pipeline.quality_rules(spark, docs, folder)
    assert ids(good) == ids(quality.quality_report(docs).where("kept"))
    assert 0 < good.count() < docs.count()

    unique = corpus_pipeline.near_dedup(spark, docs, folder)
    assert ids(unique) == ids(simhash.near_duplicates(docs).where("doc_id = component_id"))

    clean = corpus_pipeline.decontamination(spark, docs, folder)
    assert ids(clean) == ids(phrases.contamination_report(docs, benchmark).where("NOT contaminated"))
    assert -1 not in ids(clean)

    cut = {r["doc_id"]: r for r in corpus_pipeline.passage_dedup(spark, docs, folder).collect()}
    whole = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert cut.keys() == whole.keys()
    for r in repeats.repeat_report(docs).collect():
        left = cut[r["doc_id"]]
        assert (left["text"] is None) == (left["n_chars"] is None)
        if whole[r["doc_id"]].isascii():
            assert hashlib.sha256((left["text"] or "").encode()).hexdigest() == r["kept_sha256"]
    for stage in (good, unique, clean):
        assert stage.columns == docs.columns


def test_whole_pipeline(spark, folder, docs):
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
    pieces = corpus_pipeline.run(spark, folder).collect()
    encoder, tokens = Tokenizer.from_str(packing.read_tokenizer()), defaultdict(int)
    for r in pieces:
        tokens[r["doc_id"]] += r["length"]
    assert tokens == {r["doc_id"]: len(encoder.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in left.collect()}


def test_little_padding(docs):
    pieces = packing.pack(docs, packing.read_tokenizer())
    total, sequences = pieces.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert sequences <= 1.03 * total / 2048 + 1


def test_toxicity_of_unseen_documents(spark, scratch):
    rng = np.random.default_rng(7)
    # Invented words; some stand for insults.
    plain, rude = [f"{a}{z}" for a in "bdfgklmn" for z in ("oru", "ali", "emi", "uno")], ["zrukk", "vraxxed", "qwozz"]

    def text(toxic):
        said = [" ".join(rng.choice(plain, 12)) for _ in range(6)]
        if toxic:
            said[rng.integers(6)] += " " + rng.choice(rude)
        return ". ".join(said) + "."

    truth = {i: int(i % 3 == 0) for i in range(600)}
    rows = [(i, text(toxic)) for i, toxic in truth.items()] + [(600, None), (601, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    # Labels of the held-out fold are wrong on purpose: nothing may be learned from them.
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(602)}
    labels = [(i, 1 - toxic if held_out[i] else toxic) for i, toxic in truth.items()]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {r["doc_id"]: r for r in toxicity.document_toxicity(spark, str(scratch)).collect()}
    assert {i: r["held_out"] for i, r in found.items()} == held_out
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found.values())
    unseen = [i for i in truth if held_out[i]]
    assert sum(found[i]["predicted"] == truth[i] for i in unseen) >= 0.95 * len(unseen)


def test_token_counts_of_whole_texts(spark, folder, docs):
    pieces = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    longest = max(map(len, pieces))

    def plain(raw):
        best = [(0.0, 0)]
        for end in range(1, len(raw) + 1):
            cuts = [(best[s][0] + pieces[raw[s:end]], best[s][1] + 1) for s in range(max(0, end - longest), end) if raw[s:end] in pieces]
            best.append(max(cuts, key=lambda cut: cut[0]))
        return best[-1][1]

    found = {r["doc_id"]: r for r in token_counts.document_token_counts(spark, folder).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert found.keys() == texts.keys()
    for doc in sorted(texts, key=lambda d: len(texts[d]))[:100]:
        words = regex.findall(token_counts.PRE_TOKENS, texts[doc])
        assert (found[doc]["n_pretokens"], found[doc]["n_tokens"]) == (len(words), sum(plain(w.encode()) for w in words))
