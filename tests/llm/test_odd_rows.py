"""Corpus operators on unusual texts, repeated ids and empty tables, and against plain versions. All rows are made up here."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from orderlens.llm import language_id, line_quality, pieces, queries, secret_scan, simhash, source_mix, token_counts
from samples import WORDS, documents, prose

GERMAN = "der und die nicht mit einer Straße Wasser über können schreiben Fenster Brücke".split()


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return token_counts.encoding(f.read())


def test_encoded_lengths_against_plain_encoding(spark, encoding):
    plain = tiktoken.Encoding("plain", special_tokens={}, mergeable_ranks=encoding._mergeable_ranks, pat_str=(
        r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""))
    rng = random.Random(6)
    parts = [" ", "  ", "\n", "\t\n ", "\xa0", " ", " " * 1500, "\n" * 1200, "word", "it's", "42", "½", "漢字", "#!?", "é", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(400)]
    lengths = [len(plain.encode_ordinary(text)) for text in texts]
    assert [token_counts.encoded_length(text, encoding.encode_ordinary) for text in texts] == lengths
    got = {r.length: r.n_docs for r in token_counts.length_histogram(documents(spark, texts)).collect()}
    assert got == {n: lengths.count(n) for n in set(lengths)}


def test_a_million_spaces_are_encoded(encoding):
    assert token_counts.encoded_length("a" + " " * 1_000_000 + "b" + " " * 1_000_000, encoding.encode_ordinary) > 1000


def test_long_labelled_documents_are_learned_from_in_part(spark):
    lines = "\n".join(f"{w} {i} ###" for i, w in enumerate(WORDS * 2000))
    docs = documents(spark, [lines, *(prose(i, 80) for i in range(20))])
    labels = spark.createDataFrame([(i, int(i > 0)) for i in range(21)], "doc_id long, quality int")
    start = time.monotonic()
    model = line_quality.train(docs, labels)
    assert time.monotonic() - start < 60
    row = line_quality.quality(docs, model).where("doc_id = 0").first()
    assert row.n_lines == lines.count("\n") + 1 and not row.kept


def test_centroids_against_plain_cosines(spark):
    texts = [prose(i, 30, GERMAN if i % 2 else WORDS) for i in range(40)] + ["½ ²", "۴۲", "ª", "x" * 3000]
    docs = documents(spark, texts, ["de" if i % 2 else "en" for i in range(40)] + [None] * 4)
    model = language_id.train(docs.where("doc_id < 30"))
    rows = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    for i, text in enumerate(texts):
        if not any(map(str.isalpha, text)):
            assert (rows[i].lang_pred, rows[i].score, rows[i].rejected) == ("und", 0, True)
            continue
        # Plain version: counts by a loop over the bytes of one text.
        data = [c if 97 <= c <= 122 or c >= 128 else 32 for c in text.encode().lower()]
        counts = np.zeros(language_id.DIMENSIONS)
        for n in (2, 3):
            for j in range(len(data) - n + 1):
                if data[j + n - 2:j + n] != [32, 32]:
                    gram = 0
                    for c in data[j:j + n]:
                        gram = gram * 257 + c
                    counts[(gram * 2654435761 % 2 ** 32) >> 20] += 1
        vector = np.log1p(counts) * model.weights
        cosines = [float(vector @ c / np.linalg.norm(vector) / np.linalg.norm(c)) for c in model.centroids]
        assert rows[i].score == pytest.approx(max(cosines)) and rows[i].lang_pred == model.languages[int(np.argmax(cosines))]
    assert rows[40].lang_pred == rows[41].lang_pred == "und" != rows[42].lang_pred


def test_texts_that_share_an_id_are_judged_apart(spark):
    good, bad = prose(1, 60), "12 34"
    docs = spark.createDataFrame([(1, good), (1, bad), (2, good), (2, good), (None, bad), (None, good)], "doc_id long, text string")
    model = language_id.train(documents(spark, [prose(i, 60) for i in range(10)]))
    assert sorted(map(tuple, language_id.accepted(docs, model).collect()), key=str) == [(1, good), (2, good), (2, good), (None, good)]


def test_one_row_of_each_group_stays(spark):
    a, b, c = (prose(i, 300) for i in (1, 2, 3))
    rows = [(1, a), (1, a), (2, a), (3, b), (4, b), (5, c), (5, c), (5, c), (6, None), (6, ""), (None, a)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    got = sorted(map(tuple, kept.collect()), key=str)
    assert [r for r in got if r[0] != 6] == [(1, a), (3, b), (5, c), (None, a)] and len(got) == 5


def plain_log_ratio(value: str, model: list[float]) -> float:
    states = [secret_scan.ALPHABET.find(c) + 1 for c in value.lower()]
    return sum(model[a * secret_scan.STATES + b] for a, b in zip(states, states[1:]))


def test_secrets_against_plain_search(spark):
    # All credentials are random strings made up for this test.
    rng = random.Random(2)
    text = lambda n, letters: "".join(rng.choices(letters, k=n))
    made = lambda: rng.choice([
        f"Token = '{text(rng.randint(5, 20), 'abcXYZ019+/')}'", f"AKIA{text(rng.randint(8, 20), 'ABCDEF0123')}", text(rng.randint(10, 40), "0123456789abcdef"),
        text(24, "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), "internationalisation-of-identifiers", "é", prose(rng.randint(0, 99), 6)])
    texts = [" ".join(made() for _ in range(rng.randint(0, 8))) for _ in range(150)] + [None, "", "secret:", "password=" + "x" * 5000]
    docs = documents(spark, texts)
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    rows = {r.doc_id: r for r in secret_scan.find_secrets(docs, model).collect()}
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, t in enumerate(texts):
        t = t or ""
        known = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(t) if len(m[1]) >= 12]
        known += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 18]
        known += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 16]
        other = [(m.start(), 3, m.end(), "random") for m in re.finditer("[A-Za-z0-9+/_=-]{16,}", t)
                 if plain_log_ratio(m[0], model) >= max(secret_scan.MIN_LOG_RATIO, secret_scan.MIN_PER_CHARACTER * len(m[0]))]
        other = [o for o in other if not any(k[0] < o[2] and o[0] < k[2] for k in known)]
        assert list(map(tuple, rows[i].known)) == sorted(known)
        assert list(map(tuple, rows[i].found)) == sorted(known + other)


def test_blocks_and_shards_grow_with_the_words(spark, monkeypatch):
    docs = documents(spark, [prose(i, 40) for i in range(300)], sources=["a" if i % 3 else "b" for i in range(300)])
    few = source_mix.mix(docs)
    monkeypatch.setattr(source_mix, "SHARD_WORDS", 1000)
    monkeypatch.setattr(source_mix, "BLOCK_WORDS", 250)
    shares = source_mix.document_shares(docs).collect()
    assert len({s for r in shares for s in r.shards}) == 16
    count = lambda rows: sorted(r.doc_id for r in rows.select("doc_id").collect())
    assert count(source_mix.mix(docs)) == count(few) == sorted(r.doc_id for r in shares for _ in r.shards)


def test_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    for query in (queries.near_duplicates, queries.document_quality, queries.private_data, queries.document_language, queries.secrets,
                  queries.vector_near_duplicates, queries.piece_segmentations, queries.source_mix_shares, queries.licences,
                  queries.whitened_vectors, queries.source_divergence, corpus_pipeline.run):
        assert query(spark, str(tmp_path)).count() == 0, query.__name__


def test_pipeline_on_small_documents(spark, tmp_path):
    # The key is made up.
    texts = [prose(i, 200, GERMAN if i % 2 else WORDS) for i in range(60)]
    texts += [texts[0], texts[1], None, "½ 12", f"{prose(99, 200)} AKIA{'Q7' * 10}"]
    docs = documents(spark, texts, ["de" if i % 2 else "en" for i in range(65)], ["a"] * 65)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    best = corpus_pipeline.run(spark, str(tmp_path)).where("rank = 1")
    decoded = {r.doc_id: r.text for r in pieces.decode(best).collect()}
    assert best.count() == 61 and sorted(decoded) == [*range(60), 64]
    assert all(decoded[i] == texts[i] for i in range(60))
    assert "AKIA" not in decoded[64] and secret_scan.REPLACEMENT in decoded[64]
