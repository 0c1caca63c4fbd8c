"""Corpus operators against plain versions, on small rows that the tests make up.

Every table also has odd rows: null and empty texts, repeated rows, and extra columns whose
names the operators use themselves.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from samples import WORDS, documents, prose
from orderlens.llm import (components, language_id, language_model, line_quality, personal_data, pieces, queries, secret_scan,
                           simhash, source_mix, token_counts, vector_dedup)

def test_context_table_against_plain_sums(spark):
    lengths = [0, 0, 3, 3, 3, 10, 5000, 9000, 9000]
    histogram = spark.createDataFrame([(k, n) for k, n in Counter(lengths).items()], "length long, n_docs long")
    rows = {r.limit: r for r in token_counts.context_table(histogram, (4, 6000)).collect()}
    assert set(rows) == {*lengths, 4, 6000}
    for limit, row in rows.items():
        assert row.docs_longer == sum(x > limit for x in lengths)
        assert row.truncated_tokens == sum(min(x, limit) for x in lengths)
        assert row.total_tokens == sum(lengths)
        assert row.quantile == pytest.approx(sum(x <= limit for x in lengths) / len(lengths))


def test_token_lengths_of_odd_texts(spark):
    texts = ["", None, "one", "one", "two words", "x" * 5000]
    got = {r.length: r.n_docs for r in token_counts.length_histogram(documents(spark, texts)).collect()}
    assert sum(got.values()) == len(texts) and got[0] == 2
    assert token_counts.context_table(token_counts.length_histogram(documents(spark, [])), (8,)).first().total_tokens == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 400)]
    edges = chain + star + [(5, 5), (400, 401), (401, 400), (400, 401)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "component long, node long")).collect()))
    assert got == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(200, 400)}, 401: 400}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_bits_are_majorities():
    words = prose(3).lower().encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expect = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b"\n".join(words)) % (1 << 64) == expect
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"two words") % (1 << 64) == xxhash.xxh64_intdigest(b"two words", 42)


def test_near_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1, 1 << 63}
    while len(prints) < 500:
        x = rng.choice(sorted(prints)) if rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randint(1, 4)):
            x ^= 1 << rng.randrange(64)
        prints.add(x)
    prints = sorted(prints)
    label = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 2 and label[i] != label[j]:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    rows = [(x - (1 << 64) if x >> 63 else x, i) for i, x in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(rows, "bits long, doc_id long"))
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in links.collect())
    got = dict(map(tuple, components.connected_components(links).collect()))
    assert [got.get(i, i) for i in range(len(prints))] == label


def test_near_duplicates_of_odd_rows(spark):
    text = prose(1, 400)
    docs = documents(spark, [prose(2), text, None, text.upper(), "", "  ", text])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert [got[i][1] for i in range(7)] == [0, 1, 2, 1, 2, 2, 1]
    assert got[2][0] == "0" * 16
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_line_measures_against_plain_counts():
    texts = ["a b c a b c d\nx & y\nx & y\n\n", "", "é é é é", "one\ntwo #\none", prose(4, 200)]
    model = line_quality.Crf(np.zeros(line_quality.N_FEATURES), 1.0)
    got = list(zip(*line_quality.measure(pa.array(texts), model)))
    for text, row in zip(texts, got):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = text.split("\n")
        repeats = sum(bool(line.strip()) and line in lines[:i] for i, line in enumerate(lines))
        assert row[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered))
        assert row[7 + 1] == len(lines)


def test_viterbi_finds_the_best_marks():
    rng = np.random.default_rng(2)
    model = line_quality.Crf(rng.normal(size=line_quality.N_FEATURES), 0.8)
    lines = line_quality.read_lines(pa.array(["Some line here\n### | ###\nMORE!! WORDS!!\n5 5 5 5\nlast one", "x"]))
    score = model.weights[lines.features].sum(axis=1)
    value = lambda marks: sum(score[:5][list(marks)]) + model.same * sum(a == b for a, b in zip(marks, marks[1:]))
    best = max(itertools.product([False, True], repeat=5), key=value)
    assert tuple(line_quality.content_lines(lines, model)[:5]) == best


def test_quality_learns_from_labels(spark):
    noise = [" ".join(w + "###" for w in prose(i, 80).split()) for i in range(40)]
    docs = documents(spark, [prose(i, 80) for i in range(40)] + noise + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80) if i % 2], "doc_id long, quality int")
    rows = {r.doc_id: r for r in line_quality.quality(docs, line_quality.train(docs, labels)).collect()}
    assert all(rows[i].kept != rows[i].base_failed for i in range(40))
    assert not any(rows[i].kept for i in range(40, 82))
    untrained = line_quality.train(docs, labels.limit(0))
    assert line_quality.quality(docs, untrained).where("kept").count() > 0


def test_language_model_against_plain_counts(spark):
    texts = [prose(i, 50) for i in range(30)] + ["", None, "unheard of", texts_twin := prose(1, 50), texts_twin]
    held = [i % 5 == 1 for i in range(len(texts))]
    docs = documents(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 1)
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    total, kinds = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in language_model.score(docs).collect()}
    for i, words in enumerate(tokens):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words))
    assert language_model.score(docs.limit(0)).count() == 0
    assert [r.n_tokens for r in language_model.score(docs.where("text is null or text = ''")).collect()] == [1, 1]


def test_scores_use_every_word_sequence(spark):
    """Scores against plain dictionaries of all sequences, also of those that occur once."""
    texts = [prose(i, 50) for i in range(30)] + ["", None, "the unheard of river", "once upon the river stone", "once upon the river stone"]
    docs = documents(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 1)
    tokens = [(t or "").lower().split() + [None] for t in texts]
    seen = [Counter(tuple(t[i:i + n]) for d, t in enumerate(tokens) if d % 5 != 1 for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    total, kinds = sum(seen[0].values()), len(seen[0])

    def likely(gram):
        n = seen[len(gram) - 1][gram]
        if len(gram) == 1:
            return (n - language_model.DISCOUNT if n else language_model.DISCOUNT * kinds + 1) / (total + 1)
        prior = language_model.PRIORS[len(gram) - 2]
        return (n + prior * likely(gram[1:])) / (seen[len(gram) - 2][gram[:-1]] + prior)

    for row in language_model.score(docs).collect():
        words = tokens[row.doc_id]
        assert row.score == pytest.approx(sum(math.log10(likely(tuple(words[max(0, i - 2):i + 1]))) for i in range(len(words))))


def small_automaton(seed: int, priors: tuple[float, ...]):
    """An automaton of a random text of the words 1 to 5 with the end 0, and the number of each sequence in it."""
    text = [*np.random.default_rng(seed).integers(1, 6, 400).tolist(), 0]
    ends = [[tuple(text[max(0, i - n + 1):i + 1]) for i in range(len(text))] for n in range(1, len(priors) + 2)]
    number = {gram: i for i, gram in enumerate(sorted({gram for row in ends for gram in row}))}
    seen = Counter(tuple(text[i:i + n]) for n in range(1, len(priors) + 2) for i in range(len(text) - n + 1))
    totals = np.array([seen[gram] for gram in number])
    places = np.array([[number[gram] for gram in row] for row in ends])
    return language_model.build_automaton(places, totals, totals / len(text), priors), number


def test_automaton_is_a_probability():
    """From every state, the probabilities of all next words add up to one."""
    model, number = small_automaton(1, (4.0, 2.0))
    words = np.array([number[word,] for word in range(6)])
    states = [gram for gram in number if len(gram) < 3 and 0 not in gram]
    assert len(states) == 30
    for state in [*(number[gram] for gram in states), model.root]:
        weights, _ = language_model.follow(model, np.full(6, state), words)
        assert sum(10 ** weights) == pytest.approx(1, abs=1e-9)


def test_states_remember_the_longest_known_sequence():
    model, number = small_automaton(2, (4.0, 2.0, 3.0))
    rng, state, read = random.Random(2), np.array([model.root]), ()
    for _ in range(300):
        read = (*read[-2:], rng.randint(1, 5))
        _, state = language_model.follow(model, state, np.array([number[read[-1:]]]))
        assert state[0] == next(number[read[i:]] for i in range(len(read)) if read[i:] in number)


def test_long_texts_are_walked_in_strides(monkeypatch):
    model, number = small_automaton(3, (4.0, 2.0))
    words = np.array([number[w,] for w in random.Random(1).choices(range(1, 6), k=2000)])
    sizes = np.array([1, 1400, 0, 599])
    cut = language_model.walk(model, words, sizes, 2)
    monkeypatch.setattr(language_model, "STRIDE", 10 ** 6)
    assert np.array_equal(cut, language_model.walk(model, words, sizes, 2))


def test_personal_data_beyond_the_patterns(spark):
    # All addresses and numbers are made up for this test.
    rng = random.Random(3)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = [f"{prose(i, 8)} +1 ({number(3)}) 555-{number(4)} and a.{i}@mail{i % 7}.example.com, 10.{i}.3.4 version 2.0" for i in range(80)]
    odd = [None, "", "@", "call 1 (212) 555-0199 now", "a@b@c.de 300.1.1.1 1.2.3.4.5", "4111 1111 1111 1111", "9" * 3000]
    docs = documents(spark, texts + odd)
    rows = {r.doc_id: r for r in personal_data.personal_data(docs, personal_data.train(docs)).collect()}
    assert all((rows[i].n_email, rows[i].n_ip, rows[i].n_phone) == (1, 1, 1) for i in range(80))
    assert rows[80].spans == rows[81].spans == rows[82].spans == ""
    assert rows[84].known == "email:2:8,ip:19:26" and rows[85].known == "card:0:19"
    assert all(set(r.known.split(",")) <= {"", *r.spans.split(",")} for r in rows.values())


def test_entity_decoding_is_the_best_choice():
    weights = {"any": [0.5, -1, 0.2, 0.1], "at sign": [2, -3, -3, -3], "one number": [-2, -1, 1, 0.5], "odd edge": [-3] * 4}
    passage = "1234567 a@b.c 7654321"
    n, candidates = personal_data._candidates(passage)
    options = [(c[0], c[1], max(s)) for c, s in zip(candidates, personal_data._scores(candidates, weights))]
    value = {(): 0.0}
    for size in (1, 2, 3):
        for chosen in itertools.combinations(sorted(options), size):
            if all(a[1] <= b[0] for a, b in zip(chosen, chosen[1:])):
                value[chosen] = sum(c[2] for c in chosen)
    found = personal_data.decode(passage, personal_data.best_kind(weights))
    scores = {(c[2], k, c[3]): s for c, own in zip(candidates, personal_data._scores(candidates, weights)) for k, s in enumerate(own)}
    assert sum(scores[span] for span in found) == pytest.approx(max(value.values()))


def test_long_tables_of_numbers_are_decoded():
    weights = {"any": [0.5, -1, 0.2, 0.1], "one number": [-2, -1, 1, 0.5], "letters": [-9] * 4}
    row = "1234567 12 8765432 4 "
    found = personal_data.decode(row * 20_000, personal_data.best_kind(weights))
    assert found[:2] == personal_data.decode(row, personal_data.best_kind(weights)) == [(0, 2, 7), (11, 2, 18)]
    assert len(found) == 40_000


def test_language_of_held_out_texts(spark):
    german = "der und die nicht mit einer Straße Wasser über können schreiben Fenster Brücke".split()
    texts = [prose(i, 30, german if i % 2 else WORDS) for i in range(60)] + [None, "12 34", "", "漢字仮名" * 20]
    langs = ["de" if i % 2 else "en" for i in range(60)] + [None] * 4
    docs = documents(spark, texts, langs)
    model = language_id.train(docs.where("doc_id < 40"))
    rows = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(rows[i].lang_pred == langs[i] and not rows[i].rejected for i in range(60))
    assert all(rows[i].lang_pred == "und" and rows[i].score == 0 for i in (60, 61, 62))
    assert {r.doc_id for r in language_id.accepted(docs, model).collect()} == set(range(60))
    assert language_id.identify(docs, language_id.train(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_long_texts_in_unlearned_languages_are_rejected(spark):
    german = "der und die nicht mit einer Straße Wasser über können schreiben Fenster Brücke".split()
    spanish = "el perro come carne todos los días porque quiere jugar mañana con nosotros".split()
    russian = "река камень окно утро бумага сад мост музыка письмо кухня зима".split()
    # One unlearned language is made up: it shares half of its words with a learned one.
    texts = [prose(i, 300, german if i % 2 else WORDS) for i in range(60)] + [prose(i, 600, spanish + german) for i in range(5)] + [
        prose(i, 600, russian) for i in range(5)]
    docs = documents(spark, texts, ["de" if i % 2 else "en" for i in range(60)] + [None] * 10)
    rows = {r.doc_id: r for r in language_id.identify(docs, language_id.train(docs.where("doc_id < 40"))).collect()}
    assert [i for i in range(70) if rows[i].rejected] == list(range(60, 70)), [(i, rows[i].score) for i in range(55, 70)]


def test_vector_links_against_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    near = base[:30].repeat(4, axis=0) + rng.normal(size=(120, 16)) * 0.1
    vectors = np.concatenate([base, near, base[:5], base[:1] * 2]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, 2.0], [1e30] * 16]
    rows = [(i, [float(x) for x in v], 0, 1) for i, v in enumerate(vectors)] + [(1000 + i, v, 0, 1) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in vector_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int, links int")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = sum(got[i].n_links for i in range(len(unit)))
    assert 0.98 * (linked.sum() - len(unit)) <= found <= linked.sum() - len(unit)
    assert all(got[i].component_id <= i and linked[i, got[i].component_id] for i in range(60))
    assert all((got[1000 + i].n_links, got[1000 + i].kept) == (0, True) for i in range(len(odd)))


def test_vectors_are_scaled_by_a_peak_found_once(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[2.0, -4.0], [-0.0, 1.0], [0.0, 0.0], [], None, [None, 1.0], [nan, 1.0], [1.0, -inf], [2.0, -4.0], [None]]
    table = spark.createDataFrame([*enumerate(vectors), (None, [3.0])], "vec_id long, embedding array<float>")
    rows = vector_dedup.scaled(table)
    got = [r.numbers for r in rows.collect()]
    assert got == [[0.5, -1.0], [0.0, 1.0], None, None, None, None, None, None, [0.5, -1.0], None, [1.0]]
    assert str(got[1]) == "[0.0, 1.0]" and rows.where("sound").count() == 4
    for frame in (rows, rows.where("sound")):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "/ peak" in plan and "/ array_max" not in plan


@pytest.mark.parametrize("width", [1, 5, 40])
def test_code_distances_are_those_to_the_code_words(width):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, width))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    model = vector_dedup.fit(vectors, 3)
    _, codes = vector_dedup.encode(vectors, model)
    meant = np.concatenate([words[codes[:, s]] for s, words in enumerate(model.words)], axis=1)
    wanted = ((meant[:, None] - vectors[:70]) ** 2).sum(axis=2)
    assert vector_dedup.code_distances(vectors[:70], codes, model) == pytest.approx(wanted, abs=1e-12)


def test_long_lists_of_vectors_are_split_into_cells(spark):
    """Links and groups of lists with a second level, against all pairs; one group is far longer than a cell."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(700, 32))
    copies = np.concatenate([np.full(300, 0), np.repeat(np.arange(1, 200), 4)])
    vectors = np.concatenate([base, base[copies] + rng.normal(size=(len(copies), 32)) * 0.15])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    while (new := np.where(linked, group, len(unit)).min(axis=1)).tolist() != group.tolist():
        group = new
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = sorted(vector_dedup.near_duplicates(table, block_rows=40).collect())
    links = np.array([r.n_links for r in got])
    wanted = linked.sum(axis=1) - 1
    assert (links <= wanted).all() and links.sum() >= 0.97 * wanted.sum(), (links.sum(), wanted.sum())
    assert np.mean([r.component_id == g for r, g in zip(got, group)]) > 0.98
    assert all(r.kept == (r.component_id == r.vec_id) for r in got)


def test_segmentations_against_all_ways():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        vocab = pieces.vocabulary(f.read())
    usable = {t: i for i, t in enumerate(vocab.texts) if t and i not in set(vocab.byte_ids.tolist())}

    def ways(text, score=0.0):
        if not text:
            yield score
        for n in range(1, len(text) + 1):
            if text[:n] in usable:
                yield from ways(text[n:], score + vocab.scores[usable[text[:n]]])

    for text in ("the cat", "an on a", "hello", "zzzzzzzz", "zz zz zz"):
        found = pieces.encode_texts(pa.array([text]), vocab, 5)[0]
        assert [s for s, _ in found] == pytest.approx(sorted(ways(b" " + text.encode()), reverse=True)[:5])
        assert len({tuple(p) for _, p in found}) == 5


def test_many_equal_letters_are_segmented():
    """Nearly all their segmentations tie."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        vocab = pieces.vocabulary(f.read())
    best, second = pieces.encode_texts(pa.array(["z" * 20_000]), vocab, 2)[0]
    assert best[0] >= second[0] and tuple(best[1]) != tuple(second[1])
    assert pieces.decode_pieces(second[1].tolist(), vocab) == "z" * 20_000


def test_pieces_decode_to_the_same_text(spark):
    texts = ["", None, " ", "a  b\n\n c", "▁ 漢字 \x00 é", "tail ", prose(1), prose(1), "z" * 3000]
    encoded = pieces.encode(documents(spark, texts), n=3)
    decoded = pieces.decode(encoded).collect()
    assert {r.doc_id for r in decoded} == set(range(len(texts)))
    assert all(r.text == (texts[r.doc_id] or "") for r in decoded)


def test_segmented_documents_come_with_their_decoded_text(spark, tmp_path):
    texts = ["", None, "a  b\n\n c", "漢字 é ", prose(1)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.piece_segmentations(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts))) and any(r.rank == 2 for r in rows)
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)


def test_targets_refill_until_no_source_is_above(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 0, "é": 40, None: 300}
    rows = [(s, f"+{s}" if s else "-", n) for s, n in sizes.items()]
    got = {r.source: r.target for r in source_mix.source_targets(
        spark.createDataFrame(rows, "source string, key string, source_size long")).collect()}
    order = sorted(filter(None, sizes)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    expect, open_sources = {}, set(sizes)
    while open_sources:
        left = sum(sizes.values()) - sum(expect.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        above = {s for s in open_sources if share[s] > 3 * sizes[s]}
        expect |= {s: 3 * sizes[s] for s in above} if above else share
        open_sources = open_sources - above if above else set()
    assert got == pytest.approx(expect)


def test_mix_comes_near_its_targets(spark):
    texts = [" ".join(["w"] * (1 + i * 7 % 40)) for i in range(600)] + [None, ""]
    sources = [("a", "b", "c", None)[min(i % 7, 3)] for i in range(602)]
    docs = documents(spark, texts, sources=sources)
    rows = source_mix.document_shares(docs).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
        assert r.taken <= 3 * r.size
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)
    mixed = source_mix.mix(docs)
    copies = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == docs.columns and copies == {r.doc_id: len(r.shards) for r in rows if r.shards}
    assert source_mix.document_shares(docs.limit(0)).count() == 0


def test_blocks_are_dealt_evenly(spark):
    blocks = spark.range(100).selectExpr("'k' key", "id block", "1L copy")
    shards = Counter(r.shard for r in source_mix.deal_blocks(blocks, 3).collect())
    assert sum(shards.values()) == 100 and len(shards) == 8 and max(shards.values()) - min(shards.values()) <= 1


def test_secrets_by_pattern_and_by_randomness(spark):
    # All credentials are made up for this test.
    rng = random.Random(8)
    code = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(n))
    texts = [f"{prose(i, 20)} Password: '{code(24)}' end" for i in range(60)]
    odd = [None, "", f"é key {code(40)} here", "token: secret: abcdefghijklmnop", "AKIA" + "Q7" * 8, "0123456789abcdef0 a", "plain_identifier_name_2"]
    docs = documents(spark, texts + odd)
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    rows = {r.doc_id: r for r in secret_scan.find_secrets(docs, model).select(
        "doc_id", secret_scan.spans_text("known").alias("known"), secret_scan.spans_text("found").alias("found")).collect()}
    assert all(re.fullmatch(r"assign:\d+:\d+", rows[i].known) for i in range(60))
    assert [rows[i].found for i in (60, 61, 63, 66)] == [""] * 4
    assert rows[62].found == "random:6:46" and rows[64].known == "access:0:20" and rows[65].known == "hex:0:17"
    clean = {r.doc_id: r for r in secret_scan.redact(docs, model).collect()}
    assert clean[62].text == "é key [secret] here" and clean[62].n_chars == 19
    assert clean[60].text is None and clean[66].text == odd[6]
    assert secret_scan.train(docs.selectExpr("word value", "true is_secret").limit(0)) == [0.0] * secret_scan.STATES ** 2


def test_secrets_of_letters_only(spark):
    # All credentials are made up for this test.
    rng = random.Random(9)
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    letters = "abcdefghijklmnopqrstuvwxyz"
    german = """Donaudampfschifffahrt Rechtsschutzversicherung Geschwindigkeitsbegrenzung Bundesausbildungsgesetz
        Wahrscheinlichkeitsrechnung Krankenversicherungsbeitrag Verantwortungsbewusstsein Unternehmensberatung""".split()
    unseen = ["Versicherungsgesellschaft", "Rechnungsbegrenzung", "Krankenversicherung"]
    texts = [f"{prose(i, 20, german)} password: {pick(letters + '0123456789', 24)} {pick('0123456789abcdef', 32)}" for i in range(60)]
    docs = documents(spark, texts + [f"app {pick(letters, 20)} end" for _ in range(10)] + unseen)
    model = secret_scan.train(secret_scan.labelled_samples(docs.where("doc_id < 60")))
    found = {r.doc_id: r.found for r in secret_scan.find_secrets(docs, model).select(
        "doc_id", secret_scan.spans_text("found").alias("found")).collect()}
    assert [found[i] for i in range(60, 70)] == ["random:4:24"] * 10
    assert [found[i] for i in range(70, 73)] == [""] * 3 and not any("random" in found[i] for i in range(60))
