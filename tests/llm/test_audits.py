"""Licence scan, whitening and source audit against plain versions, on small rows that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from orderlens.llm import license_scan, source_audit, whitening
from samples import documents, prose

VECTORS = "vec_id long, embedding array<float>, x string, n long, component int"


@pytest.mark.parametrize("text, labels, restriction", [
    ("MIT", ["mit"], 0.1),
    ("MIT OR GPL-3.0-only", ["mit", "gpl-3"], 0.1),
    ("MIT AND GPL-3.0-only", ["mit", "gpl-3"], 0.5),
    ("MIT or Apache-2.0 and CC-BY-NC-4.0", ["mit", "apache-2", "cc-by-nc"], 0.1),
    ("(MIT or Apache-2.0) and CC-BY-NC-4.0", ["mit", "apache-2", "cc-by-nc"], 0.9),
    ("GPL-2.0-or-later WITH Classpath-exception-2.0 */ int x;", ["gpl-2"], 0.3),
    ("BSD-3-Clause. All rights", ["bsd-3-clause"], 0.1),
    ("((MIT AND (GPL-3.0+ OR", ["mit", "gpl-3"], 0.5),
    ("MIT)", ["mit"], 0.1),
    ("Own-Licence\nMIT", ["own-licence"], 1.0),
])
def test_licence_expressions(text, labels, restriction):
    assert license_scan.read_expression(text.encode(), 0) == (labels, restriction)


def test_text_without_an_expression():
    assert all(license_scan.read_expression(text, 0) is None for text in (b"", b"((", b"AND MIT", b") MIT", b"*"))


def test_known_phrases_against_plain_search(spark):
    rng = random.Random(3)
    parts = ["under the MIT License", "Apache License, Version 2.0", "Apache-license version 20", "CC BY-NC 4.0", "cc", "by", "nc", "é", "\n", "the", "."]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(200)] + [None, "", "under the mit", "license"]
    rows = {r.doc_id: r for r in license_scan.find_licences(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted((w, label) for phrase, label in license_scan.KNOWN_PHRASES.items() for w in range(len(words))
                        if words[w:w + phrase.count(" ") + 1] == phrase.split())
        assert rows[i].n_words == len(words)
        assert sorted((n.word, n.label) for n in rows[i].notices if n.known) == places


def test_notices_and_tags_in_texts(spark):
    texts = [
        "GNU General Public License, version 3.",
        "x = 1 # SPDX-License-Identifier: (MIT OR GPL-2.0-only)\ny",
        "CC BY-SA 4.0 and CC BY",
        "no licence " * 1000,
        "# SPDX-License-Identifier:",
        "License-Expression = \"Apache-2.0\"",
    ]
    rows = {r.doc_id: ([n.label for n in r.notices], r.restriction) for r in license_scan.find_licences(documents(spark, texts)).collect()}
    assert rows == {0: (["gpl-3"], 0.5), 1: (["mit", "gpl-2"], 0.1), 2: (["cc-by-sa", "cc-by"], 0.5), 3: ([], 0.0), 4: ([], 0.0), 5: (["apache-2"], 0.1)}
    assert license_scan.find_licences(documents(spark, [])).count() == 0


@pytest.mark.parametrize("scale", [3, 1 << 30])
def test_cross_products_are_exact(scale):
    x = np.random.default_rng(1).integers(-scale, scale, (300, 5))
    x[:, 2] = 7
    sums, products = whitening.cross_products(x)
    exact = x.astype(object)
    assert sums.tolist() == exact.sum(axis=0).tolist()
    assert products.tolist() == (exact.T @ exact).tolist()


def test_whitened_vectors_against_plain_arithmetic(spark):
    rng = np.random.default_rng(4)
    made = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) / 4).astype(np.float32).tolist()
    made += made[:40]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    vectors = spark.createDataFrame([(i, v, "x", 1, 1) for i, v in enumerate(made + odd)], VECTORS)
    model = whitening.train(vectors)
    rows = whitening.whiten(vectors, model).collect()
    assert len(rows) == len(made) * 6

    x = np.floor(np.array(made, dtype=float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    centre = fit - fit.mean(axis=0)
    variances = np.linalg.eigvalsh(centre.T @ centre / len(fit))[::-1]
    white = np.zeros((len(made), 6))
    for r in rows:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(fit) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(variances[r.component - 1] / variances.sum())
        assert r.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], fit.sum(axis=0)))
    chosen = white[np.unique(x, axis=0, return_index=True)[1]]
    assert np.allclose(chosen.T @ chosen / len(fit), np.eye(6), atol=1e-9)
    # Whitening only turns and stretches: distances weighted by the inverse covariance stay.
    inverse = np.linalg.inv(centre.T @ centre / len(fit))
    assert np.allclose((chosen ** 2).sum(axis=1), np.einsum("ij,jk,ik->i", centre, inverse, centre))


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "x", 1, 1), (2, [1.0, 2.0], "x", 1, 1), (3, None, "x", 1, 1)], VECTORS)
    for vectors in (same, same.limit(0)):
        assert whitening.train(vectors) is None
        assert whitening.whiten(vectors, None).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 5.0, -2.0 * i], "x", 1, 1) for i in range(10)], VECTORS)
    assert {r.component for r in whitening.whiten(flat, whitening.train(flat)).collect()} == {1}


def plain_audit(rows):
    """The same audit, term by term and source by source."""
    counts, seen, result = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    for lang in seen:
        kept = {term for term, n in seen[lang].items() if n >= 10}
        sources = {s: c for (l, s), c in counts.items() if l == lang}
        total = sum(sources.values(), Counter())

        def shares(count):
            size = sum(count[t] for t in kept)
            return {t: 1 + int(Fraction(10 ** 9 * (count[t] + 2), size + 2 * len(kept))) for t in kept}

        p, whole = {s: shares(c) for s, c in sources.items()}, shares(total)
        value = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(value(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-value(p[s][t], whole[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                result |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(items, 1)}
    return result


def test_source_audit_against_plain_counts(spark):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdeéß" for b in ("x", "Y", "zz", "語")] + ["it's", "x2y", "-"]
    rows = [(" ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randint(0, 40))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", "", None]))
            for _ in range(160)]
    rows += [(None, "en", "silent"), ("", "xx", "one"), ("lonely words", "xx", "two"), *rows[:5]]
    got = [tuple(r) for r in source_audit.audit(documents(spark, *map(list, zip(*rows)))).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows)


def test_source_audit_of_ties_and_empty_tables(spark):
    texts = [prose(i, 30, ["one", "two"]) + " " + " ".join(f"t{chr(97 + k)}" for k in range(25)) for i in range(12)] + ["common"] * 12
    rows = [(t, "en", "a" if i < 12 else "b") for i, t in enumerate(texts)]
    got = {tuple(r) for r in source_audit.audit(documents(spark, *map(list, zip(*rows)))).collect()}
    assert got == plain_audit(rows)
    assert source_audit.audit(documents(spark, [])).count() == 0


def test_shares_of_large_counts():
    count, size = 9_000_000_000_000, 9_000_000_000_001_234
    assert source_audit.exact_shares(np.array([count]), np.array([size])).tolist() == [1 + 10 ** 9 * (count + 2) // size]
