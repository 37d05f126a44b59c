"""Fingerprint links, whitening and phrases, each against a plain version over few rows."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tillroll.llm.near_duplicates import aligned_similarity, near_duplicates, shingles
from tillroll.llm.phrases import collocations
from tillroll.llm.whitening import fit_whitening, fixed_point, identity_error, leading_eigenpairs, whiten


def linked(prints: list[int]) -> dict[int, int]:
    """The smallest fingerprint that each is linked to, by comparing all pairs until nothing changes."""
    smallest = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            best = min(smallest[b] for b in prints if (a ^ b).bit_count() <= 3)
            if best < smallest[a]:
                smallest[a], changed = best, True
    return smallest


@pytest.mark.parametrize(("dimension", "spectrum"), [(40, "flat"), (150, "falling"), (3, "falling"), (30, "few")])
def test_eigenpairs_reach_double_precision(dimension, spectrum):
    rng = np.random.default_rng(1)
    values = {"flat": np.linspace(2, 1, dimension), "falling": 1 / np.arange(1, dimension + 1), "few": np.repeat([3.0, 1.0, 0.0], dimension // 3)}[spectrum]
    turn = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenpairs(lambda block: matrix @ block, dimension, 8)
    assert np.allclose(found, values[:8], atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)


def test_whitened_rows_agree_with_a_dense_solver(spark):
    rng = np.random.default_rng(2)
    entries = rng.standard_normal((400, 12)) * np.linspace(1, 3, 12)
    rows = [(i, v) for i, v in enumerate(entries.tolist())]
    rows += [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0]), (905, []), (None, [0.0] * 12)]
    table = fixed_point(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5))
    model = fit_whitening(table, 4)
    x = np.floor(1024 * np.vstack([entries, np.zeros(12)])) + 100_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert model.n == 401 and np.allclose(model.values, values[::-1][:4])
    assert model.trace == pytest.approx(values.sum())
    got = {r["vec_id"]: r["whitened"] for r in whiten(table, model).collect()}
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    signs = np.sign(expected[0] * got[0])
    assert np.allclose([got[i] for i in (*range(400), None)], expected * signs)
    assert identity_error(table, model) < 1e-10


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_rows_without_variance_have_no_components(spark, rows):
    table = fixed_point(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    model = fit_whitening(table)
    assert len(model.values) == 0 and identity_error(table, model) == 0
    assert [r["whitened"] for r in whiten(table, model).collect()] == [[]] * len(rows)


def plain_collocations(rows: list[tuple[str | None, str | None]], least: int, reported: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    total = Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = set()
    for lang, n in counts.items():
        kept = []
        for phrase, a in n.items():
            held = any(
                100 * b >= 80 * a and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
                for longer, b in n.items()
                if len(longer) > len(phrase) and b >= least
            )
            if len(phrase) > 1 and a >= least and not held:
                score, cut = min((2_000_000 * a // (n[phrase[:k]] + n[phrase[k:]]), k) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), n[phrase[:cut]], n[phrase[cut:]]))
        out |= {(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:reported], 1)}
    return out


def test_collocations_are_those_of_a_plain_count(spark):
    rng = np.random.default_rng(4)
    vocabulary = ["New", "york", "city", "hall", "the", "of", "É", "e", "x\u00a0y"]
    rows = [(" ".join(rng.choice(vocabulary, 30)).replace("hall the", "hall. the").replace("of e", "of \t e"), [None, "en", "fr"][i % 3]) for i in range(60)]
    rows += [("new york city hall " * 9, "en")] * 4 + [(None, "en"), ("", None), (" .\n, ", "fr"), ("one", "xx"), ("two words", "xx")]
    table = spark.createDataFrame([(i, *r, "extra") for i, r in enumerate(rows)], "doc_id long, text string, lang string, phrase string")
    got = {tuple(r) for r in collocations(table.repartition(4), least=5, reported=20).collect()}
    assert got == plain_collocations(rows, 5, 20)
    assert collocations(table.filter(F.lit(False))).count() == 0


def test_short_texts_that_differ_by_a_word_are_joined(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(1500):
        words = [f"w{n}" for n in rng.integers(0, 10**6, 9)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:8]))]
    classes = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert classes.where("class_id <> doc_id - doc_id % 2").count() == 0


def test_classes_are_those_of_all_pairs_on_a_crowded_template(spark):
    rng = np.random.default_rng(7)
    template, texts = [f"t{i}" for i in range(90)], []
    for _ in range(150):
        # Each page changes a few words of the template, so some pairs are alike and others just not.
        own = list(template)
        for at in rng.integers(0, 90, rng.integers(0, 4)):
            own[at] = f"x{rng.integers(0, 10**6)}"
        texts.append(" ".join(own))
    found = [shingles(t) for t in texts]
    smallest, changed = list(range(len(texts))), True
    alike = [[b for b in range(len(texts)) if aligned_similarity(found[a], found[b]) >= 0.8] for a in range(len(texts))]
    while changed:
        changed = False
        for a, near in enumerate(alike):
            best = min(smallest[b] for b in near)
            if best < smallest[a]:
                smallest[a], changed = best, True
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == dict(enumerate(smallest))
    assert 1 < len(set(smallest))
