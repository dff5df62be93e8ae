"""Quality votes, whitened embeddings and the Merkle manifest on small made-up rows."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm.manifest import digest, fold, merkle_proofs, sweep_down, sweep_up
from tessera.llm.quality import count_terms, fit_quality, latent_axes, score_quality, word_shapes
from tessera.llm.whitening import bit_planes, cross_products, fit_whitening, whiten_vectors


def test_word_shapes():
    texts = pa.array(["Hello, WORLD!! 42", None, "", "ééa\n\tb"])
    assert word_shapes(texts).to_pylist() == ["Aa, A! 0", "", "", "a a"]
    assert word_shapes(texts.slice(3)).to_pylist() == ["a a"]


def test_terms_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["a b a b", None, "b b b " * 50_000, "", "one Two"]
    together = count_terms(pa.array(texts))
    assert all((count_terms(pa.array([t], pa.string()))[0] == row).all() for t, row in zip(texts, together, strict=True))
    assert together[0][:4].tolist() == [0, 2, 0, 0]


def test_latent_axes_are_the_leading_singular_vectors():
    rows = np.random.default_rng(1).normal(size=(40, 3)) @ np.random.default_rng(2).normal(size=(3, 100))
    axes = latent_axes(rows.astype(np.float32))
    assert np.allclose(rows @ axes @ axes.T, rows, atol=1e-3)


def test_quality_is_learned(spark):
    """Held-out texts of invented words: junk repeats a word or shouts, good text does neither."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(2000)]
    rows = []
    for i in range(900):
        own = draw.choices(words, k=40)
        if i % 3 == 0:
            own = [w for w in own[:4] for _ in range(10)] if i % 2 else [w.upper() + "!!" for w in own]
        rows.append((i, " ".join(own), int(i % 3 != 0), "extra"))
    docs = spark.createDataFrame([*rows, (1000, None, 1, "x"), (1001, "", 1, "x"), (None, rows[0][1], 0, "x"), (5, rows[5][1], 1, "x")], "doc_id long, text string, label int, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q, _ in rows if i % 2 == i % 5 % 2] + [(None, 1), (3, None), (7, 5)], "doc_id long, quality int")
    got = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(got) == docs.count()
    score = {r["doc_id"]: r["score"] for r in got}
    assert all((score[i] >= 0.7) == bool(q) for i, _, q, _ in rows)
    assert score[None] == pytest.approx(score[0], abs=1e-6)
    assert 0.5 < score[1000] == score[1001] < 0.8  # the share of good labels
    unlabelled = score_quality(docs, fit_quality(docs, labels.limit(0)))
    assert unlabelled.select("score").distinct().collect()[0][0] == 0.5
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0


@pytest.mark.parametrize("width", [1, 8, 40])
def test_cross_products_are_exact(width):
    values = np.random.default_rng(width).integers(0, 1 << width, (131, 5))
    exact = values.astype(object)
    assert (cross_products(bit_planes(values, width), object) == exact.T @ exact).all()


def test_whitening_equals_a_direct_computation(spark):
    rng = np.random.default_rng(7)
    data = (rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4))).round(3)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(300, data[0].tolist(), "x")] * 500  # copies count once
    bad = [(901, None, "x"), (902, [1.0, None, 0.0, 0.0], "x"), (903, [float("nan")] * 4, "x"), (904, [float("inf"), 0.0, 0.0, 0.0], "x"), (905, [], "x")]
    other = [(950, [1.0, 2.0], "x"), (951, [1.0, 2.0], "x")]  # equal vectors have no component
    vectors = spark.createDataFrame(rows + bad + other, "vec_id long, embedding array<double>, length string")
    models = fit_whitening(vectors, components=3)
    got = {r["vec_id"]: r for r in whiten_vectors(vectors, models).collect()}
    assert set(got) == {*range(301), 950, 951} and got[950]["whitened"] == [] and got[950]["deviation"] == 0
    x = np.floor(64 * data).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - total / n) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    for i in range(300):
        assert got[i]["deviation"] == ((n * x[i] - total) ** 2).sum()
        assert np.allclose(np.abs(got[i]["whitened"]), np.abs(want[i]), atol=1e-7)
    assert models[4].n == n and np.allclose(models[4].explained, values[::-1][:3] / values.sum()) and models[4].identity_error < 1e-9
    assert fit_whitening(vectors.limit(0)) == {}


def test_whitening_of_huge_entries(spark):
    vectors = spark.createDataFrame([(i, [1e300 if i == 0 else float(i), float(i * i % 7)]) for i in range(20)], "vec_id long, embedding array<double>")
    rows = {r["vec_id"]: r for r in whiten_vectors(vectors, fit_whitening(vectors)).collect()}
    assert len(rows) == 20 and rows[0]["deviation"] is None and abs(rows[0]["whitened"][0]) > 4


def joined(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def plain_tree(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def test_sweeps():
    digests = [str(i) for i in range(70)]
    tree = sweep_up(digests, 3)
    assert tree == plain_tree(digests)
    for own, path in zip(digests, sweep_down(tree, [("x", "")]), strict=True):
        assert len(path) == 4 and path[-1] == ("x", "")
        for before, after in path[:-1]:
            own = joined(before, own, after)
        assert own == tree[-1][0]


def test_digest_counts_bytes(spark):
    row = spark.createDataFrame([(7, "é", None)], "a int, b string, c string").select(digest("a", "b", "c")).first()
    assert row[0] == joined("1:7", "2:é", "-")


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i, name, joined(str(i), str(name)), "own") for name, size in (("de", 1), (None, 9), ("en", 1100), ("", 64)) for i in range(size)]
    rows += [(3, "en", joined("3", "en"), "own"), (None, "en", joined("none"), "own"), (None, "en", joined("nothing"), "own")]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "id long, lang string, leaf string, root string")
    got = merkle_proofs(table, "lang", "id", "leaf").withColumn("folded", fold(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == len(rows) and {"id", "lang", "leaf", "subroot", "root", "path", "folded"} == set(got[0].asDict())
    trees = {}
    for i, name, leaf, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(name, []).append(leaf)
    subroots = {name: plain_tree(leaves)[-1][0] for name, leaves in trees.items()}
    root = plain_tree([subroots[name] for name in (None, "", "de", "en")])[-1][0]
    assert all(r["subroot"] == subroots[r["lang"]] and r["root"] == root == r["folded"] for r in got)
    assert merkle_proofs(table.limit(0), "lang", "id", "leaf").count() == 0
