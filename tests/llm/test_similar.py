"""Near-duplicates of texts and vectors against all pairs."""

import random
import re

import numpy as np

from tessera.llm.embeddings import near_vectors, nearest_e8
from tessera.llm.similar import similar_documents


def _components(keys, linked):
    group = {k: k for k in keys}
    for a in keys:
        for b in keys:
            if a < b and group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_documents_match_all_pairs(spark):
    draw, texts = random.Random(2), {}
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=60)
    for _ in range(25):
        text = draw.choices(words, k=draw.choice([3, 8, 30, 90]))
        text = text + passage if draw.random() < 0.5 else text
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(text)
            for _ in range(draw.choice([0, 0, 1, 2])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts[len(texts)] = " ".join(copy)
    texts |= {1000: None, 1001: "", 1002: " \n", 1003: "A b", 1004: "a\tB", 1005: "a b c"}
    sets = {k: _shingles(t) for k, t in texts.items()}
    want = _components(list(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0)
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, size int").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    assert got == {k: (len(sets[k]), want[k]) for k in texts}
    assert similar_documents(docs.limit(0)).count() == 0
    repeated = similar_documents(docs.where("doc_id = 1003").union(docs.where("doc_id in (1003, 1004)"))).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in repeated) == [(1003, 1003), (1003, 1003), (1004, 1003)]


def test_nearest_lattice_point():
    points = np.random.default_rng(1).normal(size=(500, 8)) * 2
    near = nearest_e8(points)
    assert ((2 * near) % 2 == (2 * near[:, :1]) % 2).all() and (near.sum(1) % 2 == 0).all()
    assert (((points - near) ** 2).sum(1) <= 1 + 1e-9).all()  # the lattice covers space with balls of radius 1


def test_vectors_match_all_pairs(spark):
    random_ = np.random.default_rng(3)
    rows = []
    for label in (1, 2):
        for _ in range(40):
            centre = random_.normal(size=24)
            rows += [(len(rows) + i, (centre + random_.normal(size=24) * random_.choice([0, 0.05, 0.3])).tolist(), label) for i in range(4)]
    keys, unit = [r[0] for r in rows], {k: np.array(v) / np.linalg.norm(v) for k, v, _ in rows}
    label = {r[0]: r[2] for r in rows}
    linked = lambda a, b: label[a] == label[b] and unit[a] @ unit[b] >= 0.93
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, rows[0][1], None), (904, [None] * 24, 1), (905, [], 1), (906, [1.0], 1)]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(vectors).collect()}
    assert all(got[k] == (0, k) for k, _, _ in odd)
    want = {k: sum(linked(k, o) for o in keys if o != k) for k in keys}
    assert all(got[k][0] <= want[k] for k in keys) and sum(got[k][0] for k in keys) >= 0.95 * sum(want.values())
    group = _components(keys, linked)
    assert sum(got[k][1] == group[k] for k in keys) >= 0.95 * len(keys)
    assert near_vectors(vectors.limit(0)).count() == 0
