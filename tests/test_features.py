import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF, StopWordsRemover

from tessera.ml import features as f
from tests.oracle import assert_same, duck_for

EXACT = [(f.label_index, f.LABEL_INDEX_SQL), (f.ngrams, f.NGRAMS_SQL), (f.assemble_and_slice, f.ASSEMBLE_AND_SLICE_SQL),
         (f.impute, f.IMPUTE_SQL), (f.binarize_and_bucketize, f.BINARIZE_AND_BUCKETIZE_SQL),
         (f.feature_crosses, f.FEATURE_CROSSES_SQL), (f.count_vectorize, f.COUNT_VECTORIZE_SQL)]


@pytest.mark.parametrize("fn,sql", EXACT, ids=[x.__name__ for x, _ in EXACT])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck_for(sf001), sql)


def _emb(d):
    return np.array([r[0] for r in duck_for(d).sql("SELECT embedding FROM embeddings ORDER BY vec_id").fetchall()],
                    dtype=float)


def _texts(d):
    return {i: (t or "").lower() for i, t in duck_for(d).sql("SELECT doc_id, text FROM documents").fetchall()}


def test_tokens(spark, sf001):
    texts, stop = _texts(sf001), set(StopWordsRemover.loadDefaultStopWords("english"))
    kept = {r["doc_id"]: r["kept"] for r in f.remove_stop_words(spark, sf001).collect()}
    rows = f.tokenize(spark, sf001).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows:
        assert r["words"] == re.findall(r"[a-z0-9_]+", texts[r["doc_id"]])
        assert [w for w in r["ws"] if w] == re.findall(r"[^ \t\n\v\f\r]+", texts[r["doc_id"]])
        assert kept[r["doc_id"]] == [w for w in r["ws"] if w not in stop]


def _vectors(rows):
    return {r["doc_id"]: dict(zip(r["indices"], r["values"], strict=True)) for r in rows}


def test_hashed_terms_and_their_weights(spark, sf0001):
    texts, tf = _texts(sf0001), HashingTF(numFeatures=1000)
    bucket = {w: tf.indexOf(w) for w in sorted({w for t in texts.values() for w in t.split()})[:300]}
    got = _vectors(f.hashing_tf(spark, sf0001).collect())
    for i, text in texts.items():
        assert sum(got[i].values()) == len(text.split())
        for w in set(text.split()) & set(bucket):
            assert got[i][bucket[w]] >= text.split().count(w)
    counts = _vectors(f.hashing_tf(spark, sf0001, features=1 << 16).collect())
    docs = Counter(b for c in counts.values() for b in c)
    for i, weights in _vectors(f.tf_idf(spark, sf0001).collect()).items():
        for b, n in counts[i].items():
            want = n * math.log((len(texts) + 1) / (docs[b] + 1)) if docs[b] >= 2 else 0.0
            assert math.isclose(weights.get(b, 0.0), want, rel_tol=1e-9, abs_tol=1e-12)


def test_transformer_laws(spark, sf001):
    cats = {r["feature"]: r for r in f.vector_index(spark, sf001).collect()}
    assert cats["l_linenumber"]["categorical"] is (cats["l_linenumber"]["categories"] > 0)
    n = duck_for(sf001).sql("SELECT count(DISTINCT c_nationkey) FROM customer").fetchall()[0][0]
    assert {r["width"] for r in f.one_hot(spark, sf001).collect()} == {n - 1}
    q = [r["bin"] for r in f.quantile_bins(spark, sf001).collect()]
    counts = np.bincount(np.array(q, dtype=int))
    assert len(counts) == 4 and counts.min() > 0.2 * len(q)
    balances = dict(duck_for(sf001).sql("SELECT c_custkey, c_acctbal FROM customer WHERE c_acctbal <> 0").fetchall())
    for r in f.feature_hash(spark, sf001).collect():  # the balance, and 1 for each category
        assert len(r["indices"]) <= 3
        if r["c_custkey"] in balances and len(r["indices"]) == 3:
            assert math.isclose(sum(r["values"]), balances[r["c_custkey"]] + 2, abs_tol=1e-6)
    assert len(f.select_features(spark, sf001).collect()) == 2
    lines = set(duck_for(sf001).sql("SELECT l_orderkey, l_linenumber, l_quantity FROM lineitem").fetchall())
    for r in f.formula_features(spark, sf001).collect():
        assert (r["l_orderkey"], r["l_linenumber"], r["features"][0]) in lines
        assert math.isclose(r["unit_price"] * r["features"][0], r["y"]) and sorted(r["features"][1:]) in ([0, 0], [0, 1])


def test_vector_transforms_against_numpy(spark, sf001):
    x = _emb(sf001)
    got = {r["vec_id"]: r for r in f.scale_features(spark, sf001).collect()}
    ids = [r[0] for r in duck_for(sf001).sql("SELECT vec_id FROM embeddings ORDER BY vec_id").fetchall()]
    low, high = x.min(0), x.max(0)
    want = {"std": (x - x.mean(0)) / x.std(0, ddof=1), "minmax": (x - low) / (high - low), "maxabs": x / np.abs(x).max(0)}
    for name, values in want.items():
        assert np.allclose([got[i][name] for i in ids], values, rtol=1e-5, atol=1e-6)
    norm = {r["vec_id"]: r for r in f.normalize_and_weight(spark, sf001).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert np.allclose([norm[i]["unit"] for i in ids], unit)
    assert np.allclose([norm[i]["weighted"] for i in ids], unit * np.tile([2, 0.5], 32))
    s = [r["singular_value"] for r in f.svd(spark, sf001).orderBy("component").collect()]
    assert np.allclose(s, np.linalg.svd(x, compute_uv=False)[:3], rtol=1e-6)
    d = {r["vec_id"]: r for r in f.dct_features(spark, sf001).collect()}
    n = np.arange(64)
    basis = np.sqrt(2 / 64) * np.cos(np.pi * np.outer(2 * n + 1, n) / 128)
    basis[:, 0] /= math.sqrt(2)
    assert np.allclose([d[i]["dct"] for i in ids], x @ basis, atol=1e-5)
