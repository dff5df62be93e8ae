import math

import numpy as np
from pyspark.sql import functions as F

from tessera.ml import text as mltext, vectors
from tests.oracle import assert_same, duck_for


def test_text_classifier_laws(spark, sf001):
    out = mltext.text_classifier(spark, sf001).collect()
    want_ids = {r[0] for r in duck_for(sf001).sql(
        "SELECT DISTINCT id FROM labelled_docs WHERE label IS NULL AND text IS NOT NULL").fetchall()}
    assert {r["id"] for r in out} == want_ids
    assert all((r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in out)
    docs = mltext.labelled_docs(spark, sf001)
    model = mltext.classifier_pipeline().fit(mltext.training_rows(docs))
    acc = model.transform(mltext.training_rows(docs)).agg(F.avg((F.col("prediction") == F.col("label")).cast("double")))
    assert acc.collect()[0][0] >= 0.8


def test_tuned_grid(spark, sf001):
    rows = mltext.text_classifier_tuned(spark, sf001).collect()
    assert {(r["num_features"], r["reg_param"]) for r in rows} == {(100, 0.1), (100, 0.01), (1000, 0.1), (1000, 0.01)}
    assert sum(r["best"] for r in rows) == 1
    best = max(rows, key=lambda r: r["avg_auc"])
    assert best["best"]


def test_naive_bayes_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(mltext.naive_bayes_docs(spark, d), duck_for(d), mltext.NAIVE_BAYES_DOCS_SQL)


def test_vector_statistics(spark, sf001):
    assert_same(vectors.vector_statistics(spark, sf001), duck_for(sf001), vectors.VECTOR_STATISTICS_SQL, rel=1e-7)


def _dense(d):
    rows = []
    for (line,) in duck_for(d).sql("SELECT line FROM libsvm_lines").fetchall():
        t = line.split()
        if not t:
            continue
        v = np.zeros(120)
        for x in t[1:]:
            if ":" in x:
                i, val = x.split(":")
                v[int(i) - 1] = float(val)
        rows.append((float(t[0]), v))
    return rows


def test_pca_against_numpy(spark, sf001):
    x = np.array([v for _, v in _dense(sf001)])
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:3]
    got = {r["component"]: r for r in vectors.pca_vectors(spark, sf001).collect()}
    for j, idx in enumerate(order, start=1):
        want = vecs[:, idx]
        want = want if want[np.argmax(np.abs(want))] > 0 else -want
        assert np.allclose(np.array(got[j]["loadings"]), want, atol=1e-6)
        assert math.isclose(got[j]["explained_variance"], vals[idx] / vals.sum(), rel_tol=1e-6)


def test_logistic_coefficients_reproduce_predictions(spark, sf001):
    coef = vectors.logistic_regression_vectors(spark, sf001).collect()
    w = np.zeros((3, 121))
    for r in coef:
        w[r["class_label"], r["feature"]] = r["coefficient"]
    data = _dense(sf001)
    x = np.array([np.concatenate([[1.0], v]) for _, v in data])
    pred = np.argmax(x @ w.T, axis=1)
    from pyspark.ml.classification import LogisticRegression
    model = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, family="multinomial").fit(
        vectors.vectors(spark, sf001))
    spark_pred = [int(r["prediction"]) for r in model.transform(vectors.vectors(spark, sf001)).collect()]
    assert sorted(pred.tolist()) == sorted(spark_pred)


def test_kmeans_laws(spark, sf001):
    rows = vectors.kmeans_vectors(spark, sf001).collect()
    n = duck_for(sf001).sql("SELECT count(*) FROM libsvm_lines").fetchall()[0][0]
    assert sorted(r["line_no"] for r in rows) == list(range(1, n + 1))
    assert {r["cluster"] for r in rows} <= {0, 1}
    assert all(r["distance"] >= 0 for r in rows)


def test_tree_classifiers(spark, sf001):
    rows = {r["model"]: r for r in vectors.tree_classifiers(spark, sf001).collect()}
    assert set(rows) == {"tree", "forest", "boosted"}
    for r in rows.values():
        assert 0 <= r["accuracy"] <= 1 and math.isclose(r["accuracy"] + r["test_error"], 1.0)
        assert r["test_rows"] > 0


def test_lda_and_word2vec(spark, sf001):
    lda = mltext.lda_topics(spark, sf001).collect()
    files = {r[0] for r in duck_for(sf001).sql("SELECT DISTINCT file FROM text_lines").fetchall()}
    assert {r["file"] for r in lda} == files
    assert all(len(r["top_terms"]) == 3 for r in lda)
    for f in files:
        assert math.isclose(sum(r["weight"] for r in lda if r["file"] == f), 1.0, rel_tol=1e-6)
    syn = mltext.word2vec_synonyms(spark, sf001).collect()
    assert [r["rank"] for r in syn] == [1, 2, 3, 4, 5]
    assert all(r["word"] != "lorv" for r in syn)


def test_stream_kmeans(spark, sf001):
    rows = vectors.stream_kmeans_vectors(spark, sf001).collect()
    assert {r["cluster"] for r in rows} == {0, 1}
    assert all(len(r["centre"]) == 120 for r in rows)


def test_word_vectors_are_learned_on_every_core(spark, sf001, monkeypatch):
    asked, learner = {}, mltext.Word2Vec

    def noted(**settings):
        asked.update(settings)
        return learner(**settings)

    monkeypatch.setattr(mltext, "Word2Vec", noted)
    assert len(mltext.word2vec_synonyms(spark, sf001).collect()) == 5
    assert asked["numPartitions"] == spark.sparkContext.defaultParallelism
