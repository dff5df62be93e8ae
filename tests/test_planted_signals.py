"""Learners must find a signal that the test puts into made-up tables; metrics must equal plain computations."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tessera.ml import evaluation, features, vectors
from tests.oracle import duck_for


@pytest.fixture
def tables_with(sf0001, tmp_path):
    """A data folder in which one table is replaced by the given columns."""
    def make(name: str, columns: dict) -> str:
        for file in os.listdir(sf0001):
            if file != f"{name}.parquet":
                os.symlink(os.path.join(sf0001, file), tmp_path / file)
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
        return str(tmp_path)
    return make


def lines(n: int, **columns) -> dict:
    draw = np.random.default_rng(2)
    return {"l_orderkey": np.arange(n), "l_linenumber": draw.integers(1, 5, n).astype("int32"), "l_quantity": draw.integers(1, 51, n).astype(float),
            "l_discount": draw.integers(0, 4, n) / 100, "l_tax": draw.integers(0, 4, n) / 100, "l_extendedprice": np.ones(n),
            "l_returnflag": ["N"] * n} | columns


def test_features_that_decide_are_selected(spark, tables_with):
    table = lines(3000)
    table["l_returnflag"] = ["AR"[int(round(100 * (d + t))) % 7 > 2] for d, t in zip(table["l_discount"], table["l_tax"])]
    found = features.select_features(spark, tables_with("lineitem", table)).collect()
    assert {r["feature"] for r in found} == {"l_discount", "l_tax"}


def test_trees_classify_by_the_deciding_feature(spark, tables_with):
    draw = random.Random(3)
    text = [f"{i % 3} {i % 3 + 1}:2 {draw.randint(5, 60)}:{draw.random():.2f} {draw.randint(61, 120)}:{draw.random():.2f}" for i in range(900)]
    for r in vectors.tree_classifiers(spark, tables_with("libsvm_lines", {"line": text})).collect():
        assert r["test_rows"] > 100 and r["accuracy"] > 0.95, r["model"]


def test_normality_test_equals_its_definition(spark, sf001):
    values = np.sort([v for v, in duck_for(sf001).sql("SELECT value FROM events WHERE value IS NOT NULL").fetchall()])
    below = np.array([0.5 * (1 + math.erf((v - values.mean()) / values.std(ddof=1) / math.sqrt(2))) for v in values])
    n = len(values)
    want = max((np.arange(1, n + 1) / n - below).max(), (below - np.arange(n) / n).max())
    assert evaluation.ks_test(spark, sf001).first()["statistic"] == pytest.approx(want, abs=1e-9)


def test_multilabel_metrics_equal_plain_sets(spark, sf001):
    rows = duck_for(sf001).sql("SELECT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL").fetchall()
    first, last = duck_for(sf001).sql("SELECT min(ts), max(ts) FROM events").fetchall()[0]
    halves = defaultdict(lambda: (set(), set()))
    for user, ts, kind in rows:
        halves[user][ts >= first + (last - first) / 2].add(kind)
    both = [(p, y) for p, y in halves.values() if p and y]
    got = evaluation.multilabel_metrics(spark, sf001).first()
    assert got["users"] == len(both)
    assert got["precision"] == pytest.approx(np.mean([len(p & y) / len(p) for p, y in both]))
    assert got["recall"] == pytest.approx(np.mean([len(p & y) / len(y) for p, y in both]))
    assert got["hamming_loss"] == pytest.approx(np.mean([len(p ^ y) for p, y in both]) / len({k for _, _, k in rows}))


def test_term_counts_move_their_rows_once(spark, tables_with):
    data = tables_with("documents", {"doc_id": [1, 2, 2, None, None, 3, 4], "text": ["b a B", "a c", "c c", "d", "D e", None, " "]})
    counts = features.count_vectorize(spark, data)
    got = {(r["doc_id"], r["term"]): r["count"] for r in counts.collect()}
    assert got == {(1, "a"): 1, (2, "a"): 1}  # c and d are in one document each, which has two rows
    assert "ReusedExchange" in counts._jdf.queryExecution().executedPlan().toString()
