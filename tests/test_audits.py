import json

import pytest

from tessera.functions.distributions import chi2_sf
from tessera.ml import text
from tessera.plans import audits
from tessera.plans.imports import flatten_orders, profile_csv
from tests.oracle import assert_same, duck_for


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(audits.label_coverage, audits.LABEL_COVERAGE_SQL), (audits.split_order_returns, audits.SPLIT_ORDER_RETURNS_SQL),
                                      (audits.price_digit_audit, audits.PRICE_DIGIT_AUDIT_SQL)])
def test_against_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)


def test_tail_of_the_digit_test(spark, sf0001):
    for r in audits.price_digit_audit(spark, sf0001).collect():
        assert r["p_value"] == pytest.approx(chi2_sf(r["statistic"], 8), abs=1e-9)


def test_csv_types_are_found(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,x,t,b,s,none,w\n1,1.5,2024-01-02,true,"a, ""b""\nc",?,1\n?,NaN,2024-01-02,false,?,?,x\n3,2,?,?," ",?,2\n')
    got = {r["name"]: tuple(r)[2:5] for r in profile_csv(spark, str(tmp_path)).collect()}
    assert got == {"n": ("whole", 2, 1), "x": ("fraction", 3, 0), "t": ("time", 2, 1), "b": ("boolean", 2, 1), "s": ("text", 2, 1),
                   "none": ("text", 0, 3), "w": ("text", 3, 0)}


def test_nested_documents(spark, tmp_path):
    documents = [{"order": {"key": 1, "priority": " A\"é"}, "lines": [{"part": 5, "price": 2}, {}]}, {"order": {"key": 2}}]
    (tmp_path / "a.json").write_text("\n".join(json.dumps(d) for d in documents))
    rows = [tuple(r) for r in flatten_orders(spark, str(tmp_path)).orderBy("order_key", "part").collect()]
    assert rows == [(1, None, ' A"é', None, None, None), (1, None, ' A"é', 5, None, 2.0), (2, None, None, None, None, None)]


def test_roc_curve(spark, sf001):
    rows = sorted(text.classifier_roc_threshold(spark, sf001).collect(), key=lambda r: r["threshold"])
    positives, negatives = sum(r["positives"] for r in rows), sum(r["negatives"] for r in rows)
    left, area, last = [positives, negatives], 0.0, None
    for r in rows:
        assert (r["true_positive_rate"], r["false_positive_rate"]) == pytest.approx((left[0] / positives, left[1] / negatives))
        assert r["f1"] == pytest.approx(2 * left[0] / (sum(left) + positives))
        left = [left[0] - r["positives"], left[1] - r["negatives"]]
        area += r["negatives"] * (left[0] + r["positives"] / 2) / positives / negatives
    assert area > 0.8 and [r["f1"] for r in rows if r["best"]] == [max(r["f1"] for r in rows)]
