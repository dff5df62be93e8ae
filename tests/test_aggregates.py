import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.lines import libsvm_vectors
from tessera.operators.aggregates import Median, aggregate_by_key, partial_states


class Range:
    """Largest less smallest value."""

    def start(self, values):
        return np.array([values.min(), values.max()]) if len(values) else np.array([np.inf, -np.inf])

    def merge(self, one, other):
        return np.array([min(one[0], other[0]), max(one[1], other[1])])

    def finish(self, state):
        return float(state[1] - state[0]) if state[1] >= state[0] else None


@pytest.mark.parametrize("aggregate, plain", [(Median(), statistics.median), (Range(), lambda v: max(v) - min(v))])
def test_equals_plain_python(spark, aggregate, plain):
    draw = random.Random(1)
    rows = [(draw.choice([None, "", "a", "b", "ü"]), draw.choice([None, float("nan"), 1.5, 2.0, 7.0, -3.0])) for _ in range(400)] + [("empty", None)]
    groups = {}
    for key, value in rows:
        groups.setdefault(key, []).extend([value] if value is not None and value == value else [])
    frame = spark.createDataFrame(rows, "key string, value double").repartition(7)
    got = {r["key"]: r["result"] for r in aggregate_by_key(frame, "key", "value", aggregate, "result").collect()}
    assert got == {k: plain(v) if v else None for k, v in groups.items()}
    assert aggregate_by_key(frame.limit(0), "key", "value", aggregate, "result").count() == 0


def test_a_hot_key_sends_one_state_for_each_task(spark):
    rows = spark.range(200_000, numPartitions=5).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key"), (F.col("id") % 10).alias("value"))
    assert partial_states(rows, "key", "value", Median()).where("key = 0").count() == 5
    few = partial_states(rows, "key", "value", Median(), held=1000)  # memory for few keys: more states, equal results
    assert 5 < few.where("key = 0").count() < 100
    assert aggregate_by_key(rows, "key", "value", Median(), "m").where("key = 0").first()["m"] == 4.0


def test_vectors_of_sparse_lines(spark):
    lines = spark.createDataFrame([("1 1:2.5 3:1 5:-4",), ("0",), (" 2  5:7 9:1 ",), ("",)], "line string")
    got = {r["label"]: r["features"].toArray().tolist() for r in libsvm_vectors(lines, 5).collect()}
    assert got == {1.0: [2.5, 0, 1, 0, -4], 0.0: [0] * 5, 2.0: [0, 0, 0, 0, 7]}
