import random

import pytest
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import functions as F
from tessera.operators.sequences import frequent_sequences


def by_lists(events, keys, order, item, support, length):
    """The same patterns from Spark's own learner, which wants each sequence as one list."""
    lists = (events.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*order, item))).alias("s"))
             .select(F.transform("s", lambda x: F.array(x[item])).alias("sequence")))
    found = PrefixSpan(minSupport=support, maxPatternLength=length).findFrequentSequentialPatterns(lists)
    return {(tuple(step[0] for step in r["sequence"]), r["freq"]) for r in found.collect()}


@pytest.mark.parametrize("slice_rows", [3, 1 << 16])
def test_equals_patterns_of_whole_lists(spark, slice_rows):
    draw = random.Random(3)
    rows = [(draw.choice([None, *range(12)]), draw.choice([None, *range(20)]), draw.choice("abc")) for _ in range(150)]
    events = spark.createDataFrame(rows + rows[:30], "who int, at int, what string")
    got = frequent_sequences(events, ["who"], ["at"], "what", 0.5, 4, slice_rows)
    assert {(tuple(r["pattern"]), r["freq"]) for r in got.collect()} == by_lists(events, ["who"], ["at"], "what", 0.5, 4)


def test_one_long_sequence(spark):
    events = spark.range(200_000).select(F.lit(1).alias("who"), "id", F.when(F.col("id") == 199_999, "last").otherwise("x").alias("what"))
    got = {tuple(r["pattern"]) for r in frequent_sequences(events, ["who"], ["id"], "what", 1.0, 2, 1000).collect()}
    assert got == {("x",), ("last",), ("x", "x"), ("x", "last")}


def test_missing_items_and_no_rows(spark):
    events = spark.createDataFrame([(1, 1, "a"), (2, 1, None)], "who int, at int, what string")
    assert [tuple(r) for r in frequent_sequences(events, ["who"], ["at"], "what", 0.5).collect()] == [(["a"], 1)]
    assert frequent_sequences(events, ["who"], ["at"], "what", 1.0).count() == 0
    assert frequent_sequences(events.where("who > 5"), ["who"], ["at"], "what").count() == 0
