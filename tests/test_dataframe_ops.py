import pytest
from pyspark.sql import functions as F

from tessera.plans import dataframe_ops as d
from tests.oracle import assert_same, duck_for

CASES = [
    (d.add_row_id, d.ADD_ROW_ID_SQL), (d.sort_rows, d.SORT_ROWS_SQL), (d.zip_rows, d.ZIP_ROWS_SQL),
    (d.join_skewed, d.JOIN_SKEWED_SQL), (d.sliding_blocks, d.SLIDING_BLOCKS_SQL),
    (d.observed_metrics, d.OBSERVED_METRICS_SQL), (d.cache_reuse, d.CACHE_REUSE_SQL),
    (d.null_handling, d.NULL_HANDLING_SQL), (d.custom_aggregate, d.CUSTOM_AGGREGATE_SQL),
    (d.partition_transform, d.PARTITION_TRANSFORM_SQL), (d.inline_table, d.INLINE_TABLE_SQL),
    (d.delimited_to_table, d.DELIMITED_TO_TABLE_SQL), (d.range_scan, d.RANGE_SCAN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck_for(sf001), sql)


def test_split_and_samples(spark, sf001):
    n = duck_for(sf001).sql("SELECT count(*) FROM orders").fetchall()[0][0]
    parts = {r["part"]: r["orders"] for r in d.random_split(spark, sf001).collect()}
    assert sum(parts.values()) == n and 0.6 * n < parts["train"] < 0.8 * n
    assert parts == {r["part"]: r["orders"] for r in d.random_split(spark, sf001).collect()}
    s = d.sample_rows(spark, sf001)
    assert s.where("kind = 'fixed'").count() == 100
    b = d.sample_bucket(spark, sf001).count()
    assert 0.15 * n < b < 0.35 * n


def test_sort_within_partitions(spark, sf001):
    rows = d.sort_within_partitions(spark, sf001).collect()
    where = {}
    for r in rows:
        where.setdefault(r["user_id"], set()).add(r["part"])
    assert all(len(p) == 1 for p in where.values())


def test_column_helpers(spark, sf001):
    rows = d.column_helpers(spark, sf001).collect()
    for r in rows[:200]:
        words = r["type_words"].split(",")
        assert len(words) == len(set(words))
