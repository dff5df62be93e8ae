"""Physical-plan checks: pushdown and pruning reach the scan, hot paths stay JVM-side,
and no accidental cartesian products."""

from pyspark.sql import functions as F

from tessera.plans import orders, relational, scores, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_totals_prunes_and_stays_jvm(spark, sf001):
    df = orders.order_totals(orders._orders(spark, sf001))
    plan = _plan(df)
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan


def test_key_range_filter_pushed(spark, sf001):
    plan = _plan(relational.key_range_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(o_orderdate), GreaterThanOrEqual(o_orderdate," in plan


def test_no_single_partition_window_for_ranks(spark, sf001):
    plan = _plan(scores.score_rank_window(spark, sf001))
    assert "SinglePartition" not in plan
    plan = _plan(orders.order_running_totals(spark, sf001))
    assert "SinglePartition" not in plan


def test_word_count_partial_aggregation(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    plan = _plan(text.token_counts(lines, text.split_on(F.col("line"))))
    assert plan.count("HashAggregate") >= 2
