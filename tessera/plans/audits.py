"""Audits over the order and document tables: what labels cover, odd orders, and invented figures."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents of each language have labels, and how many labels have lost their document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", F.lit(True).alias("_document"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic", F.lit(True).alias("_label"))
    status = F.when(F.col("_document").isNull(), "no_document").when(F.col("_label").isNull(), "unlabelled").otherwise("labelled")
    return (docs.join(labels, "doc_id", "full").groupBy(status.alias("status"), "lang")
            .agg(F.count("*").alias("doc_ids"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")))


LABEL_COVERAGE_SQL = """
SELECT CASE WHEN d.doc_id IS NULL THEN 'no_document' WHEN l.doc_id IS NULL THEN 'unlabelled' ELSE 'labelled' END AS status, lang,
       count(*)::BIGINT AS doc_ids, count(*) FILTER (quality = 1)::BIGINT AS good, count(*) FILTER (toxic = 1)::BIGINT AS toxic
FROM documents d FULL JOIN labels l ON d.doc_id = l.doc_id GROUP BY ALL
"""


def split_order_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that came from several suppliers and had a line returned, per market segment.

    An order's lines are reduced to two extremes and a flag before they meet the orders."""
    split = (read_table(spark, data_dir, "lineitem").groupBy(F.col("l_orderkey").alias("o_orderkey"))
             .agg((F.min("l_suppkey") < F.max("l_suppkey")).alias("several"), F.bool_or(F.col("l_returnflag") == "R").alias("returned"))
             .where("several AND returned"))
    customers = read_table(spark, data_dir, "customer").select(F.col("c_custkey").alias("o_custkey"), F.col("c_mktsegment").alias("segment"))
    return (read_table(spark, data_dir, "orders").join(split, "o_orderkey", "left_semi").join(customers, "o_custkey", "left")
            .groupBy("segment").agg(F.count("*").alias("orders"), F.sum(F.coalesce(F.col("o_totalprice").cast("double"), F.lit(0.0))).alias("total_price")))


SPLIT_ORDER_RETURNS_SQL = """
SELECT c_mktsegment AS segment, count(*)::BIGINT AS orders, sum(coalesce(o_totalprice::DOUBLE, 0)) AS total_price
FROM orders LEFT JOIN customer ON o_custkey = c_custkey
WHERE o_orderkey IN (SELECT l_orderkey FROM lineitem GROUP BY 1 HAVING count(DISTINCT l_suppkey) > 1 AND bool_or(l_returnflag = 'R'))
GROUP BY 1
"""


def price_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test per supplier of whether the first digits of line prices follow Benford's law.

    Each supplier is reduced to nine counts in one pass. With eight degrees of freedom the tail of the
    distribution is a short sum."""
    price = F.col("l_extendedprice").cast("double")
    digit = F.regexp_extract(F.abs(price).cast("string"), "[1-9]", 0)
    prices = read_table(spark, data_dir, "lineitem").where(price.isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf")) & (price != 0))
    counts = (prices.groupBy(F.col("l_suppkey").cast("long").alias("supplier"))
              .agg(F.count("*").alias("lines"), *[F.count_if(digit == str(d)).alias(f"d{d}") for d in range(1, 10)]))
    expected = {d: F.col("lines") * math.log10(1 + 1 / d) for d in range(1, 10)}
    statistic = sum((F.pow(F.col(f"d{d}") - e, 2) / e for d, e in expected.items()), F.lit(0.0))
    half = F.col("statistic") / 2
    tail = F.exp(-half) * sum((F.pow(half, k) / math.factorial(k) for k in range(1, 4)), F.lit(1.0))
    return counts.select("supplier", "lines", statistic.alias("statistic")).withColumn("p_value", tail)


PRICE_DIGIT_AUDIT_SQL = """
WITH p AS (SELECT l_suppkey::BIGINT AS supplier, regexp_extract(abs(l_extendedprice::DOUBLE)::VARCHAR, '[1-9]')::INT AS digit
           FROM lineitem WHERE isfinite(l_extendedprice::DOUBLE) AND l_extendedprice <> 0),
n AS (SELECT supplier, count(*) AS lines FROM p GROUP BY 1),
c AS (SELECT supplier, digit, count(*) AS observed FROM p GROUP BY ALL),
s AS (SELECT n.supplier, lines, sum((coalesce(observed, 0) - lines * log10(1 + 1 / d)) ** 2 / (lines * log10(1 + 1 / d))) AS x
      FROM n CROSS JOIN range(1, 10) r(d) LEFT JOIN c ON c.supplier IS NOT DISTINCT FROM n.supplier AND c.digit = d GROUP BY ALL)
SELECT supplier, lines::BIGINT AS lines, x AS statistic, exp(-x / 2) * (1 + x / 2 + x ** 2 / 8 + x ** 3 / 48) AS p_value FROM s
"""
