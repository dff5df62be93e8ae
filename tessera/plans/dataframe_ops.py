"""DataFrame operators on the shared tables that are not single SQL statements: row ids
and positional pairing, salted skew joins, sliding blocks, partition layouts, observed
metrics, reuse of a cached result, sampling and splitting, missing values, column
helpers, a custom grouped aggregate and per-batch Python transforms."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import joins, rowid, sampling
from ..operators.aggregates import Median, aggregate_by_key
from ..session import prepare
from .relational import views


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    views(spark, data_dir)
    return spark.table(name)


def add_row_id(spark, data_dir):
    """Customers numbered 1..n in key order (consecutive, no gaps, 64-bit)."""
    c = _t(spark, data_dir, "customer").select("c_custkey", "c_name")
    return rowid.add_row_id(c, [F.col("c_custkey")]).select("row_id", "c_custkey", "c_name")


ADD_ROW_ID_SQL = "SELECT row_number() OVER (ORDER BY c_custkey) AS row_id, c_custkey, c_name FROM customer"


def sort_rows(spark, data_dir):
    """Customers in (segment ascending, balance descending with nulls first, key) order,
    with their position: a range-partitioned sort plus per-partition offsets."""
    c = _t(spark, data_dir, "customer").select("c_custkey", "c_mktsegment", "c_acctbal", "c_name")
    order = [F.col("c_mktsegment").asc(), F.col("c_acctbal").desc_nulls_first(), F.col("c_custkey").asc(),
             F.col("c_name").asc()]
    return rowid.add_row_id(c, order, name="position").drop("c_name")


SORT_ROWS_SQL = """
SELECT c_custkey, c_mktsegment, c_acctbal,
       row_number() OVER (ORDER BY c_mktsegment ASC NULLS FIRST, c_acctbal DESC NULLS FIRST, c_custkey NULLS FIRST,
                                   c_name NULLS FIRST) AS position
FROM customer
"""


def zip_rows(spark, data_dir):
    """The i-th customer (by key) paired with the i-th supplier (by key)."""
    c = _t(spark, data_dir, "customer").select("c_custkey", "c_name")
    s = _t(spark, data_dir, "supplier").select("s_suppkey", "s_name")
    return joins.zip_rows(c, s, [F.col("c_custkey")], [F.col("s_suppkey")])


ZIP_ROWS_SQL = """
SELECT c_custkey, c_name, s_suppkey, s_name FROM
  (SELECT c_custkey, c_name, row_number() OVER (ORDER BY c_custkey) AS i FROM customer) c
  JOIN (SELECT s_suppkey, s_name, row_number() OVER (ORDER BY s_suppkey) AS i FROM supplier) s USING (i)
"""


def join_skewed(spark, data_dir):
    """Events joined to their customer's segment with hot users salted over 16 tasks;
    events per (type, segment)."""
    e = _t(spark, data_dir, "events").select(F.col("user_id").alias("k"), "event_type")
    c = _t(spark, data_dir, "customer").select(F.col("c_custkey").alias("k"), "c_mktsegment")
    j = joins.salted_join(e, c, "k", salts=16)
    return j.groupBy("event_type", "c_mktsegment").agg(F.count(F.lit(1)).alias("events"))


JOIN_SKEWED_SQL = """
SELECT event_type, c_mktsegment, count(*) AS events FROM events JOIN customer ON user_id = c_custkey GROUP BY ALL
"""


def sliding_blocks(spark, data_dir, size: int = 3):
    """Blocks of three consecutive event values in (time, id) order."""
    e = _t(spark, data_dir, "events").select("ts", "event_id", "value")
    return joins.sliding_blocks(e, [F.col("ts"), F.col("event_id"), F.col("value")], "value", size)


SLIDING_BLOCKS_SQL = """
SELECT block, values FROM (
  SELECT row_number() OVER w AS block, list(value) OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS values
  FROM events WINDOW w AS (ORDER BY ts NULLS FIRST, event_id, value NULLS FIRST)
) WHERE len(values) = 3
"""


def sort_within_partitions(spark, data_dir, parts: int = 8):
    """Events distributed by user into ``parts`` partitions and sorted by time inside
    each, with the partition and position each row ended up in."""
    e = _t(spark, data_dir, "events").select("event_id", "user_id", "ts")
    laid = e.repartition(parts, "user_id").sortWithinPartitions("user_id", "ts", "event_id")
    return laid.select(F.spark_partition_id().alias("part"), "user_id", "event_id", "ts",
                       F.monotonically_increasing_id().alias("position"))


def observed_metrics(spark, data_dir):
    """Row count and total gathered as side metrics while the orders are written out
    (here to a no-op sink), then returned as one row."""
    # The observation lives in a child session (same cluster, own SQL state), so the
    # listener it registers never reaches closures that later jobs ship to executors.
    child = spark.newSession()
    obs = Observation("orders_written")
    o = _t(child, data_dir, "orders").observe(obs, F.count(F.lit(1)).alias("orders"),
                                               F.sum("o_totalprice").alias("total"))
    o.write.format("noop").mode("overwrite").save()
    m = obs.get
    return spark.createDataFrame([(int(m["orders"]), float(m["total"] or 0.0))], "orders bigint, total double")


OBSERVED_METRICS_SQL = "SELECT count(*) AS orders, sum(o_totalprice) AS total FROM orders"


def cache_reuse(spark, data_dir):
    """A filtered order table kept (memory, spilling to disk) and used twice: counts per
    status and their share of all kept orders."""
    kept = _t(spark, data_dir, "orders").where(F.col("o_totalprice") > 1000).select("o_orderstatus").persist(
        StorageLevel.MEMORY_AND_DISK)
    total = kept.count()
    out = kept.groupBy("o_orderstatus").agg(F.count(F.lit(1)).alias("orders")).withColumn(
        "share", F.col("orders") / F.lit(total))
    result = out.checkpoint(eager=True)
    kept.unpersist()
    return result


CACHE_REUSE_SQL = """
SELECT o_orderstatus, count(*) AS orders, count(*) / (SELECT count(*) FROM orders WHERE o_totalprice > 1000) AS share
FROM orders WHERE o_totalprice > 1000 GROUP BY o_orderstatus
"""


def random_split(spark, data_dir, weights=(0.7, 0.3), seed: int = 5):
    """Orders split 70/30 by a seeded hash of the key (the same split on every run and
    layout); rows per part."""
    o = _t(spark, data_dir, "orders").select("o_orderkey")
    u = sampling.hash_fraction(["o_orderkey"], seed)
    part = F.when(u < F.lit(weights[0]), F.lit("train")).otherwise(F.lit("test"))
    return o.select(part.alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("orders"))


def sample_rows(spark, data_dir, fraction: float = 0.1, n: int = 100, seed: int = 9):
    """A 10% Bernoulli sample (with its size) and a fixed-size sample of 100 orders."""
    o = _t(spark, data_dir, "orders").select("o_orderkey")
    frac = o.sample(False, fraction, seed).select(F.lit("fraction").alias("kind"), "o_orderkey")
    fixed = o.orderBy(F.rand(seed)).limit(n).select(F.lit("fixed").alias("kind"), "o_orderkey")
    return frac.unionByName(fixed)


def sample_bucket(spark, data_dir, bucket: int = 1, buckets: int = 4):
    """Orders in hash bucket 1 of 4 of the order key."""
    o = _t(spark, data_dir, "orders").select("o_orderkey", "o_totalprice")
    return sampling.sample_bucket(o, "o_orderkey", bucket, buckets)


def null_handling(spark, data_dir):
    """Documents with their labels: missing labels filled (-1 quality, 0 toxic), a
    language code replaced, and rows without a language dropped."""
    d = _t(spark, data_dir, "documents").select("doc_id", "lang")
    lab = _t(spark, data_dir, "labels")
    j = d.join(lab, "doc_id", "left")
    return (j.dropna(how="all", subset=["lang"]).fillna({"quality": -1, "toxic": 0})
            .replace({"en": "english"}, subset=["lang"]))


NULL_HANDLING_SQL = """
SELECT d.doc_id, CASE WHEN d.lang = 'en' THEN 'english' ELSE d.lang END AS lang,
       coalesce(l.quality, -1) AS quality, coalesce(l.toxic, 0) AS toxic
FROM documents d LEFT JOIN labels l USING (doc_id) WHERE d.lang IS NOT NULL
"""


def column_helpers(spark, data_dir):
    """Upper-cased names, size plus two, and the type's words de-duplicated in
    first-seen order (null in, null out)."""
    p = _t(spark, data_dir, "part")
    return p.select("p_partkey", F.upper("p_name").alias("name_upper"), (F.col("p_size") + 2).alias("size_plus_two"),
                    F.array_join(F.array_distinct(F.split("p_type", " ")), ",").alias("type_words"))


def custom_aggregate(spark, data_dir):
    """A user aggregate, the exact median discount of each order, whose states merge: tasks
    combine their own lines before the shuffle."""
    return aggregate_by_key(_t(spark, data_dir, "lineitem"), "l_orderkey", "l_discount", Median(), "median_discount")


CUSTOM_AGGREGATE_SQL = "SELECT l_orderkey, median(l_discount) AS median_discount FROM lineitem GROUP BY l_orderkey"


def _norms(batches):
    for pdf in batches:
        norms, tops = [], []
        for v in pdf["embedding"]:
            if v is None or len(v) == 0 or any(x is None for x in v):
                norms.append(None)
                tops.append(None)
            else:
                a = np.asarray(v, dtype=np.float64)
                norms.append(float(np.sqrt((a * a).sum())))
                tops.append(int(a.argmax()))
        yield pd.DataFrame({"vec_id": pdf["vec_id"], "norm": pd.Series(norms, dtype="float64"),
                            "top_dim": pd.Series(tops, dtype="Int32")})


def partition_transform(spark, data_dir):
    """User code on Arrow batches of rows (mapInPandas): each embedding's L2 norm and
    its largest dimension."""
    e = _t(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return e.mapInPandas(_norms, "vec_id bigint, norm double, top_dim int")


PARTITION_TRANSFORM_SQL = """
SELECT vec_id,
       CASE WHEN len(embedding) > 0 AND list_count(embedding) = len(embedding)
            THEN sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) END AS norm,
       CASE WHEN len(embedding) > 0 AND list_count(embedding) = len(embedding)
            THEN (list_position(embedding, list_max(embedding)) - 1)::INTEGER END AS top_dim
FROM embeddings
"""


def inline_table(spark, data_dir):
    """A literal lookup table (segment descriptions) joined to customer counts."""
    seg = spark.createDataFrame([("AUTOMOBILE", "cars"), ("BUILDING", "construction"), ("FURNITURE", "home"),
                                 ("HOUSEHOLD", "home"), ("MACHINERY", "industry")], "segment string, area string")
    c = _t(spark, data_dir, "customer").groupBy(F.col("c_mktsegment").alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"))
    return c.join(F.broadcast(seg), "segment", "left")


INLINE_TABLE_SQL = """
SELECT c.segment, c.customers, s.area FROM (SELECT c_mktsegment AS segment, count(*) AS customers FROM customer GROUP BY 1) c
LEFT JOIN (VALUES ('AUTOMOBILE', 'cars'), ('BUILDING', 'construction'), ('FURNITURE', 'home'), ('HOUSEHOLD', 'home'),
                  ('MACHINERY', 'industry')) s(segment, area) USING (segment)
"""


def delimited_to_table(spark, data_dir):
    """Customers written as '|'-delimited text lines (padded fields) and split, trimmed
    and cast back into typed columns."""
    c = _t(spark, data_dir, "customer")
    cols = ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]
    # a missing value is written as an empty field, so every line keeps five fields
    lines = c.select(F.concat_ws(" | ", *[F.coalesce(F.col(x).cast("string"), F.lit("")) for x in cols]).alias("line"))
    parts = F.split("line", r"\|")

    def field(i):
        v = F.trim(F.get(parts, i))
        return F.when(v != "", v)

    return lines.select(field(0).try_cast("bigint").alias("c_custkey"), field(1).alias("c_name"),
                        field(2).try_cast("int").alias("c_nationkey"), field(3).try_cast("double").alias("c_acctbal"),
                        field(4).alias("c_mktsegment"))


DELIMITED_TO_TABLE_SQL = """
SELECT c_custkey, nullif(trim(c_name), '') AS c_name, c_nationkey, c_acctbal, nullif(trim(c_mktsegment), '') AS c_mktsegment
FROM customer
"""


def range_scan(spark, data_dir):
    """Order keys missing between the smallest and largest key (an integer series
    anti-joined to the keys)."""
    o = _t(spark, data_dir, "orders")
    lo, hi = o.agg(F.min("o_orderkey"), F.max("o_orderkey")).collect()[0]
    keys = spark.range(lo, hi + 1).withColumnRenamed("id", "o_orderkey")
    return keys.join(o.select("o_orderkey"), "o_orderkey", "left_anti")


RANGE_SCAN_SQL = """
SELECT r.k AS o_orderkey FROM range((SELECT min(o_orderkey) FROM orders), (SELECT max(o_orderkey) FROM orders) + 1) r(k)
WHERE NOT EXISTS (SELECT 1 FROM orders WHERE o_orderkey = r.k)
"""
