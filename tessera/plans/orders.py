"""Batch jobs over the order message feed (topic ``shop.orders``).

Every job starts from :func:`tessera.functions.messages.valid_orders`: parse once with a
declared schema, keep valid records, drop the raw text, then de-duplicate on the record
identity ``(topic, partition, offset)``. SQL constants named ``*_SQL`` state the same
results in DuckDB over the raw tables (views named after the tables).
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import IDENTITY, parse_orders, valid_orders
from ..operators import keyed, ranking, sampling, sketches
from ..session import run_dir, work_root
from ..sources import files
from ..tables import read_table

# DuckDB form of the valid-order rule, shared by the reference SQL below.
VALID_ORDERS_SQL = """
WITH parsed AS (
  SELECT DISTINCT topic, "partition", "offset", ts,
         CASE WHEN json_valid(value) THEN value END AS j
  FROM order_feed
), typed AS (
  SELECT topic, "partition", "offset", ts, j,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.id') END AS id_type,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.price') END AS price_type
  FROM parsed
), valid_orders AS (
  SELECT topic, "partition", "offset", ts,
         CASE WHEN id_type IN ('BIGINT', 'UBIGINT') THEN CAST(CAST(j->>'$.id' AS HUGEINT) AS VARCHAR)
              WHEN ltrim(j->>'$.id', '0') = '' THEN '0'
              ELSE ltrim(j->>'$.id', '0') END AS product_id,
         CAST(j->>'$.price' AS BIGINT) AS price
  FROM typed
  WHERE (id_type IN ('BIGINT', 'UBIGINT')
         OR (id_type = 'VARCHAR' AND regexp_full_match(j->>'$.id', '[0-9]+')))
    AND price_type IN ('BIGINT', 'UBIGINT')
)
"""


def _orders(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return valid_orders(read_table(spark, data_dir, "order_feed", spread=True), extra=extra)


# --- order totals -----------------------------------------------------------------

def order_totals(valid: DataFrame) -> DataFrame:
    """Order count and total price per product from valid, de-duplicated records."""
    return keyed.count_and_sum(valid, "product_id", "price")


def order_totals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order feed with a declared schema, quarantine invalid records with
    their reason, write the per-product totals table and return it."""
    feed = read_table(spark, data_dir, "order_feed", spread=True)
    out = run_dir(spark, "order_totals_batch")
    # Parse once for both outputs: keep the raw text only for rejected records, and
    # keep the narrow parsed rows (spilling to disk if needed) until both are written.
    parsed = (parse_orders(feed, keep=IDENTITY + ["ts", "value"])
              .withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        files.write_quarantine(parsed.where(F.col("reason").isNotNull())
                               .select(*IDENTITY, "ts", "value", "reason"),
                               os.path.join(out, "quarantine"))
        valid = (parsed.where(F.col("reason").isNull()).select(*IDENTITY, "product_id", "price")
                 .dropDuplicates(IDENTITY))
        return files.write_parquet(order_totals(valid), os.path.join(out, "totals"))
    finally:
        parsed.unpersist()


ORDER_TOTALS_SQL = VALID_ORDERS_SQL + """
SELECT product_id, count(*)::BIGINT AS orders, sum(price)::BIGINT AS total_price
FROM valid_orders GROUP BY product_id
"""


# --- de-duplication and typed conversion ------------------------------------------

def order_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (topic, partition, offset) once, all six columns, values untouched."""
    return read_table(spark, data_dir, "order_feed", spread=True).dropDuplicates(IDENTITY)


ORDER_DEDUPE_SQL = """
SELECT DISTINCT topic, "partition", "offset", ts, key, value FROM order_feed
"""


def order_feed_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columnar copy of the valid order records, partitioned by event date, with
    invalid values quarantined under their partition and offset."""
    feed = read_table(spark, data_dir, "order_feed", spread=True)
    out = run_dir(spark, "order_feed_to_parquet")
    parsed = parse_orders(feed, keep=IDENTITY + ["ts", "value"])
    files.write_quarantine(parsed.where(F.col("reason").isNotNull())
                           .select("partition", "offset", "value", "reason").dropDuplicates(["partition", "offset", "value"]),
                           os.path.join(out, "quarantine"))
    typed = (parsed.where(F.col("reason").isNull())
             .select("topic", "partition", "offset", "ts", "product_id", "price")
             .dropDuplicates(IDENTITY)
             .withColumn("event_date", F.to_date("ts")))
    # Few files for each date; a date with many rows is split over several tasks.
    table = files.write_parquet(typed.hint("rebalance", F.col("event_date")).drop("topic"),
                                os.path.join(out, "orders"), partition_by=["event_date"])
    return table.select("partition", "offset", "ts", "product_id", "price")


ORDER_FEED_TO_PARQUET_SQL = VALID_ORDERS_SQL + """
SELECT "partition", "offset", ts, product_id, price FROM valid_orders
"""


# --- skew report ------------------------------------------------------------------

def order_hot_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: valid orders, share of all orders and of all sales, dense rank by orders."""
    # one row per product; written once so the size check and the final plan reuse it
    work_root(spark)
    per = order_totals(_orders(spark, data_dir)).checkpoint(eager=True)
    all_orders, all_sales = per.agg(F.sum("orders"), F.sum("total_price")).collect()[0]
    shared = per.select("product_id", "orders",
                        (F.col("orders") / F.lit(all_orders)).alias("order_share"),
                        (F.col("total_price") / F.lit(all_sales) if all_sales else F.lit(None).cast("double"))
                        .alias("sales_share"))
    return ranking.dense_rank_desc(shared, "orders", "rank").select(
        "product_id", "orders", "order_share", "sales_share", "rank")


ORDER_HOT_PRODUCT_SHARE_SQL = VALID_ORDERS_SQL + """
, per AS (SELECT product_id, count(*) AS orders, sum(price) AS sales FROM valid_orders GROUP BY product_id)
SELECT product_id, orders::BIGINT AS orders,
       orders / sum(orders) OVER () AS order_share,
       CASE WHEN sum(sales) OVER () <> 0 THEN sales / sum(sales) OVER () END AS sales_share,
       (dense_rank() OVER (ORDER BY orders DESC))::INTEGER AS rank
FROM per
"""


# --- time reports -----------------------------------------------------------------

def order_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales per (day, hour), per day, and overall; ``level`` 0, 1, 2."""
    v = _orders(spark, data_dir, ["ts"])
    v = v.select(F.to_date("ts").alias("day"), F.hour("ts").alias("hour"), "price")
    return (v.rollup("day", "hour")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("total_price"),
                 (F.grouping("day") + F.grouping("hour")).cast("int").alias("level"))
            .select("day", "hour", "level", "orders", "total_price"))


ORDER_HOURLY_ROLLUP_SQL = VALID_ORDERS_SQL + """
, v AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, hour(timezone('UTC', ts))::INTEGER AS hour, price
        FROM valid_orders)
SELECT day, hour, (grouping(day) + grouping(hour))::INTEGER AS level,
       count(*)::BIGINT AS orders, sum(price)::BIGINT AS total_price
FROM v GROUP BY ROLLUP (day, hour)
"""


def order_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per product with one column per weekday (UTC), null where none."""
    days = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
    v = _orders(spark, data_dir, ["ts"])
    v = v.select("product_id", keyed.weekday_name(F.col("ts")).alias("weekday"), "price")
    return v.groupBy("product_id").pivot("weekday", days).agg(F.sum("price")).select("product_id", *days)


ORDER_WEEKDAY_PIVOT_SQL = VALID_ORDERS_SQL + """
, v AS (SELECT product_id, isodow(timezone('UTC', ts)) AS d, price FROM valid_orders)
SELECT product_id,
       sum(price) FILTER (WHERE d = 1)::BIGINT AS mon, sum(price) FILTER (WHERE d = 2)::BIGINT AS tue,
       sum(price) FILTER (WHERE d = 3)::BIGINT AS wed, sum(price) FILTER (WHERE d = 4)::BIGINT AS thu,
       sum(price) FILTER (WHERE d = 5)::BIGINT AS fri, sum(price) FILTER (WHERE d = 6)::BIGINT AS sat,
       sum(price) FILTER (WHERE d = 7)::BIGINT AS sun
FROM v GROUP BY product_id
"""


def order_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product in (ts, partition, offset) order: running revenue and seconds since
    the product's previous order. The windows of large products are cut per minute, so
    a hot product is spread over many tasks."""
    v = _orders(spark, data_dir, ["ts"])
    out = ranking.running_sum_and_gap(v, "product_id", "ts", ["partition", "offset"], "price")
    return out.select("partition", "offset", "product_id", "running_total", "gap_seconds")


ORDER_RUNNING_TOTALS_SQL = VALID_ORDERS_SQL + """
SELECT "partition", "offset", product_id,
       (sum(price) OVER w)::BIGINT AS running_total,
       (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1000000.0 AS gap_seconds
FROM valid_orders
WINDOW w AS (PARTITION BY product_id ORDER BY ts, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# --- range join -------------------------------------------------------------------

PRICE_BANDS = [("low", 0, 999), ("mid", 1000, 4999), ("high", 5000, 9999)]


def price_bands(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PRICE_BANDS, "band string, lo bigint, hi bigint")


def order_price_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders joined to every price band containing their price (inclusive bounds).

    The band table is a three-row literal, so broadcasting it is bounded; the join is a
    broadcast nested-loop range join that streams the orders once."""
    v = _orders(spark, data_dir)
    bands = price_bands(spark)
    hit = v.join(F.broadcast(bands), (v.price >= bands.lo) & (v.price <= bands.hi))
    per = hit.groupBy("band").agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("total_price"))
    return (bands.select("band").join(per, "band", "left")
            .select("band", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("total_price", F.lit(0)).cast("long").alias("total_price")))


ORDER_PRICE_BAND_JOIN_SQL = VALID_ORDERS_SQL + """
, bands AS (SELECT * FROM (VALUES ('low', 0, 999), ('mid', 1000, 4999), ('high', 5000, 9999)) b(band, lo, hi))
SELECT b.band, count(v.price)::BIGINT AS orders, coalesce(sum(v.price), 0)::BIGINT AS total_price
FROM bands b LEFT JOIN valid_orders v ON v.price BETWEEN b.lo AND b.hi
GROUP BY b.band
"""


# --- approximate answers ----------------------------------------------------------

def order_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p25, p50, p75, p99 of price per UTC day (rank error well under 1%)."""
    v = _orders(spark, data_dir, ["ts"])
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.99], 10000)
    return (v.groupBy(F.to_date("ts").alias("day")).agg(q.alias("q"))
            .select("day", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]))


def order_approx_totals(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Estimated order count and total sales from a fixed 10% hash sample of
    (partition, offset), with 95% normal-approximation bounds on the total."""
    v = _orders(spark, data_dir)
    sample = sampling.hash_sample(v, ["partition", "offset"], fraction, seed)
    return sampling.sum_estimate(sample, "price", fraction)


def product_frequency_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-min estimates of valid orders per product (eps 0.1% of all orders, delta 1%)."""
    v = _orders(spark, data_dir)
    return sketches.count_min_estimates(v, "product_id", eps=0.001, delta=0.01, name="est_orders")


# --- re-publishing ----------------------------------------------------------------

def order_messages(valid: DataFrame) -> DataFrame:
    """Compact message per valid record: key = product id, value = {"id":..,"price":..}."""
    msg = F.concat(F.lit('{"id":'), "product_id", F.lit(',"price":'), F.col("price").cast("string"), F.lit("}"))  # ids of any length
    return valid.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                        F.col("product_id").alias("key"), msg.alias("value"))


def order_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid order again as a compact JSON message to a folder of JSON lines."""
    msgs = order_messages(_orders(spark, data_dir))
    return files.write_json_lines(msgs, os.path.join(run_dir(spark, "order_message_publish"), "topic"))


ORDER_MESSAGE_PUBLISH_SQL = VALID_ORDERS_SQL + """
SELECT "partition" AS source_partition, "offset" AS source_offset, product_id AS key,
       '{"id":' || product_id || ',"price":' || price || '}' AS value
FROM valid_orders
"""


# --- partitions -------------------------------------------------------------------

def partition_profile(spark: SparkSession, data_dir: str, parts: int = 8) -> DataFrame:
    """Rows per partition after repartitioning the order feed into ``parts`` parts:
    round-robin, hashed on the record identity, and hashed on the product (which
    exposes the hot product), plus the effect of coalescing to half as many parts."""
    feed = read_table(spark, data_dir, "order_feed", spread=True).select(*IDENTITY, "value")
    parsed = parse_orders(feed, keep=IDENTITY)
    layouts = {
        "round_robin": parsed.repartition(parts),
        "hash_identity": parsed.repartition(parts, *IDENTITY),
        "hash_product": parsed.repartition(parts, "product_id"),
        "coalesce_half": parsed.repartition(parts).coalesce(max(1, parts // 2)),
    }
    out = None
    for name, df in layouts.items():
        prof = (df.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("method"), "part", "rows"))
        out = prof if out is None else out.unionByName(prof)
    return out
