"""Batch jobs over the click message feed (topic ``user_events``)."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import IDENTITY, parse_clicks, valid_clicks
from ..tables import read_table

VALID_CLICKS_SQL = """
WITH parsed AS (
  SELECT DISTINCT topic, "partition", "offset", ts, CASE WHEN json_valid(value) THEN value END AS j
  FROM click_feed
), typed AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.uid') END AS uid_type,
            CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.click_count') END AS cc_type,
            CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.event_time') END AS et_type
  FROM parsed
), clicks AS (
  SELECT topic, "partition", "offset", ts,
         CASE WHEN uid_type = 'VARCHAR' THEN lower(trim(j->>'$.uid', ' ')) END AS uid,
         CASE WHEN cc_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND CAST(j->>'$.click_count' AS DOUBLE) = floor(CAST(j->>'$.click_count' AS DOUBLE))
              THEN CAST(CAST(j->>'$.click_count' AS DOUBLE) AS BIGINT) END AS clicks,
         CASE WHEN json_type(j, '$.os_type') = 'VARCHAR' THEN lower(trim(j->>'$.os_type', ' ')) END AS os_type,
         CASE WHEN et_type = 'VARCHAR' AND regexp_full_match(j->>'$.event_time', '[0-9]+')
              THEN CAST(j->>'$.event_time' AS BIGINT) END AS event_ms
  FROM typed
), valid_clicks AS (SELECT * FROM clicks WHERE uid IS NOT NULL AND clicks IS NOT NULL)
"""


def _clicks(spark: SparkSession, data_dir: str, extra=("ts",)) -> DataFrame:
    return valid_clicks(read_table(spark, data_dir, "click_feed", spread=True), extra=list(extra))


def chi_square_os_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of independence between operating system and click
    count over valid clicks with an operating system (Spark ML's ChiSquareTest: the
    contingency counts are a distributed aggregate)."""
    v = _clicks(spark, data_dir).where(F.col("os_type").isNotNull())
    indexed = StringIndexer(inputCol="os_type", outputCol="os_index").fit(v).transform(v)
    data = indexed.select(array_to_vector(F.array("os_index")).alias("features"),
                          F.col("clicks").cast("double").alias("label"))
    r = ChiSquareTest.test(data, "features", "label")
    return r.select(vector_to_array("statistics")[0].alias("statistic"),
                    F.col("degreesOfFreedom")[0].cast("int").alias("dof"),
                    vector_to_array("pValues")[0].alias("p_value"))


CHI_SQUARE_STATISTIC_SQL = VALID_CLICKS_SQL + """
, cells AS (SELECT os_type, clicks, count(*) AS n FROM valid_clicks WHERE os_type IS NOT NULL GROUP BY ALL),
rows_ AS (SELECT os_type, sum(n) AS r FROM cells GROUP BY os_type),
cols AS (SELECT clicks, sum(n) AS c FROM cells GROUP BY clicks),
tot AS (SELECT sum(n) AS t FROM cells)
SELECT sum(power(coalesce(cells.n, 0) - r * c / t, 2) / (r * c / t)) AS statistic,
       ((SELECT count(*) FROM rows_) - 1) * ((SELECT count(*) FROM cols) - 1) AS dof
FROM rows_ CROSS JOIN cols CROSS JOIN tot
LEFT JOIN cells USING (os_type, clicks)
"""


LAG_BUCKETS = [("<0s", None, 0), ("0-9s", 0, 10), ("10-59s", 10, 60), ("1-59m", 60, 3600),
               ("1-2h", 3600, 7200), (">=2h", 7200, None)]


def click_event_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late click events arrive: record time minus event time, in buckets."""
    feed = read_table(spark, data_dir, "click_feed", spread=True)
    p = (parse_clicks(feed, keep=IDENTITY + ["ts"]).where(F.col("event_ms").isNotNull())
         .select(*IDENTITY, "ts", "event_ms").dropDuplicates(IDENTITY))
    lag = F.floor((F.unix_micros("ts") - F.col("event_ms") * 1000) / F.lit(1_000_000)).cast("long")
    bucket = None
    for name, lo, hi in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("lag_seconds") >= lo)
        if hi is not None:
            cond = cond & (F.col("lag_seconds") < hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return (p.select(lag.alias("lag_seconds")).groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("records"), F.max("lag_seconds").alias("max_lag_seconds")))


CLICK_EVENT_LAG_SQL = """
WITH p AS (
  SELECT DISTINCT topic, "partition", "offset", ts, CASE WHEN json_valid(value) THEN value END AS j FROM click_feed
), e AS (
  SELECT floor((epoch_us(ts) - CAST(j->>'$.event_time' AS BIGINT) * 1000) / 1000000)::BIGINT AS lag_seconds
  FROM p WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event_time') = 'VARCHAR'
    AND regexp_full_match(j->>'$.event_time', '[0-9]+')
)
SELECT CASE WHEN lag_seconds < 0 THEN '<0s' WHEN lag_seconds < 10 THEN '0-9s' WHEN lag_seconds < 60 THEN '10-59s'
            WHEN lag_seconds < 3600 THEN '1-59m' WHEN lag_seconds < 7200 THEN '1-2h' ELSE '>=2h' END AS bucket,
       count(*)::BIGINT AS records, max(lag_seconds)::BIGINT AS max_lag_seconds
FROM e GROUP BY 1
"""


def hourly_os_clicks(valid: DataFrame) -> DataFrame:
    """Clicks and distinct users per (event hour, operating system)."""
    et = F.timestamp_millis("event_ms")
    return (valid.where(F.col("event_ms").isNotNull())
            .groupBy(F.date_trunc("hour", et).alias("hour_start"), "os_type")
            .agg(F.sum("clicks").alias("clicks"), F.count_distinct("uid").alias("users")))


CLICKS_PER_OS_HOUR_SQL = VALID_CLICKS_SQL + """
SELECT date_trunc('hour', make_timestamptz(event_ms * 1000)) AS hour_start, os_type,
       sum(clicks)::BIGINT AS clicks, count(DISTINCT uid)::BIGINT AS users
FROM valid_clicks WHERE event_ms IS NOT NULL GROUP BY 1, 2
"""

USER_CLICK_TOTALS_SQL = VALID_CLICKS_SQL + """
SELECT uid, sum(clicks)::BIGINT AS clicks, count(*)::BIGINT AS events FROM valid_clicks GROUP BY uid
"""
