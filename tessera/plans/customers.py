"""What customers and visitors do over time: who comes back, who is worth most, and where visits end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import cumulative_before
from ..operators.rowid import add_row_id
from ..session import run_dir
from ..tables import read_table


def _amount(name: str):
    """A price as a number; null, NaN and infinite ones are 0."""
    price = F.col(name).cast("double")
    return F.when(F.abs(price) < float("inf"), price).otherwise(0.0)


def _dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders").where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each starting year order again in later years."""
    years = (_dated_orders(spark, data_dir).groupBy("o_custkey").agg(F.collect_set(F.year("o_orderdate")).alias("years"))
             .select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year")))
    counts = years.groupBy("cohort_year", "year").agg(F.count("*").alias("customers"))
    first = F.when(F.col("year") == F.col("cohort_year"), F.col("customers"))
    return (counts.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_year")))
            .withColumn("share", F.col("customers") / F.col("cohort_size")))


CUSTOMER_RETENTION_SQL = """
WITH y AS (SELECT DISTINCT o_custkey AS c, year(o_orderdate) AS y FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT c, min(y) AS f FROM y GROUP BY c), s AS (SELECT f, count(*) AS size FROM f GROUP BY f)
SELECT f::INT AS cohort_year, y::INT AS year, count(*)::BIGINT AS customers, any_value(size)::BIGINT AS cohort_size, count(*) / any_value(size) AS share
FROM y JOIN f USING (c) JOIN s USING (f) GROUP BY ALL
"""


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how much they ordered.

    A score depends on how many customers have a smaller value, counted over the different values."""
    path = run_dir(spark, "customer_values")
    (_dated_orders(spark, data_dir).groupBy(F.col("o_custkey").cast("long").alias("customer"))
     .agg(F.max(F.to_date("o_orderdate")).alias("last_order"), F.count("*").alias("orders"), F.round(F.sum(_amount("o_totalprice")), 2).alias("spent"))
     .write.parquet(path))
    scored = customers = spark.read.parquet(path)
    total = customers.count()
    for value, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("spent", "spending_score")):
        below = cumulative_before(customers.groupBy(value).agg(F.count("*").alias("n")), value, ["n"])
        scored = scored.join(below.select(value, (1 + F.floor(5 * F.col("n_before") / F.lit(total))).cast("int").alias(score)), value)
    return scored.select("customer", "last_order", "orders", "spent", "recency_score", "frequency_score", "spending_score")


CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (SELECT o_custkey::BIGINT AS customer, max(o_orderdate::DATE) AS last_order, count(*)::BIGINT AS orders,
                  round(sum(CASE WHEN isfinite(o_totalprice::DOUBLE) THEN o_totalprice::DOUBLE ELSE 0 END), 2) AS spent
           FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS spending_score FROM c
"""


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many daily visits of two user cohorts lead from a view to a click to a purchase.

    A visit shrinks to its first view and last click and purchase; only the clicks are read again, for the
    first one after the view."""
    events = (read_table(spark, data_dir, "events").where("user_id IS NOT NULL AND ts IS NOT NULL")
              .select("user_id", F.to_date("ts").alias("day"), "ts", "event_type"))

    def at(kind):
        return F.when(F.col("event_type") == kind, F.col("ts"))

    visits = events.groupBy("user_id", "day").agg(F.min(at("view")).alias("view"), F.max(at("click")).alias("last_click"), F.max(at("purchase")).alias("last_purchase"))
    cohort = F.pmod("user_id", F.lit(2)).cast("int").alias("cohort")
    reached = visits.groupBy(cohort).agg(F.count("*").alias("visits"), F.count("view").alias("viewed"), F.count_if(F.col("last_click") > F.col("view")).alias("clicked"))
    buying = visits.where("last_click > view AND last_purchase > view")
    bought = (events.where("event_type = 'click'").join(buying, ["user_id", "day"]).where("ts > view")
              .groupBy("user_id", "day").agg((F.min("ts") < F.max("last_purchase")).alias("purchased"))
              .groupBy(cohort).agg(F.count_if("purchased").alias("purchased")))
    return reached.join(bought, "cohort", "left").withColumn("purchased", F.coalesce("purchased", F.lit(0).cast("long")))


EVENT_FUNNEL_SQL = """
WITH e AS (SELECT user_id, ts::DATE AS day, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, day, min(ts) FILTER (event_type = 'view') AS v FROM e GROUP BY ALL),
c AS (SELECT user_id, day, any_value(v) AS v, min(ts) FILTER (event_type = 'click' AND ts > v) AS c FROM e JOIN v USING (user_id, day) GROUP BY ALL),
p AS (SELECT user_id, day, any_value(v) AS v, any_value(c) AS c, min(ts) FILTER (event_type = 'purchase' AND ts > c) AS p FROM e JOIN c USING (user_id, day) GROUP BY ALL)
SELECT abs(user_id % 2)::INT AS cohort, count(*)::BIGINT AS visits, count(v)::BIGINT AS viewed, count(c)::BIGINT AS clicked, count(p)::BIGINT AS purchased FROM p GROUP BY 1
"""


def monthly_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a brand's sales of one product type were more than a tenth off the year's average,
    beside the month before and after."""
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", _amount("l_extendedprice").alias("price"))
    orders = read_table(spark, data_dir, "orders").select(F.col("o_orderkey").alias("l_orderkey"), F.trunc("o_orderdate", "month").alias("month"))
    parts = read_table(spark, data_dir, "part").select(F.col("p_partkey").alias("l_partkey"), F.col("p_brand").alias("brand"), F.col("p_type").alias("type"))
    monthly = (lines.join(orders, "l_orderkey").groupBy("l_partkey", "month").agg(F.sum("price").alias("price"))
               .join(parts, "l_partkey").dropna(subset=["month", "brand", "type"]).groupBy("brand", "type", "month").agg(F.sum("price").alias("sales")))
    order = Window.partitionBy("brand", "type").orderBy("month")
    year = Window.partitionBy("brand", "type", F.year("month"))
    return (monthly.select("*", F.avg("sales").over(year).alias("year_average"), F.lag("sales").over(order).alias("previous"), F.lead("sales").over(order).alias("next"))
            .where("previous IS NOT NULL AND next IS NOT NULL AND year_average > 0 AND abs(sales - year_average) > 0.1 * year_average"))


MONTHLY_SALES_OUTLIERS_SQL = """
WITH m AS (SELECT p_brand AS brand, p_type AS type, date_trunc('month', o_orderdate)::DATE AS month,
                  sum(CASE WHEN isfinite(l_extendedprice::DOUBLE) THEN l_extendedprice::DOUBLE ELSE 0 END) AS sales
           FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
           WHERE p_brand IS NOT NULL AND p_type IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY ALL),
w AS (SELECT *, avg(sales) OVER (PARTITION BY brand, type, year(month)) AS year_average,
             lag(sales) OVER o AS previous, lead(sales) OVER o AS next FROM m WINDOW o AS (PARTITION BY brand, type ORDER BY month))
SELECT * FROM w WHERE previous IS NOT NULL AND next IS NOT NULL AND year_average > 0 AND abs(sales - year_average) > 0.1 * year_average
"""


def nation_partners(spark: SparkSession, data_dir: str, block: int = 1000) -> DataFrame:
    """Each nation's customers beside its suppliers, in blocks of at most ``block`` keys a side.

    Keys are numbered over the whole table in the order of nation and key, so no task sees a whole nation."""
    sides = []
    for side, table, nation, key in (("customers", "customer", "c_nationkey", "c_custkey"), ("suppliers", "supplier", "s_nationkey", "s_suppkey")):
        rows = read_table(spark, data_dir, table).select(F.col(nation).cast("int").alias("nation_key"), F.col(key).cast("long").alias("key"))
        numbered = add_row_id(rows, [F.col("nation_key"), F.col("key")], name="number")
        first = numbered.groupBy(F.col("nation_key").alias("nation")).agg(F.min("number").alias("first"))
        place = numbered.join(first, F.col("nation_key").eqNullSafe(F.col("nation")))
        sides.append(place.select("nation_key", F.floor((F.col("number") - F.col("first")) / block).alias("block"), "key", F.lit(side).alias("side")))
    return sides[0].unionByName(sides[1]).groupBy("nation_key", "block").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("side") == side, F.col("key")))).alias(side) for side in ("customers", "suppliers")])


NATION_PARTNERS_SQL = """
WITH k AS (SELECT c_nationkey AS n, c_custkey::BIGINT AS k, 'c' AS side FROM customer UNION ALL SELECT s_nationkey, s_suppkey, 's' FROM supplier),
b AS (SELECT *, (row_number() OVER (PARTITION BY side, n ORDER BY k) - 1) // 1000 AS b FROM k)
SELECT n::INT AS nation_key, b::BIGINT AS block, coalesce(list(k ORDER BY k) FILTER (side = 'c'), []) AS customers,
       coalesce(list(k ORDER BY k) FILTER (side = 's'), []) AS suppliers FROM b GROUP BY ALL
"""
