"""Relational and scalar operators on the shop's star schema (orders, lineitem,
customer, part, supplier, nation, region) and its activity tables (events, documents,
labels, embeddings), written as Spark SQL over views named after the tables.

Each job has a ``*_SQL`` text run by Spark; where DuckDB spells the same query
differently, a ``*_DUCK`` text states the expected result for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import prepare

SHARED = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events", "documents",
          "labels", "embeddings")


def views(spark: SparkSession, data_dir: str, names=SHARED) -> None:
    prepare(spark)
    for n in names:
        spark.read.parquet(os.path.join(data_dir, f"{n}.parquet")).createOrReplaceTempView(n)


def run_sql(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    views(spark, data_dir)
    return spark.sql(sql)


# --- keyed aggregates -----------------------------------------------------------------------

SUM_BY_KEY_SQL = """
SELECT l_returnflag, l_linestatus, round(sum(l_extendedprice * (1 - l_discount)), 2) AS revenue,
       round(sum(l_quantity), 2) AS quantity
FROM lineitem GROUP BY l_returnflag, l_linestatus
"""


def sum_by_key(spark, data_dir):
    """Revenue and quantity per (return flag, line status), combined map-side."""
    return run_sql(spark, data_dir, SUM_BY_KEY_SQL)


COUNT_BY_KEY_SQL = "SELECT event_type, count(*) AS events FROM events GROUP BY event_type"


def count_by_key(spark, data_dir):
    """Events per type."""
    return run_sql(spark, data_dir, COUNT_BY_KEY_SQL)


AVERAGE_BY_KEY_SQL = """
SELECT p_brand, avg(p_retailprice) AS avg_price, sum(p_size) DIV count(p_size) AS avg_size_truncated
FROM part GROUP BY p_brand
"""
AVERAGE_BY_KEY_DUCK = """
SELECT p_brand, avg(p_retailprice) AS avg_price, (sum(p_size) // count(p_size))::BIGINT AS avg_size_truncated
FROM part GROUP BY p_brand
"""


def average_by_key(spark, data_dir):
    """True mean price per brand and the truncating integer mean of sizes."""
    return run_sql(spark, data_dir, AVERAGE_BY_KEY_SQL)


COLLECT_BY_KEY_SQL = "SELECT l_orderkey, sort_array(collect_list(l_partkey)) AS parts FROM lineitem GROUP BY l_orderkey"
COLLECT_BY_KEY_DUCK = """
SELECT l_orderkey, coalesce(list_sort(list(l_partkey) FILTER (WHERE l_partkey IS NOT NULL)), []) AS parts
FROM lineitem GROUP BY l_orderkey
"""


def collect_by_key(spark, data_dir):
    """Sorted list of the parts on each order (an order has a handful of lines)."""
    return run_sql(spark, data_dir, COLLECT_BY_KEY_SQL)


CONCAT_BY_KEY_SQL = """
SELECT l_orderkey, count(*) AS lines, listagg(l_returnflag, '') WITHIN GROUP (ORDER BY l_linenumber, l_returnflag) AS flags
FROM lineitem GROUP BY l_orderkey
"""
CONCAT_BY_KEY_DUCK = """
SELECT l_orderkey, count(*) AS lines, string_agg(l_returnflag, '' ORDER BY l_linenumber NULLS FIRST, l_returnflag NULLS FIRST) AS flags
FROM lineitem GROUP BY l_orderkey
"""


def concat_by_key(spark, data_dir):
    """Line count and return flags concatenated in line-number order, per order."""
    return run_sql(spark, data_dir, CONCAT_BY_KEY_SQL)


GLOBAL_AGGREGATE_SQL = "SELECT round(sum(l_quantity), 2) AS quantity, count(*) AS lines FROM lineitem"


def global_aggregate(spark, data_dir):
    return run_sql(spark, data_dir, GLOBAL_AGGREGATE_SQL)


GROUP_HAVING_SQL = """
SELECT o_custkey, year(o_orderdate) AS yr, count(*) AS orders, sum(o_totalprice) AS total
FROM orders GROUP BY 1, 2 HAVING count(*) >= 3
"""


def group_having(spark, data_dir):
    """Customers with at least three orders in a year, grouped by column and expression."""
    return run_sql(spark, data_dir, GROUP_HAVING_SQL)


COUNT_DISTINCT_SQL = """
SELECT l_returnflag, count(DISTINCT l_partkey) AS parts, count(DISTINCT l_partkey, l_suppkey) AS part_suppliers
FROM lineitem GROUP BY l_returnflag
"""
COUNT_DISTINCT_DUCK = """
SELECT l_returnflag, count(DISTINCT l_partkey) AS parts,
       count(DISTINCT CASE WHEN l_partkey IS NOT NULL AND l_suppkey IS NOT NULL THEN (l_partkey, l_suppkey) END) AS part_suppliers
FROM lineitem GROUP BY l_returnflag
"""


def count_distinct(spark, data_dir):
    return run_sql(spark, data_dir, COUNT_DISTINCT_SQL)


APPROX_DISTINCT_SQL = """
SELECT l_returnflag, approx_count_distinct(l_partkey, 0.01) AS approx_parts FROM lineitem GROUP BY l_returnflag
"""


def approx_distinct(spark, data_dir):
    """HyperLogLog++ estimate (1% relative standard deviation) of distinct parts per flag."""
    return run_sql(spark, data_dir, APPROX_DISTINCT_SQL)


SUMMARY_STATISTICS_SQL = """
SELECT count(l_quantity) AS n, avg(l_quantity) AS mean, min(l_quantity) AS min, max(l_quantity) AS max,
       var_pop(l_quantity) AS var_pop, var_samp(l_quantity) AS var_samp,
       stddev_pop(l_quantity) AS stddev_pop, stddev_samp(l_quantity) AS stddev_samp,
       skewness(l_quantity) AS skewness, kurtosis(l_quantity) AS kurtosis
FROM lineitem
"""
SUMMARY_STATISTICS_DUCK = """
WITH m AS (SELECT avg(l_quantity) AS mu, var_pop(l_quantity) AS v FROM lineitem)
SELECT count(l_quantity), avg(l_quantity), min(l_quantity), max(l_quantity), var_pop(l_quantity), var_samp(l_quantity),
       stddev_pop(l_quantity), stddev_samp(l_quantity),
       avg(power(l_quantity - mu, 3)) / power(any_value(v), 1.5) AS skewness,
       avg(power(l_quantity - mu, 4)) / power(any_value(v), 2) - 3 AS kurtosis
FROM lineitem, m
"""


def summary_statistics(spark, data_dir):
    """Count, mean, extremes, population and sample variance and deviation, and the
    population skewness and excess kurtosis of line quantities (one pass)."""
    return run_sql(spark, data_dir, SUMMARY_STATISTICS_SQL)


# --- grouping sets and pivots ------------------------------------------------------------------

ROLLUP_SQL = """
SELECT l_returnflag, l_linestatus, grouping_id() AS level, round(sum(l_quantity), 2) AS quantity, count(*) AS lines
FROM lineitem GROUP BY ROLLUP (l_returnflag, l_linestatus)
"""
ROLLUP_DUCK = """
SELECT l_returnflag, l_linestatus, grouping(l_returnflag, l_linestatus)::INTEGER AS level,
       round(sum(l_quantity), 2) AS quantity, count(*) AS lines
FROM lineitem GROUP BY ROLLUP (l_returnflag, l_linestatus)
"""


def rollup(spark, data_dir):
    return run_sql(spark, data_dir, ROLLUP_SQL)


CUBE_SQL = """
SELECT l_returnflag, l_linestatus, grouping_id() AS level, round(sum(l_quantity), 2) AS quantity, count(*) AS lines
FROM lineitem GROUP BY CUBE (l_returnflag, l_linestatus)
"""
CUBE_DUCK = ROLLUP_DUCK.replace("ROLLUP", "CUBE")


def cube(spark, data_dir):
    return run_sql(spark, data_dir, CUBE_SQL)


GROUPING_SETS_SQL = """
SELECT o_orderstatus, o_orderpriority, grouping(o_orderstatus) AS g_status, grouping_id() AS level, count(*) AS orders
FROM orders GROUP BY GROUPING SETS ((o_orderstatus), (o_orderpriority), ())
"""
GROUPING_SETS_DUCK = """
SELECT o_orderstatus, o_orderpriority, grouping(o_orderstatus)::TINYINT AS g_status,
       grouping(o_orderstatus, o_orderpriority)::INTEGER AS level, count(*) AS orders
FROM orders GROUP BY GROUPING SETS ((o_orderstatus), (o_orderpriority), ())
"""


def grouping_sets(spark, data_dir):
    return run_sql(spark, data_dir, GROUPING_SETS_SQL)


PIVOT_SQL = """
SELECT * FROM (SELECT user_id, event_type FROM events)
PIVOT (count(*) FOR event_type IN ('click' AS click, 'error' AS error, 'purchase' AS purchase,
                                   'signup' AS signup, 'view' AS view))
"""
PIVOT_DUCK = """
SELECT user_id,
       count(*) FILTER (WHERE event_type = 'click') AS click, count(*) FILTER (WHERE event_type = 'error') AS error,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase, count(*) FILTER (WHERE event_type = 'signup') AS signup,
       count(*) FILTER (WHERE event_type = 'view') AS view
FROM events GROUP BY user_id
"""


def pivot(spark, data_dir):
    """Events per user with one column per event type (explicit values: no extra pass)."""
    return run_sql(spark, data_dir, PIVOT_SQL).fillna(0, subset=["click", "error", "purchase", "signup", "view"])


HISTOGRAM_SQL = """
SELECT bucket, count(*) AS orders FROM (
  SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((o_totalprice - lo) / ((hi - lo) / 10)) AS INT), 9) END AS bucket
  FROM (SELECT o_totalprice, (SELECT min(o_totalprice) FROM orders) AS lo, (SELECT max(o_totalprice) FROM orders) AS hi
        FROM orders WHERE o_totalprice IS NOT NULL))
GROUP BY bucket
"""


def histogram(spark, data_dir):
    """Order totals in ten even buckets between the minimum and maximum; the maximum
    falls in the last bucket, a constant column in one bucket. (The bounds are a
    one-row aggregate.)"""
    return run_sql(spark, data_dir, HISTOGRAM_SQL)


# --- windows ---------------------------------------------------------------------------------

WINDOW_RANKING_SQL = """
SELECT o_orderkey, o_custkey,
       row_number() OVER w AS row_number, rank() OVER w AS rank, dense_rank() OVER w AS dense_rank,
       percent_rank() OVER w AS percent_rank, cume_dist() OVER w AS cume_dist, ntile(4) OVER w AS quartile
FROM orders WINDOW w AS (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey)
"""
WINDOW_RANKING_DUCK = WINDOW_RANKING_SQL.replace("row_number() OVER w AS row_number", "row_number() OVER w::INTEGER AS row_number")


def window_ranking(spark, data_dir):
    """Each order ranked among its customer's orders by total price."""
    return run_sql(spark, data_dir, WINDOW_RANKING_SQL)


WINDOW_LEAD_LAG_SQL = """
SELECT event_id, user_id, lag(value, 1, 0.0) OVER w AS prev_value, lead(event_type) OVER w AS next_type
FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id, event_type NULLS FIRST, value NULLS FIRST)
"""


def window_lead_lag(spark, data_dir):
    return run_sql(spark, data_dir, WINDOW_LEAD_LAG_SQL)


WINDOW_FIRST_LAST_SQL = """
SELECT event_id, first_value(event_type) OVER w AS first_type,
       last_value(CASE WHEN event_type = 'purchase' THEN value END, true) OVER w AS last_purchase_value
FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id, event_type NULLS FIRST, value NULLS FIRST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
WINDOW_FIRST_LAST_DUCK = """
SELECT event_id, first_value(event_type) OVER w AS first_type,
       last_value(CASE WHEN event_type = 'purchase' THEN value END IGNORE NULLS) OVER w AS last_purchase_value
FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id, event_type NULLS FIRST, value NULLS FIRST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def window_first_last(spark, data_dir):
    """A user's first event type so far and the last purchase value so far (nulls skipped)."""
    return run_sql(spark, data_dir, WINDOW_FIRST_LAST_SQL)


WINDOW_ROWS_FRAME_SQL = """
SELECT o_orderkey,
       sum(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST, o_orderkey, o_totalprice NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       avg(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS FIRST, o_orderkey, o_totalprice NULLS FIRST
                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg3,
       count(*) OVER (PARTITION BY o_custkey) AS customer_orders
FROM orders
"""


def window_rows_frame(spark, data_dir):
    """Running total, three-order moving average and whole-partition count per customer."""
    return run_sql(spark, data_dir, WINDOW_ROWS_FRAME_SQL)


WINDOW_RANGE_FRAME_SQL = """
SELECT event_id,
       count(*) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS last_hour_events
FROM events
"""


def window_range_frame(spark, data_dir):
    """Events of the same user within the hour up to each event (a range frame on time)."""
    return run_sql(spark, data_dir, WINDOW_RANGE_FRAME_SQL)


# --- sorting and limits ------------------------------------------------------------------------

LIMIT_ROWS_SQL = "SELECT o_orderkey, o_orderdate FROM orders ORDER BY o_orderdate NULLS FIRST, o_orderkey LIMIT 10"


def limit_rows(spark, data_dir):
    """The ten earliest orders (a per-partition top-k, then one merge)."""
    return run_sql(spark, data_dir, LIMIT_ROWS_SQL)


TOP_K_SQL = """
SELECT row_number() OVER (ORDER BY o_totalprice DESC, o_orderkey) AS rank, o_orderkey, o_totalprice
FROM (SELECT * FROM orders ORDER BY o_totalprice DESC, o_orderkey LIMIT 3)
"""


def top_k(spark, data_dir):
    """The three largest orders by total price, ranked; the window runs over three rows."""
    return run_sql(spark, data_dir, TOP_K_SQL)


KEY_RANGE_FILTER_SQL = """
SELECT o_orderkey, o_orderdate FROM orders
WHERE o_orderdate BETWEEN TIMESTAMP'1995-01-01 00:00:00' AND TIMESTAMP'1995-12-31 23:59:59'
"""


def key_range_filter(spark, data_dir):
    """Orders whose date lies in an inclusive range (one calendar year); the range
    predicate is pushed to the scan, where row-group statistics skip other years."""
    return run_sql(spark, data_dir, KEY_RANGE_FILTER_SQL)


# --- set operations ------------------------------------------------------------------------------

UNION_ALL_SQL = """
SELECT c_name AS name, c_nationkey AS nation, c_acctbal AS balance, 'customer' AS kind FROM customer
UNION ALL
SELECT s_name, s_nationkey, s_acctbal, 'supplier' FROM supplier
"""


def union_all(spark, data_dir):
    return run_sql(spark, data_dir, UNION_ALL_SQL)


UNION_DISTINCT_SQL = "SELECT c_nationkey AS nation FROM customer UNION SELECT s_nationkey FROM supplier"


def union_distinct(spark, data_dir):
    return run_sql(spark, data_dir, UNION_DISTINCT_SQL)


INTERSECT_SQL = "SELECT c_nationkey AS nation FROM customer INTERSECT SELECT s_nationkey FROM supplier"


def intersect(spark, data_dir):
    return run_sql(spark, data_dir, INTERSECT_SQL)


EXCEPT_DISTINCT_SQL = "SELECT n_nationkey AS nation FROM nation EXCEPT SELECT s_nationkey FROM supplier"


def except_distinct(spark, data_dir):
    """Nations without suppliers (set difference; nulls compare equal)."""
    return run_sql(spark, data_dir, EXCEPT_DISTINCT_SQL)


SUBTRACT_ROWS_SQL = """
SELECT l.l_orderkey, l.l_partkey, l.l_linenumber FROM lineitem l
LEFT ANTI JOIN (SELECT p_partkey FROM part WHERE p_size > 40) p ON l.l_partkey <=> p.p_partkey
"""
SUBTRACT_ROWS_DUCK = """
SELECT l.l_orderkey, l.l_partkey, l.l_linenumber FROM lineitem l
WHERE NOT EXISTS (SELECT 1 FROM part p WHERE p.p_size > 40 AND l.l_partkey IS NOT DISTINCT FROM p.p_partkey)
"""


def subtract_rows(spark, data_dir):
    """Lines whose part is not a large part; duplicates on the left are kept (an anti
    join, neither EXCEPT nor EXCEPT ALL)."""
    return run_sql(spark, data_dir, SUBTRACT_ROWS_SQL)


# --- joins and subqueries --------------------------------------------------------------------------

JOIN_INNER_SQL = """
SELECT c_mktsegment, count(*) AS orders, round(sum(o_totalprice), 2) AS total
FROM orders JOIN customer ON o_custkey = c_custkey GROUP BY c_mktsegment
"""


def join_inner(spark, data_dir):
    return run_sql(spark, data_dir, JOIN_INNER_SQL)


JOIN_LEFT_SQL = "SELECT d.doc_id, d.lang, l.quality, l.toxic FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id"


def join_left(spark, data_dir):
    return run_sql(spark, data_dir, JOIN_LEFT_SQL)


JOIN_RIGHT_SQL = "SELECT d.doc_id, d.lang, l.quality FROM labels l RIGHT JOIN documents d ON d.doc_id = l.doc_id"


def join_right(spark, data_dir):
    return run_sql(spark, data_dir, JOIN_RIGHT_SQL)


JOIN_FULL_SQL = """
SELECT coalesce(c.nation, s.nation) AS nation, c.customers, s.suppliers
FROM (SELECT c_nationkey AS nation, count(*) AS customers FROM customer GROUP BY 1) c
FULL JOIN (SELECT s_nationkey AS nation, count(*) AS suppliers FROM supplier GROUP BY 1) s ON c.nation = s.nation
"""


def join_full(spark, data_dir):
    """Customers and suppliers per nation, keeping nations found on either side only."""
    return run_sql(spark, data_dir, JOIN_FULL_SQL)


JOIN_SEMI_SQL = "SELECT c_custkey, c_name FROM customer LEFT SEMI JOIN orders ON c_custkey = o_custkey"
JOIN_SEMI_DUCK = "SELECT c_custkey, c_name FROM customer WHERE EXISTS (SELECT 1 FROM orders WHERE o_custkey = c_custkey)"


def join_semi(spark, data_dir):
    return run_sql(spark, data_dir, JOIN_SEMI_SQL)


JOIN_ANTI_SQL = "SELECT doc_id, lang FROM documents LEFT ANTI JOIN labels USING (doc_id)"
JOIN_ANTI_DUCK = "SELECT doc_id, lang FROM documents d WHERE NOT EXISTS (SELECT 1 FROM labels l WHERE l.doc_id = d.doc_id)"


def join_anti(spark, data_dir):
    return run_sql(spark, data_dir, JOIN_ANTI_SQL)


JOIN_NATURAL_SQL = "SELECT doc_id, lang, quality FROM documents NATURAL JOIN labels"


def join_natural(spark, data_dir):
    return run_sql(spark, data_dir, JOIN_NATURAL_SQL)


JOIN_BROADCAST_SQL = """
SELECT p.p_brand, n.n_name, round(sum(l.l_extendedprice * (1 - l.l_discount)), 2) AS revenue
FROM lineitem l
JOIN part p ON l.l_partkey = p.p_partkey
JOIN supplier s ON l.l_suppkey = s.s_suppkey
JOIN nation n ON s.s_nationkey = n.n_nationkey
GROUP BY p.p_brand, n.n_name
"""


def join_broadcast(spark, data_dir):
    """Star join of lines to part, supplier and nation. The dimensions are broadcast
    when their measured size is under the planner's threshold (adaptive execution
    re-plans with runtime sizes); the fact table is never shuffled for the joins."""
    return run_sql(spark, data_dir, JOIN_BROADCAST_SQL)


SUBQUERY_SCALAR_SQL = """
SELECT o_orderkey, o_totalprice FROM orders WHERE o_totalprice > (SELECT avg(o_totalprice) * 2 FROM orders)
"""


def subquery_scalar(spark, data_dir):
    return run_sql(spark, data_dir, SUBQUERY_SCALAR_SQL)


SUBQUERY_IN_EXISTS_SQL = """
SELECT c_custkey,
       EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey AND o.o_orderstatus = 'F') AS has_finished,
       EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey AND o.o_orderpriority = '1-URGENT') AS has_urgent
FROM customer c
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey AND o.o_totalprice > 500000)
  AND c_custkey IN (SELECT o_custkey FROM orders)
"""


def subquery_in_exists(spark, data_dir):
    return run_sql(spark, data_dir, SUBQUERY_IN_EXISTS_SQL)


CTE_DERIVED_TABLE_SQL = """
WITH big AS (SELECT o_custkey AS cust, o_totalprice AS total FROM orders WHERE o_totalprice > 100000)
SELECT t.cust, t.n, t.biggest FROM (SELECT cust, count(*), max(total) FROM big GROUP BY cust) AS t(cust, n, biggest)
"""


def cte_derived_table(spark, data_dir):
    return run_sql(spark, data_dir, CTE_DERIVED_TABLE_SQL)


# --- projections, filters, predicates ------------------------------------------------------------

PROJECT_SQL = """
SELECT l_orderkey AS order_key, l_linenumber + 1 AS next_line, l_extendedprice * (1 - l_discount) AS net
FROM lineitem
"""


def project(spark, data_dir):
    return run_sql(spark, data_dir, PROJECT_SQL)


FILTER_ROWS_SQL = """
SELECT o_orderkey, o_orderpriority FROM orders
WHERE o_orderstatus = 'O' AND o_totalprice BETWEEN 1000 AND 200000 AND o_custkey IS NOT NULL
"""


def filter_rows(spark, data_dir):
    """Open orders of moderate size with a customer: equality, range and not-null tests,
    all pushed to the scan."""
    return run_sql(spark, data_dir, FILTER_ROWS_SQL)


PREDICATES_SQL = """
SELECT p_partkey,
       p_size <=> 10 AS size_10, p_brand IN ('Brand#11', 'Brand#22') AS chosen_brand,
       p_retailprice BETWEEN 1000 AND 1500 AS mid_price, p_name LIKE '%green%' AS green,
       p_type RLIKE '^(STANDARD|SMALL)' AS small_or_standard, startswith(p_name, 'a') AS starts_a,
       endswith(p_type, 'BRASS') AS brass, contains(p_name, 'blue') AS blue, p_name IS NULL AS no_name,
       NOT (p_size > 20 OR p_size < 5) AND p_retailprice > 0 AS in_size_band
FROM part
"""
PREDICATES_DUCK = """
SELECT p_partkey,
       p_size IS NOT DISTINCT FROM 10 AS size_10, p_brand IN ('Brand#11', 'Brand#22') AS chosen_brand,
       p_retailprice BETWEEN 1000 AND 1500 AS mid_price, p_name LIKE '%green%' AS green,
       regexp_matches(p_type, '^(STANDARD|SMALL)') AS small_or_standard, starts_with(p_name, 'a') AS starts_a,
       ends_with(p_type, 'BRASS') AS brass, contains(p_name, 'blue') AS blue, p_name IS NULL AS no_name,
       NOT (p_size > 20 OR p_size < 5) AND p_retailprice > 0 AS in_size_band
FROM part
"""


def predicates(spark, data_dir):
    return run_sql(spark, data_dir, PREDICATES_SQL)


def select_by_regex(spark, data_dir):
    """Columns chosen by a name pattern."""
    views(spark, data_dir)
    return spark.table("lineitem").select(spark.table("lineitem").colRegex("`l_(quantity|extendedprice|discount)`"))


SELECT_BY_REGEX_DUCK = "SELECT l_quantity, l_extendedprice, l_discount FROM lineitem"

EXPLODE_TOKENS_SQL = """
SELECT doc_id, token FROM documents LATERAL VIEW explode(split(text, ' ')) t AS token WHERE token <> ''
"""
EXPLODE_TOKENS_DUCK = """
SELECT doc_id, token FROM (SELECT doc_id, unnest(string_split(text, ' ')) AS token FROM documents) WHERE token <> ''
"""


def explode_tokens(spark, data_dir):
    """One row per space-separated token of each document (whole texts)."""
    return run_sql(spark, data_dir, EXPLODE_TOKENS_SQL)


BROADCAST_PARAMETER_SQL = "SELECT l_orderkey, l_linenumber, l_extendedprice * 1.1 AS with_tax FROM lineitem"


def broadcast_parameter(spark, data_dir, rate: float = 1.1):
    """A shared constant applied to every row: a literal in the plan (shipped once with
    the task, like a broadcast value)."""
    views(spark, data_dir)
    return spark.sql(BROADCAST_PARAMETER_SQL.replace("1.1", repr(float(rate))))



# --- scalar function families -------------------------------------------------------------------

STRING_FUNCTIONS_SQL = """
SELECT p_partkey, concat_ws('|', p_brand, p_type) AS brand_type, upper(p_brand) AS up, lower(p_type) AS low,
       substr(p_name, 1, 5) AS head, left(p_name, 3) AS l3, right(p_name, 3) AS r3,
       replace(p_type, ' ', '_') AS snake, instr(p_name, 'e') AS first_e, locate('a', p_name) AS first_a,
       length(p_name) AS chars, octet_length(p_name) AS bytes, trim(concat('  ', p_brand, '  ')) AS trimmed,
       lpad(CAST(p_size AS STRING), 3, '0') AS padded, rpad(p_brand, 10, '.') AS rpadded, repeat('x', 2) AS xx,
       reverse(p_brand) AS rev, ascii(p_name) AS first_code,
       ltrim(concat('  ', p_brand)) AS no_left, rtrim(concat(p_brand, space(2))) AS no_right, position('e' IN p_name) AS e_at,
       bit_length(p_name) AS bits,
       CASE WHEN p_brand IS NOT NULL AND p_size IS NOT NULL THEN format_string('%s-%d', p_brand, p_size) END AS printf
FROM part
"""
STRING_FUNCTIONS_DUCK = """
SELECT p_partkey, concat_ws('|', p_brand, p_type) AS brand_type, upper(p_brand) AS up, lower(p_type) AS low,
       substr(p_name, 1, 5) AS head, left(p_name, 3) AS l3, right(p_name, 3) AS r3,
       replace(p_type, ' ', '_') AS snake, instr(p_name, 'e') AS first_e, instr(p_name, 'a') AS first_a,
       length(p_name) AS chars, octet_length(encode(p_name)) AS bytes, trim('  ' || p_brand || '  ') AS trimmed,
       lpad(CAST(p_size AS VARCHAR), 3, '0') AS padded, rpad(p_brand, 10, '.') AS rpadded, repeat('x', 2) AS xx,
       reverse(p_brand) AS rev, ascii(p_name) AS first_code,
       p_brand AS no_left, p_brand AS no_right, position('e' IN p_name) AS e_at, bit_length(p_name) AS bits,
       CASE WHEN p_brand IS NOT NULL AND p_size IS NOT NULL THEN printf('%s-%d', p_brand, p_size) END AS printf
FROM part
"""


def string_functions(spark, data_dir):
    return run_sql(spark, data_dir, STRING_FUNCTIONS_SQL)


REGEX_FUNCTIONS_SQL = """
SELECT doc_id, regexp_extract(text, '([A-Za-z]+)', 1) AS first_word, regexp_replace(source, '[aeiou]', '*') AS masked,
       size(split(text, ' ')) AS pieces
FROM documents
"""
REGEX_FUNCTIONS_DUCK = """
SELECT doc_id, regexp_extract(text, '([A-Za-z]+)', 1) AS first_word, regexp_replace(source, '[aeiou]', '*', 'g') AS masked,
       len(string_split(text, ' ')) AS pieces
FROM documents
"""


def regex_functions(spark, data_dir):
    return run_sql(spark, data_dir, REGEX_FUNCTIONS_SQL)


ENCODING_FUNCTIONS_SQL = """
SELECT p_partkey, hex(p_size) AS hex_size, unhex(hex(p_brand)) = encode(p_brand, 'UTF-8') AS round_trip,
       bin(p_size) AS bin_size, conv(CAST(p_size AS STRING), 10, 16) AS base16,
       decode(encode(p_brand, 'UTF-8'), 'UTF-8') AS decoded, hash(p_partkey) AS spark_hash
FROM part
"""
#: All but the row hash, which only Spark has.
ENCODING_FUNCTIONS_DUCK = """
SELECT p_partkey, printf('%X', p_size) AS hex_size, CASE WHEN p_brand IS NOT NULL THEN true END AS round_trip,
       bin(p_size) AS bin_size, printf('%X', p_size) AS base16, p_brand AS decoded
FROM part
"""


def encoding_functions(spark, data_dir):
    """Hex, binary and base conversion, byte encoding round trips, and Spark's row hash
    (hash values are engine-specific)."""
    return run_sql(spark, data_dir, ENCODING_FUNCTIONS_SQL)


ARITHMETIC_SQL = """
SELECT l_orderkey, l_linenumber, l_linenumber + 2 AS plus, l_linenumber - 10 AS minus, l_linenumber * 3 AS times,
       try_divide(l_linenumber, l_linenumber - 1) AS ratio, l_linenumber DIV 2 AS int_div,
       try_mod(l_linenumber, 3) AS modulo, pmod(-l_linenumber, 3) AS positive_mod, -l_linenumber AS negated,
       l_linenumber & 1 AS low_bit, l_linenumber | 8 AS with_8, l_linenumber ^ 5 AS xor5, shiftleft(l_linenumber, 2) AS shl
FROM lineitem
"""
ARITHMETIC_DUCK = """
SELECT l_orderkey, l_linenumber, l_linenumber + 2 AS plus, l_linenumber - 10 AS minus, l_linenumber * 3 AS times,
       CASE WHEN l_linenumber - 1 <> 0 THEN l_linenumber / (l_linenumber - 1) END AS ratio, (l_linenumber // 2)::BIGINT AS int_div,
       l_linenumber % 3 AS modulo, ((-l_linenumber % 3) + 3) % 3 AS positive_mod, -l_linenumber AS negated,
       l_linenumber & 1 AS low_bit, l_linenumber | 8 AS with_8, xor(l_linenumber, 5) AS xor5, l_linenumber << 2 AS shl
FROM lineitem
"""


def arithmetic(spark, data_dir):
    """Arithmetic with the null-on-error forms (try_divide, try_mod) under ANSI mode."""
    return run_sql(spark, data_dir, ARITHMETIC_SQL)


MATH_FUNCTIONS_SQL = """
SELECT l_orderkey, l_linenumber, abs(l_discount - 0.05) AS a, sign(l_discount - 0.05) AS s, round(l_extendedprice, -2) AS r,
       ceil(l_quantity / 7) AS c, floor(l_quantity / 7) AS f, sqrt(l_quantity) AS sq, pow(l_discount, 2) AS p2,
       exp(l_discount) AS e, ln(l_quantity) AS lnq, log10(l_quantity) AS lg, log2(l_quantity) AS l2,
       sin(l_discount) AS si, cos(l_discount) AS co, tan(l_discount) AS ta, cot(l_discount + 1) AS ct, asin(l_discount) AS asi,
       acos(l_discount) AS aco, atan(l_discount) AS ata, degrees(pi() / 4) AS d45, radians(180) AS rpi, e() AS euler
FROM lineitem WHERE l_quantity > 0
"""
MATH_FUNCTIONS_DUCK = """
SELECT l_orderkey, l_linenumber, abs(l_discount - 0.05) AS a, sign(l_discount - 0.05) AS s, round(l_extendedprice, -2) AS r,
       ceil(l_quantity / 7)::BIGINT AS c, floor(l_quantity / 7)::BIGINT AS f, sqrt(l_quantity) AS sq, pow(l_discount, 2) AS p2,
       exp(l_discount) AS e, ln(l_quantity) AS lnq, log10(l_quantity) AS lg, log2(l_quantity) AS l2,
       sin(l_discount) AS si, cos(l_discount) AS co, tan(l_discount) AS ta, cot(l_discount + 1) AS ct, asin(l_discount) AS asi,
       acos(l_discount) AS aco, atan(l_discount) AS ata, degrees(pi() / 4) AS d45, radians(180) AS rpi, exp(1) AS euler
FROM lineitem WHERE l_quantity > 0
"""


def math_functions(spark, data_dir):
    return run_sql(spark, data_dir, MATH_FUNCTIONS_SQL)


DATETIME_FUNCTIONS_SQL = """
SELECT event_id, to_date(ts) AS day, year(ts) AS y, month(ts) AS m, dayofmonth(ts) AS d, hour(ts) AS h,
       minute(ts) AS mi, second(ts) AS s, dayofweek(ts) AS dow, weekofyear(ts) AS woy,
       date_add(to_date(ts), 7) AS next_week, date_sub(to_date(ts), 1) AS yesterday,
       datediff(to_date(ts), DATE'2024-01-01') AS days_in, unix_seconds(CAST(ts AS TIMESTAMP)) AS epoch,
       CAST(to_timestamp(date_format(ts, 'dd/MM/yyyy HH:mm'), 'dd/MM/yyyy HH:mm') AS TIMESTAMP_NTZ) AS parsed,
       CAST(from_utc_timestamp(ts, 'Asia/Shanghai') AS TIMESTAMP_NTZ) AS in_shanghai,
       CAST(ts + INTERVAL '1 02' DAY TO HOUR AS TIMESTAMP_NTZ) AS later
FROM events
"""
DATETIME_FUNCTIONS_DUCK = """
SELECT event_id, CAST(ts AS DATE) AS day, year(ts) AS y, month(ts) AS m, day(ts) AS d, hour(ts) AS h,
       minute(ts) AS mi, second(ts) AS s, dayofweek(ts) + 1 AS dow, weekofyear(ts) AS woy,
       CAST(ts AS DATE) + 7 AS next_week, CAST(ts AS DATE) - 1 AS yesterday,
       datediff('day', DATE '2024-01-01', CAST(ts AS DATE)) AS days_in, floor(epoch(ts))::BIGINT AS epoch,
       date_trunc('minute', ts) AS parsed, ts + INTERVAL 8 HOUR AS in_shanghai, ts + INTERVAL 26 HOUR AS later
FROM events
"""


def datetime_functions(spark, data_dir):
    """Date parts, date arithmetic and epoch conversion (session time zone UTC)."""
    return run_sql(spark, data_dir, DATETIME_FUNCTIONS_SQL)


CONDITIONAL_FUNCTIONS_SQL = """
SELECT o_orderkey,
       CASE WHEN o_totalprice > 200000 THEN 'large' WHEN o_totalprice > 50000 THEN 'medium' ELSE 'small' END AS size,
       if(o_orderstatus = 'F', 1, 0) AS finished, coalesce(o_orderpriority, 'none') AS priority,
       nvl(o_orderstatus, '?') AS status, nvl2(o_custkey, 'known', 'unknown') AS customer,
       nullif(o_orderstatus, 'O') AS not_open, greatest(o_totalprice, 100000.0) AS at_least,
       elt(1 + CAST(o_orderkey % 3 AS INT), 'a', 'b', 'c') AS pick,
       array_position(array('F', 'O', 'P'), o_orderstatus) AS status_index
FROM orders
"""
CONDITIONAL_FUNCTIONS_DUCK = """
SELECT o_orderkey,
       CASE WHEN o_totalprice > 200000 THEN 'large' WHEN o_totalprice > 50000 THEN 'medium' ELSE 'small' END AS size,
       CASE WHEN o_orderstatus = 'F' THEN 1 ELSE 0 END AS finished, coalesce(o_orderpriority, 'none') AS priority,
       coalesce(o_orderstatus, '?') AS status, CASE WHEN o_custkey IS NOT NULL THEN 'known' ELSE 'unknown' END AS customer,
       nullif(o_orderstatus, 'O') AS not_open, greatest(o_totalprice, 100000.0) AS at_least,
       ['a', 'b', 'c'][1 + (o_orderkey % 3)::INTEGER] AS pick,
       CASE WHEN o_orderstatus IS NOT NULL THEN coalesce(list_position(['F', 'O', 'P'], o_orderstatus), 0) END::BIGINT AS status_index
FROM orders
"""


def conditional_functions(spark, data_dir):
    return run_sql(spark, data_dir, CONDITIONAL_FUNCTIONS_SQL)


CASTS_AND_LITERALS_SQL = """
SELECT o_orderkey, CAST(o_totalprice AS DECIMAL(12, 2)) AS money, try_cast(o_orderpriority AS INT) AS not_a_number,
       CAST(CAST(o_totalprice AS DECIMAL(20, 2)) AS BIGINT) AS truncated, CAST(o_orderkey AS STRING) AS key_text,
       DATE'2024-01-01' AS d, TIMESTAMP'2024-01-01 00:00:00' AS t, X'CAFE' AS b, 1.5D AS dbl, 7L AS lng
FROM orders
"""
CASTS_AND_LITERALS_DUCK = """
SELECT o_orderkey, CAST(o_totalprice AS DECIMAL(12, 2)) AS money, TRY_CAST(o_orderpriority AS INTEGER) AS not_a_number,
       trunc(CAST(o_totalprice AS DECIMAL(20, 2)))::BIGINT AS truncated, CAST(o_orderkey AS VARCHAR) AS key_text,
       DATE '2024-01-01' AS d, TIMESTAMP '2024-01-01 00:00:00' AS t, '\\xCA\\xFE'::BLOB AS b, 1.5::DOUBLE AS dbl, 7::BIGINT AS lng
FROM orders
"""


def casts_and_literals(spark, data_dir):
    """Casts (try_cast gives null where ANSI casting would fail; truncation goes through
    a decimal) and typed literals."""
    return run_sql(spark, data_dir, CASTS_AND_LITERALS_SQL)


ARRAY_FUNCTIONS_SQL = """
SELECT vec_id, size(embedding) AS dims, embedding[0] AS first, element_at(embedding, -1) AS last,
       array_contains(array(label, label + 1), 3) AS near_3, sort_array(slice(embedding, 1, 3)) AS sorted3,
       array_max(embedding) AS max_v, array_min(embedding) AS min_v
FROM embeddings
"""
ARRAY_FUNCTIONS_DUCK = """
SELECT vec_id, len(embedding) AS dims, embedding[1] AS first, embedding[-1] AS last,
       CASE WHEN label IS NOT NULL THEN list_contains([label, label + 1], 3) END AS near_3, list_sort(embedding[1:3]) AS sorted3,
       list_max(embedding) AS max_v, list_min(embedding) AS min_v
FROM embeddings
"""


def array_functions(spark, data_dir):
    return run_sql(spark, data_dir, ARRAY_FUNCTIONS_SQL)


MAP_FUNCTIONS_SQL = """
SELECT event_id, m['k'] AS k, map_keys(m) AS keys, try_element_at(m, 'missing') AS missing,
       str_to_map(concat('type:', event_type), ',', ':')['type'] AS type_from_map
FROM (SELECT event_id, event_type, from_json(props, 'map<string,int>') AS m FROM events)
"""
MAP_FUNCTIONS_DUCK = """
SELECT event_id, CAST(props->>'$.k' AS INTEGER) AS k, json_keys(props) AS keys, NULL AS missing, event_type AS type_from_map FROM events
"""


def map_functions(spark, data_dir):
    return run_sql(spark, data_dir, MAP_FUNCTIONS_SQL)


STRUCT_FUNCTIONS_SQL = """
SELECT s.id, s.account.balance AS balance, s.account.segment AS segment
FROM (SELECT named_struct('id', c_custkey, 'account', struct(c_acctbal AS balance, c_mktsegment AS segment)) AS s
      FROM customer)
"""
STRUCT_FUNCTIONS_DUCK = "SELECT c_custkey AS id, c_acctbal AS balance, c_mktsegment AS segment FROM customer"


def struct_functions(spark, data_dir):
    return run_sql(spark, data_dir, STRUCT_FUNCTIONS_SQL)


JSON_FUNCTIONS_SQL = """
SELECT event_id, from_json(props, 'k INT').k AS k, get_json_object(props, '$.k') AS k_text,
       to_json(named_struct('id', event_id, 'type', event_type)) AS message, j.k AS k_tuple
FROM events LATERAL VIEW json_tuple(props, 'k') j AS k
"""
JSON_FUNCTIONS_DUCK = """
SELECT event_id, CAST(props->>'$.k' AS INTEGER) AS k, props->>'$.k' AS k_text,
       CASE WHEN event_type IS NULL THEN '{"id":' || event_id || '}'
            ELSE '{"id":' || event_id || ',"type":"' || event_type || '"}' END AS message, props->>'$.k' AS k_tuple
FROM events
"""


def json_functions(spark, data_dir):
    return run_sql(spark, data_dir, JSON_FUNCTIONS_SQL)


XPATH_FUNCTIONS_SQL = """
SELECT p_partkey, xpath_string(x, '/part/brand') AS brand, xpath_int(x, '/part/size') AS size
FROM (SELECT p_partkey, concat('<part><brand>', p_brand, '</brand><size>', p_size, '</size></part>') AS x FROM part)
"""
XPATH_FUNCTIONS_DUCK = """
SELECT p_partkey, CASE WHEN p_size IS NOT NULL THEN p_brand END AS brand,
       CASE WHEN p_brand IS NOT NULL THEN p_size END AS size
FROM part
"""


def xpath_functions(spark, data_dir):
    """Fields read back out of each part rendered as a small XML document."""
    return run_sql(spark, data_dir, XPATH_FUNCTIONS_SQL)


RANDOM_COLUMNS_SQL = "SELECT o_orderkey, rand(7) AS u, randn(7) AS z, uuid() AS id FROM orders"


def random_columns(spark, data_dir):
    return run_sql(spark, data_dir, RANDOM_COLUMNS_SQL)


# --- generators and user code ---------------------------------------------------------------------

TABLE_GENERATORS_SQL = """
SELECT vec_id, pos, v FROM embeddings LATERAL VIEW posexplode(embedding) t AS pos, v
UNION ALL
SELECT vec_id, stack_pos, stack_v FROM (
  SELECT vec_id, stack(2, 100, CAST(label AS FLOAT), 101, CAST(vec_id AS FLOAT)) AS (stack_pos, stack_v) FROM embeddings)
UNION ALL
SELECT vec_id, p.pos, p.v FROM (SELECT vec_id, array(named_struct('pos', 200, 'v', CAST(label AS FLOAT))) AS a FROM embeddings)
LATERAL VIEW inline(a) p
"""
TABLE_GENERATORS_DUCK = """
SELECT vec_id, pos - 1 AS pos, embedding[pos] AS v FROM embeddings, unnest(range(1, len(embedding) + 1)) r(pos)
UNION ALL SELECT vec_id, 100, CAST(label AS FLOAT) FROM embeddings
UNION ALL SELECT vec_id, 101, CAST(vec_id AS FLOAT) FROM embeddings
UNION ALL SELECT vec_id, 200, CAST(label AS FLOAT) FROM embeddings
"""


def table_generators(spark, data_dir):
    """One row to many: posexplode, stack and inline."""
    return run_sql(spark, data_dir, TABLE_GENERATORS_SQL)


SCRIPT_TRANSFORM_SQL = """
SELECT TRANSFORM (n_nationkey, n_name) USING 'cat' AS (key STRING, name STRING) FROM nation
"""
SCRIPT_TRANSFORM_DUCK = "SELECT CAST(n_nationkey AS VARCHAR) AS key, n_name AS name FROM nation"


def script_transform(spark, data_dir):
    """Each partition piped through an external command (here ``cat``)."""
    return run_sql(spark, data_dir, SCRIPT_TRANSFORM_SQL)
