"""Storage formats and table management, each exercised as a write followed by a read
of the shop tables: CSV, JSON to Parquet, ORC, text lines, whole files, binary files,
Hadoop sequence files, save modes, bucketed and schema-merged tables, LIBSVM, and the
life of a partitioned catalog table (create, insert, multi-insert, alter, analyze,
compact)."""

from __future__ import annotations

import os
import uuid

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources import files
from .relational import views


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    views(spark, data_dir)
    return spark.table(name)


def csv_round_trip(spark, data_dir):
    """Orders written as CSV with a header and '?' for missing values, read back with
    the declared schema."""
    o = _t(spark, data_dir, "orders")
    path = os.path.join(run_dir(spark, "csv_round_trip"), "orders_csv")
    o.write.mode("overwrite").option("header", True).option("nullValue", "?").csv(path)
    return spark.read.schema(o.schema).option("header", True).option("nullValue", "?").csv(path)


ORDERS_SQL = "SELECT * FROM orders"


def json_to_parquet(spark, data_dir):
    """Orders as JSON lines, read back with their schema and converted to Parquet."""
    o = _t(spark, data_dir, "orders")
    out = run_dir(spark, "json_to_parquet")
    o.write.mode("overwrite").json(os.path.join(out, "json"))
    back = spark.read.schema(o.schema).json(os.path.join(out, "json"))
    return files.write_parquet(back, os.path.join(out, "parquet"))


def orc_io(spark, data_dir):
    """Orders written to ORC, appended once more, then overwritten; the read-back table
    holds the orders once."""
    o = _t(spark, data_dir, "orders")
    path = os.path.join(run_dir(spark, "orc_io"), "orders_orc")
    o.write.mode("overwrite").orc(path)
    o.write.mode("append").orc(path)
    o.write.mode("overwrite").orc(path)
    return spark.read.orc(path)


NATION_LINES_SQL = "SELECT n_nationkey, n_name, n_regionkey FROM nation"


def text_round_trip(spark, data_dir):
    """Nations written as 'key|name|region' text part files and parsed back."""
    n = _t(spark, data_dir, "nation")
    path = os.path.join(run_dir(spark, "text_round_trip"), "nation_text")
    files.write_text_lines(n, F.concat_ws("|", "n_nationkey", "n_name", "n_regionkey"), path)
    parts = F.split("value", r"\|")
    return spark.read.text(path).select(parts[0].cast("int").alias("n_nationkey"), parts[1].alias("n_name"),
                                        parts[2].cast("int").alias("n_regionkey"))


def whole_file_scan(spark, data_dir):
    """Nation lines written one folder per region, then read one row per file (path and
    whole content): lines per region."""
    n = _t(spark, data_dir, "nation")
    path = os.path.join(run_dir(spark, "whole_file_scan"), "by_region")
    (n.select("n_regionkey", F.concat_ws("|", "n_nationkey", "n_name").alias("value"))
     .repartition("n_regionkey").write.partitionBy("n_regionkey").text(path))
    whole = spark.read.text(path, wholetext=True).select("value", "n_regionkey",
                                                         F.col("_metadata.file_path").alias("file"))
    lines = F.size(F.filter(F.split("value", "\n"), lambda x: x != ""))
    return whole.groupBy("n_regionkey").agg(F.sum(lines).alias("lines"))


WHOLE_FILE_SCAN_SQL = "SELECT n_regionkey, count(*)::BIGINT AS lines FROM nation GROUP BY n_regionkey"


def binary_scan(spark, data_dir):
    """Text part files of the nations read as whole binary files: total bytes equal the
    lines written (each line plus its newline)."""
    n = _t(spark, data_dir, "nation")
    path = os.path.join(run_dir(spark, "binary_scan"), "nation_text")
    files.write_text_lines(n, F.concat_ws("|", "n_nationkey", "n_name", "n_regionkey"), path)
    b = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path)
    return b.agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                 F.sum(F.length("content")).alias("content_bytes")).select("bytes", "content_bytes")


BINARY_SCAN_SQL = """
SELECT sum(octet_length(encode(CAST(n_nationkey AS VARCHAR) || '|' || n_name || '|' || CAST(n_regionkey AS VARCHAR))) + 1)::BIGINT AS bytes,
       sum(octet_length(encode(CAST(n_nationkey AS VARCHAR) || '|' || n_name || '|' || CAST(n_regionkey AS VARCHAR))) + 1)::BIGINT AS content_bytes
FROM nation
"""


def sequence_file_io(spark, data_dir):
    """Nations saved as a compressed Hadoop sequence file of (key, name) pairs and read
    back (sequence files have only an RDD interface)."""
    n = _t(spark, data_dir, "nation")
    path = os.path.join(run_dir(spark, "sequence_file_io"), "nation_seq")
    n.select(F.col("n_nationkey").cast("string"), "n_name").rdd.map(tuple).saveAsSequenceFile(
        path, "org.apache.hadoop.io.compress.DefaultCodec")
    back = spark.sparkContext.sequenceFile(path).toDF(["key", "name"])
    return back.select(F.col("key").cast("int").alias("n_nationkey"), F.col("name").alias("n_name"))


SEQUENCE_FILE_IO_SQL = "SELECT n_nationkey, n_name FROM nation"


def save_modes(spark, data_dir):
    """Nations written with each save mode onto an existing table: rows afterwards, and
    whether 'errorifexists' refused."""
    n = _t(spark, data_dir, "nation")
    path = os.path.join(run_dir(spark, "save_modes"), "nation")
    n.write.mode("overwrite").parquet(path)
    report = []
    for mode in ("append", "ignore", "overwrite", "errorifexists"):
        refused = False
        try:
            n.write.mode(mode).parquet(path)
        except Exception:
            refused = True
        report.append((mode, spark.read.parquet(path).count(), refused))
    return spark.createDataFrame(report, "mode string, rows bigint, refused boolean")


SAVE_MODES_SQL = """
SELECT * FROM (VALUES ('append', 2 * (SELECT count(*) FROM nation), false),
                      ('ignore', 2 * (SELECT count(*) FROM nation), false),
                      ('overwrite', (SELECT count(*) FROM nation), false),
                      ('errorifexists', (SELECT count(*) FROM nation), true)) t(mode, rows, refused)
"""


def bucketed_sink(spark, data_dir, buckets: int = 8):
    """Orders and customers saved as tables bucketed and sorted by customer key; their
    join reads both sides already co-located (no shuffle). Orders per segment."""
    o = _t(spark, data_dir, "orders")
    c = _t(spark, data_dir, "customer")
    suffix = uuid.uuid4().hex[:8]
    base = run_dir(spark, "bucketed_sink")
    (o.write.bucketBy(buckets, "o_custkey").sortBy("o_custkey").option("path", os.path.join(base, "o"))
     .saveAsTable(f"orders_by_cust_{suffix}"))
    (c.write.bucketBy(buckets, "c_custkey").sortBy("c_custkey").option("path", os.path.join(base, "c"))
     .saveAsTable(f"customer_by_key_{suffix}"))
    j = spark.table(f"orders_by_cust_{suffix}").join(spark.table(f"customer_by_key_{suffix}"),
                                                      F.col("o_custkey") == F.col("c_custkey"))
    return j.groupBy("c_mktsegment").agg(F.count(F.lit(1)).alias("orders"))


BUCKETED_SINK_SQL = "SELECT c_mktsegment, count(*) AS orders FROM orders JOIN customer ON o_custkey = c_custkey GROUP BY 1"


def schema_merge_scan(spark, data_dir):
    """Two partitions of orders written with different columns (the later one adds a
    column) and read with schema merging and partition discovery."""
    o = _t(spark, data_dir, "orders")
    path = os.path.join(run_dir(spark, "schema_merge_scan"), "orders")
    o.where("o_orderstatus = 'F'").select("o_orderkey", "o_totalprice").write.parquet(os.path.join(path, "status=F"))
    (o.where("o_orderstatus <> 'F' OR o_orderstatus IS NULL").select("o_orderkey", "o_totalprice", "o_orderpriority")
     .write.parquet(os.path.join(path, "status=other")))
    return spark.read.option("mergeSchema", True).parquet(path).select("o_orderkey", "o_totalprice", "o_orderpriority",
                                                                       "status")


SCHEMA_MERGE_SCAN_SQL = """
SELECT o_orderkey, o_totalprice, CASE WHEN o_orderstatus = 'F' THEN NULL ELSE o_orderpriority END AS o_orderpriority,
       CASE WHEN o_orderstatus = 'F' THEN 'F' ELSE 'other' END AS status
FROM orders
"""


def libsvm_io(spark, data_dir):
    """The LIBSVM lines read with the LIBSVM reader, written back in LIBSVM form and
    read again: label, number of non-zero entries and their sum per line."""
    lines = spark.read.parquet(os.path.join(data_dir, "libsvm_lines.parquet"))
    base = run_dir(spark, "libsvm_io")
    lines.select("line").write.text(os.path.join(base, "in"))
    first = spark.read.format("libsvm").option("numFeatures", "120").load(os.path.join(base, "in"))
    first.write.format("libsvm").save(os.path.join(base, "out"))
    back = spark.read.format("libsvm").option("numFeatures", "120").load(os.path.join(base, "out"))
    arr = vector_to_array("features")
    return back.select("label", F.size(F.filter(arr, lambda x: x != 0)).alias("nonzeros"),
                       F.aggregate(arr, F.lit(0.0), lambda a, x: a + x).alias("total"))


def orders_table_lifecycle(spark, data_dir):
    """A partitioned catalog table of orders through its life: created empty, loaded by
    a static and a dynamic partition insert, filled from one source into two tables by a
    multi-insert, altered (renamed, a column added, properties set), analysed, and
    compacted into fewer files. Returns each step with the table's row count."""
    o = _t(spark, data_dir, "orders")
    sfx = uuid.uuid4().hex[:8]
    base = run_dir(spark, "orders_table_lifecycle")
    t, t2, big = f"orders_part_{sfx}", f"orders_moved_{sfx}", f"orders_big_{sfx}"
    steps = []
    spark.sql(f"CREATE TABLE {t} (o_orderkey BIGINT, o_totalprice DOUBLE, o_orderstatus STRING) USING parquet "
              f"PARTITIONED BY (o_orderstatus) LOCATION '{os.path.join(base, 't')}'")
    steps.append(("create", spark.table(t).count()))
    spark.sql(f"INSERT INTO {t} PARTITION (o_orderstatus = 'F') SELECT o_orderkey, o_totalprice FROM orders "
              f"WHERE o_orderstatus = 'F'")
    steps.append(("insert_static", spark.table(t).count()))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {t} PARTITION (o_orderstatus) SELECT o_orderkey, o_totalprice, "
                  f"o_orderstatus FROM orders WHERE o_orderstatus <> 'F'")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    steps.append(("insert_dynamic", spark.table(t).count()))
    spark.sql(f"CREATE TABLE {big} (o_orderkey BIGINT, o_totalprice DOUBLE) USING parquet "
              f"LOCATION '{os.path.join(base, 'big')}'")
    spark.sql(f"FROM orders INSERT INTO {big} SELECT o_orderkey, o_totalprice WHERE o_totalprice > 200000 "
              f"INSERT INTO {t} PARTITION (o_orderstatus = 'X') SELECT o_orderkey, o_totalprice WHERE o_totalprice < 1000")
    steps.append(("multi_insert", spark.table(t).count()))
    spark.sql(f"ALTER TABLE {t} RENAME TO {t2}")
    spark.sql(f"ALTER TABLE {t2} ADD COLUMNS (note STRING)")
    spark.sql(f"ALTER TABLE {t2} SET TBLPROPERTIES ('data_owner' = 'shop')")
    spark.sql(f"ALTER TABLE {t2} RECOVER PARTITIONS")
    steps.append(("alter", spark.table(t2).count()))
    spark.sql(f"ANALYZE TABLE {t2} COMPUTE STATISTICS")
    steps.append(("analyze", spark.table(t2).count()))
    compact_path = os.path.join(base, "compacted")
    spark.table(t2).hint("rebalance").write.partitionBy("o_orderstatus").parquet(compact_path)
    steps.append(("compact", spark.read.parquet(compact_path).count()))
    steps.append(("multi_insert_other_table", spark.table(big).count()))
    return spark.createDataFrame(steps, "step string, rows bigint")


ORDERS_TABLE_LIFECYCLE_SQL = """
WITH f AS (SELECT count(*) AS n FROM orders WHERE o_orderstatus = 'F'),
nf AS (SELECT count(*) AS n FROM orders WHERE o_orderstatus <> 'F'),
x AS (SELECT count(*) AS n FROM orders WHERE o_totalprice < 1000),
b AS (SELECT count(*) AS n FROM orders WHERE o_totalprice > 200000)
SELECT * FROM (VALUES ('create', 0::BIGINT), ('insert_static', (SELECT n FROM f)),
                      ('insert_dynamic', (SELECT n FROM f) + (SELECT n FROM nf)),
                      ('multi_insert', (SELECT n FROM f) + (SELECT n FROM nf) + (SELECT n FROM x)),
                      ('alter', (SELECT n FROM f) + (SELECT n FROM nf) + (SELECT n FROM x)),
                      ('analyze', (SELECT n FROM f) + (SELECT n FROM nf) + (SELECT n FROM x)),
                      ('compact', (SELECT n FROM f) + (SELECT n FROM nf) + (SELECT n FROM x)),
                      ('multi_insert_other_table', (SELECT n FROM b))) t(step, rows)
"""
