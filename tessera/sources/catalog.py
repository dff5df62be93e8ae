"""Session catalog: views, SQL functions, partitioned tables and schema listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_view(df: DataFrame, name: str, global_view: bool = False) -> None:
    if global_view:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)


def describe_columns(spark: SparkSession, tables: list[str]) -> DataFrame:
    """``(table_name, column_name, data_type, position)`` for registered tables or views,
    from the catalog's own metadata (types in Spark's simple form)."""
    rows = []
    for t in tables:
        for i, c in enumerate(spark.catalog.listColumns(t), start=1):
            rows.append((t, c.name, c.dataType, i))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, position int")


def create_partitioned_table(spark: SparkSession, name: str, schema_ddl: str, partition_cols: list[str],
                             location: str, fmt: str = "parquet") -> None:
    """Create a partitioned table at ``location`` if it does not exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING {fmt} "
              f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{location}'")


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        cols = [f.name for f in spark.table(table).schema.fields]
        df.select(*cols).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)


def recover_partitions(spark: SparkSession, table: str) -> None:
    spark.catalog.recoverPartitions(table)


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """A SQL function in the session catalog; its body is inlined into plans, so it
    stays inside generated code (no Python per row)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def count_by(df: DataFrame, col: str, name: str = "rows") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
