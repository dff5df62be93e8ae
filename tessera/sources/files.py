"""File sources and sinks: text, CSV, JSON lines, Parquet, quarantine folders.

Writers return the written table read back, so a caller's result has the lineage
of a file scan, not of the whole job that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> DataFrame:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Append rejected records (with their ``reason`` column) to a quarantine folder."""
    bad.write.mode("append").parquet(path)


def read_text(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """One row per line (``value``) plus the source file; ``whole_files`` gives one row per file."""
    return (spark.read.text(path, wholetext=whole_files)
            .select(F.col("_metadata.file_path").alias("file"), "value"))


def write_text_lines(df: DataFrame, line: F.Column, path: str, mode: str = "overwrite") -> None:
    """Write one text line per row as text part files."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_csv(spark: SparkSession, path: str, header: bool = True, null_value: str = "?",
             sep: str = ",", schema: str | None = None) -> DataFrame:
    r = spark.read.option("header", header).option("nullValue", null_value).option("sep", sep)
    if schema:
        r = r.schema(schema)
    else:
        r = r.option("inferSchema", True)
    return r.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("header", header).csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    df.write.mode(mode).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
