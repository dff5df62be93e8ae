"""Wide-column (HBase-style) tables kept as a cell table
``(row_key, family, qualifier, value binary, version bigint)``.

Writes never delete: a put is a new cell version appended to the table. Reads take the
newest version per coordinate (highest version, ties by greatest value bytes) with a
grouped ``max(struct(version, value))`` - a partial aggregate, so a hot row key is
combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
COORDINATE = ["row_key", "family", "qualifier"]


def newest_cells(cells: DataFrame) -> DataFrame:
    """One row per (row_key, family, qualifier): the newest version's value."""
    m = F.max(F.struct("version", "value")).alias("_m")
    return (cells.groupBy(*COORDINATE).agg(m)
            .select(*COORDINATE, F.col("_m.value").alias("value"), F.col("_m.version").alias("version")))


def to_cells(rows: DataFrame, row_key: Column, family: str, columns: list[str],
             null_as: bytes | None = b"", version: int | None = None) -> DataFrame:
    """Unpivot ``columns`` of each row into text cells. ``null_as=None`` writes no cell
    for a null column; otherwise nulls become ``null_as`` bytes."""
    def val(c):
        text = F.col(c).cast("string")
        if null_as is not None:
            return F.coalesce(F.encode(text, "UTF-8"), F.lit(null_as))
        return F.encode(text, "UTF-8")

    stacked = rows.select(row_key.alias("row_key"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("qualifier"), val(c).alias("value")) for c in columns])).alias("_c"))
    out = stacked.select("row_key", F.lit(family).alias("family"), "_c.qualifier", "_c.value")
    if null_as is None:
        out = out.where(F.col("value").isNotNull())
    if version is not None:
        out = out.withColumn("version", F.lit(version).cast("long"))
    return out


def put_cells(existing: DataFrame, puts: DataFrame) -> DataFrame:
    """Cell table after appending ``puts`` (older versions kept)."""
    return existing.select(*CELL_COLUMNS).unionByName(puts.select(*CELL_COLUMNS))


def decode_rows(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """One row per row key with the newest ``family`` cells decoded as UTF-8 text columns,
    plus ``cells`` = number of cells of the family (all versions)."""
    fam = cells.where(F.col("family") == family)
    m = {q: F.max(F.when(F.col("qualifier") == q, F.struct("version", "value"))) for q in qualifiers}
    agg = fam.groupBy("row_key").agg(F.count(F.lit(1)).alias("cells"), *[v.alias(f"_{q}") for q, v in m.items()])
    return agg.select("row_key", *[F.decode(F.col(f"_{q}.value"), "UTF-8").alias(q) for q in qualifiers], "cells")


def write_cells_in_batches(cells: DataFrame, path: str, rows_per_file: int = 100_000) -> DataFrame:
    """Write cells as bounded batches (files of at most ``rows_per_file`` cells), the
    way a client would send bounded put lists, and return the written table."""
    (cells.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(path))
    return cells.sparkSession.read.parquet(path)
