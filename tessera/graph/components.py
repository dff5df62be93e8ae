"""Connected components by star contraction.

Each round hangs a vertex's neighbours on the smallest vertex around it, first the larger
neighbours, then the smaller ones. Paths shrink by a constant factor or better, so the
number of rounds grows with the logarithm of the longest path and not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir


def _stars(edges: DataFrame) -> DataFrame:
    """One round over ``(u, v)`` edges with u > v."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(least).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` for every vertex with an edge to another one; the component is named
    by its smallest vertex. ``edges`` has two columns of one ordered type; direction, repeats,
    loops and edges with a null don't matter. Each round is written to the work folder."""
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")
    a, b = (F.col(c) for c in edges.columns)
    current = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    seen, turn = None, 0
    while True:
        current.write.parquet(f"{folder}/{turn}")
        current = spark.read.parquet(f"{folder}/{turn}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen, turn = state, turn + 1
        current = _stars(current)
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return labels.union(labels.select("component", "component").distinct())
