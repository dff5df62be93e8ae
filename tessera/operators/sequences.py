"""Frequent event sequences, found without gathering any sequence in one place."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir


def frequent_sequences(events: DataFrame, sequence: list[str], order: list[str], item: str, min_support: float = 0.1,
                       max_length: int = 3, slice_rows: int = 1 << 16) -> DataFrame:
    """Patterns ``(pattern array, freq)`` of up to ``max_length`` items that at least ``min_support`` of all
    sequences contain in this order, with or without other items between.

    The rows that agree in ``sequence`` are one sequence, in the order of ``order`` and then of ``item``; repeated
    rows are repeated steps. Rows without an item are no steps, though their sequence counts.

    Patterns grow item by item. For each sequence and pattern only the place where its earliest match ends is kept:
    a longer pattern matches if its last item comes after that place. A long sequence is cut into slices of about
    ``slice_rows`` steps, each searched by itself."""
    spark, work = events.sparkSession, run_dir(events.sparkSession, "sequences")
    whole = F.struct(*sequence).alias("sequence")
    sizes = events.groupBy(whole).agg(F.count("*").alias("_rows")).withColumn("slices", F.ceil(F.col("_rows") / slice_rows).cast("int"))
    sizes.write.parquet(f"{work}/sizes")
    sizes = spark.read.parquet(f"{work}/sizes").drop("_rows")
    least = max(1, math.ceil(min_support * sizes.count()))
    steps = events.where(F.col(item).isNotNull()).groupBy(whole, F.struct(*order, item).alias("_at"), F.col(item).alias("item")).count()
    # A pattern can't use more than max_length of the steps in one place.
    steps = steps.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least("count", F.lit(max_length)).cast("int"))))
    (steps.join(sizes, "sequence").select("sequence", F.pmod(F.xxhash64("_at"), "slices").cast("int").alias("slice"),
                                          F.struct("_at", "_copy").alias("place"), "item").write.parquet(f"{work}/steps"))
    steps = spark.read.parquet(f"{work}/steps")
    start = sizes.select("sequence", "slices", F.array().cast(f"array<{steps.schema['item'].dataType.simpleString()}>").alias("pattern"),
                         F.lit(None).cast(steps.schema["place"].dataType).alias("end"))
    matches, found = start, None
    for length in range(1, max_length + 1):
        searches = matches.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        later = steps.join(searches, ["sequence", "slice"]).where(F.col("end").isNull() | (F.col("place") > F.col("end")))
        grown = (later.groupBy("sequence", "slice", "slices", "pattern", "item").agg(F.min("place").alias("end"))
                 .groupBy("sequence", "slices", "pattern", "item").agg(F.min("end").alias("end"))
                 .select("sequence", "slices", F.concat("pattern", F.array("item")).alias("pattern"), "end"))
        grown.write.parquet(f"{work}/matches-{length}")
        grown = spark.read.parquet(f"{work}/matches-{length}")
        frequent = grown.groupBy("pattern").agg(F.count("*").alias("freq")).where(F.col("freq") >= least)
        found = frequent if found is None else found.unionByName(frequent)
        matches = grown.join(frequent.select("pattern"), "pattern", "left_semi")
    return found
