"""Consumer tag jobs over ``tag_lines`` (``cons_no,org_no,tag_code``)."""

from __future__ import annotations

import math
import os

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lines import parse_tags
from ..session import run_dir
from ..sources import files
from ..tables import read_table

VALID_TAGS_SQL = """
WITH parts AS (SELECT line, string_split(line, ',') AS p FROM tag_lines),
valid_tags AS (
  SELECT trim(p[1]) AS cons_no, trim(p[2]) AS org_no, upper(trim(p[3])) AS tag_code
  FROM parts WHERE len(p) = 3 AND trim(p[3]) <> ''
)
"""


def tag_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tag table from the text lines; invalid lines go to a quarantine table
    with their reason. Repeated lines are kept."""
    parsed = parse_tags(read_table(spark, data_dir, "tag_lines"))
    out = run_dir(spark, "tag_frame")
    files.write_quarantine(parsed.where(F.col("reason").isNotNull()).select("line", "reason"),
                           os.path.join(out, "quarantine"))
    good = parsed.where(F.col("reason").isNull()).select("cons_no", "org_no", "tag_code")
    return files.write_parquet(good, os.path.join(out, "tags"))


TAG_FRAME_SQL = VALID_TAGS_SQL + "SELECT cons_no, org_no, tag_code FROM valid_tags"


def tag_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per consumer: its distinct tags."""
    parsed = parse_tags(read_table(spark, data_dir, "tag_lines")).where(F.col("reason").isNull())
    return parsed.groupBy("cons_no").agg(F.collect_set("tag_code").alias("items"))


def _fp_model(spark: SparkSession, data_dir: str, min_support: float, min_confidence: float = 0.3):
    baskets = tag_baskets(spark, data_dir)
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets), baskets


def tag_frequent_sets(spark: SparkSession, data_dir: str, min_support: float = 0.02) -> DataFrame:
    """Tag sets contained in at least ceil(min_support * baskets) baskets (parallel FP-growth)."""
    model, _ = _fp_model(spark, data_dir, min_support)
    return model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("long").alias("freq"))


def tag_association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.02,
                          min_confidence: float = 0.3) -> DataFrame:
    """Rules antecedent -> one consequent with confidence, lift and support."""
    model, _ = _fp_model(spark, data_dir, min_support, min_confidence)
    return model.associationRules.select(
        F.sort_array("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        "confidence", "lift", "support")


def min_count(baskets: int, min_support: float) -> int:
    return math.ceil(min_support * baskets)
