"""Exam score jobs over ``score_lines`` (``classN score`` text lines).

Scores are parsed into integers, so they always compare as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lines import SCORE_LINE, class_number, parse_scores
from ..operators import ranking, rowid, sampling
from ..tables import read_table

# DuckDB form of the valid score line rule.
VALID_SCORES_SQL = r"""
WITH valid_scores AS (
  SELECT lower(regexp_extract(line, '^\s*(\S+)[ \t]+(-?[0-9]+)\s*$', 1)) AS class,
         TRY_CAST(regexp_extract(line, '^\s*(\S+)[ \t]+(-?[0-9]+)\s*$', 2) AS INTEGER) AS score
  FROM score_lines
  WHERE regexp_matches(line, '^\s*(\S+)[ \t]+(-?[0-9]+)\s*$')
    AND TRY_CAST(regexp_extract(line, '^\s*(\S+)[ \t]+(-?[0-9]+)\s*$', 2) AS INTEGER) IS NOT NULL
)
"""


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_scores(read_table(spark, data_dir, "score_lines"))


def top3_scores(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest scores over all lines; duplicates count separately."""
    top = ranking.top_k(_scores(spark, data_dir).select("score"), [F.col("score").desc()], k)
    return ranking.top_k_per_group(top.withColumn("_all", F.lit(1)), ["_all"], [F.col("score").desc()], k) \
        .select("rank", "score")


TOP3_SCORES_SQL = VALID_SCORES_SQL + """
SELECT rank, score FROM (
  SELECT (row_number() OVER (ORDER BY score DESC))::INTEGER AS rank, score FROM valid_scores
) WHERE rank <= 3
"""


def top3_per_class(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest scores per class (class case-folded); duplicates count."""
    return ranking.top_k_per_group(_scores(spark, data_dir), ["class"], [F.col("score").desc()], k) \
        .select("class", "rank", "score")


TOP3_PER_CLASS_SQL = VALID_SCORES_SQL + """
SELECT class, rank, score FROM (
  SELECT class, (row_number() OVER (PARTITION BY class ORDER BY score DESC))::INTEGER AS rank, score
  FROM valid_scores
) WHERE rank <= 3
"""


def secondary_sort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score records whose class is ``class<digits>``, numbered in (class number, score) order."""
    s = _scores(spark, data_dir).select(class_number(F.col("class")).alias("class_no"), "score")
    # Equal scores are many: the third key lets a range boundary fall among them.
    s = s.where(F.col("class_no").isNotNull()).withColumn("_tie", F.monotonically_increasing_id())
    out = rowid.add_row_id(s, [F.col("class_no"), F.col("score"), F.col("_tie")], name="seq")
    return out.select("seq", "class_no", "score")


SECONDARY_SORT_SCORES_SQL = VALID_SCORES_SQL + """
SELECT (row_number() OVER (ORDER BY class_no, score))::BIGINT AS seq, class_no, score FROM (
  SELECT TRY_CAST(regexp_extract(class, '^class([0-9]+)$', 1) AS INTEGER) AS class_no, score
  FROM valid_scores WHERE regexp_matches(class, '^class[0-9]+$')
) WHERE class_no IS NOT NULL
"""


def class_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: count, total, true mean, sorted score list, population and sample
    variance and deviation (sample forms null for a single score), min and max."""
    s = _scores(spark, data_dir)
    return s.groupBy("class").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("score").alias("total"),
        (F.sum("score") / F.count(F.lit(1))).alias("mean"),
        F.sort_array(F.collect_list("score")).alias("scores"),
        F.var_pop("score").alias("var_pop"),
        F.stddev_pop("score").alias("stddev_pop"),
        F.var_samp("score").alias("var_samp"),
        F.stddev_samp("score").alias("stddev_samp"),
        F.min("score").alias("min"),
        F.max("score").alias("max"),
    )


CLASS_SCORE_STATS_SQL = VALID_SCORES_SQL + """
SELECT class, count(*)::BIGINT AS n, sum(score)::BIGINT AS total, sum(score) / count(*) AS mean,
       list_sort(list(score)) AS scores,
       var_pop(score) AS var_pop, stddev_pop(score) AS stddev_pop,
       var_samp(score) AS var_samp, stddev_samp(score) AS stddev_samp,
       min(score) AS min, max(score) AS max
FROM valid_scores GROUP BY class
"""


def score_histogram(spark: SparkSession, data_dir: str, buckets: int = 10, lo: int = 0, hi: int = 100) -> DataFrame:
    """Counts of scores in ``buckets`` even buckets over [lo, hi]; the top edge falls in
    the last bucket, and every bucket is listed (count 0 allowed)."""
    width = (hi - lo) / buckets
    s = _scores(spark, data_dir).where(F.col("score").between(lo, hi))
    b = F.least(F.floor((F.col("score") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1)).cast("int")
    counts = s.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    all_b = s.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (all_b.join(F.broadcast(counts), "bucket", "left")
            .select("bucket",
                    (F.lit(lo) + F.col("bucket") * F.lit(width)).cast("int").alias("lower"),
                    (F.lit(lo) + (F.col("bucket") + 1) * F.lit(width)).cast("int").alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


SCORE_HISTOGRAM_SQL = VALID_SCORES_SQL + """
, b AS (SELECT least(floor(score / 10), 9)::INTEGER AS bucket FROM valid_scores WHERE score BETWEEN 0 AND 100)
SELECT r.bucket::INTEGER AS bucket, (r.bucket * 10)::INTEGER AS lower, (r.bucket * 10 + 10)::INTEGER AS upper,
       count(b.bucket)::BIGINT AS count
FROM range(10) r(bucket) LEFT JOIN b ON b.bucket = r.bucket GROUP BY r.bucket
"""


def score_rank_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score ranked within its class (descending) by rank, dense rank, percent
    rank and cumulative distribution."""
    out = ranking.rank_within_group(_scores(spark, data_dir), "class", "score")
    return out.select("class", "score", "rank", "dense_rank", "percent_rank", "cume_dist")


SCORE_RANK_WINDOW_SQL = VALID_SCORES_SQL + """
SELECT class, score,
       (rank() OVER w)::INTEGER AS rank, (dense_rank() OVER w)::INTEGER AS dense_rank,
       CASE WHEN count(*) OVER (PARTITION BY class) > 1 THEN percent_rank() OVER w ELSE 0.0 END AS percent_rank,
       cume_dist() OVER w AS cume_dist
FROM valid_scores WINDOW w AS (PARTITION BY class ORDER BY score DESC)
"""


def score_stratified_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Exactly round(n * fraction) (half up) valid lines of each class, chosen by a
    seeded hash so the same seed repeats the sample."""
    lines = read_table(spark, data_dir, "score_lines")
    s = lines.where(F.col("line").rlike(SCORE_LINE)).select(
        "line", F.lower(F.regexp_extract("line", SCORE_LINE, 1)).alias("class"),
        F.regexp_extract("line", SCORE_LINE, 2).try_cast("int").alias("score")).where(F.col("score").isNotNull())
    picked = sampling.exact_stratified_sample(s, "class", fraction, ["line"], seed)
    return picked.select("class", "score")
