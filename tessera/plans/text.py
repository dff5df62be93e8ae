"""Word statistics over ``text_lines`` (one row per line of a text file).

Tokens are produced by array expressions and ``explode``; counting is a grouped
aggregate, so the most common word is combined map-side before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import bigrams, normalised_words, split_on, words
from ..operators import ranking
from ..session import run_dir
from ..sources import files
from ..tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", spread=True)


def token_counts(lines: DataFrame, tokens, name: str = "word") -> DataFrame:
    return (lines.select(F.explode(tokens).alias(name))
            .groupBy(name).agg(F.count(F.lit(1)).alias("count")))


# --- word counts ----------------------------------------------------------------------

def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token split on single spaces (empty tokens dropped; case,
    tabs and punctuation kept), most frequent first, then by code point. The result is
    also written as text part files of 'word count' lines."""
    counts = token_counts(_lines(spark, data_dir), split_on(F.col("line"), " "))
    out = run_dir(spark, "word_count")
    table = files.write_parquet(counts, os.path.join(out, "counts"))
    ordered = table.orderBy(F.col("count").desc(), F.col("word").asc())
    files.write_text_lines(ordered, F.concat_ws(" ", "word", F.col("count").cast("string")),
                           os.path.join(out, "text"))
    return ordered


WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines) WHERE word <> ''
GROUP BY word
"""


def word_count_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies ignoring case, spacing and surrounding punctuation."""
    return token_counts(_lines(spark, data_dir), normalised_words(F.col("line")))


def count_matching_lines(spark: SparkSession, data_dir: str, patterns=("a", "lorv")) -> DataFrame:
    """Number of lines containing each plain substring, all counted in one pass."""
    lines = _lines(spark, data_dir)
    agg = lines.agg(*[F.count_if(F.col("line").contains(p)).alias(f"_{i}") for i, p in enumerate(patterns)])
    stack = F.explode(F.array(*[F.struct(F.lit(p).alias("pattern"), F.col(f"_{i}").alias("lines"))
                                for i, p in enumerate(patterns)]))
    return agg.select(stack.alias("s")).select("s.pattern", "s.lines")


COUNT_MATCHING_LINES_SQL = """
SELECT 'a' AS pattern, count(*) FILTER (WHERE contains(line, 'a'))::BIGINT AS lines FROM text_lines
UNION ALL
SELECT 'lorv', count(*) FILTER (WHERE contains(line, 'lorv'))::BIGINT FROM text_lines
"""


def ngram_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent adjacent word pairs within lines (lower-cased, split on
    white space); ties by bigram in code-point order."""
    counts = token_counts(_lines(spark, data_dir), bigrams(words(F.col("line"))), name="bigram")
    top = ranking.top_k(counts, [F.col("count").desc(), F.col("bigram").asc()], k)
    ranked = ranking.top_k_per_group(top.withColumn("_all", F.lit(1)), ["_all"],
                                     [F.col("count").desc(), F.col("bigram").asc()], k)
    return ranked.select("rank", "bigram", "count")


NGRAM_TOP_SQL = r"""
WITH t AS (
  SELECT list_filter(regexp_split_to_array(lower(line), '\s+'), lambda x: x <> '') AS toks FROM text_lines
), b AS (
  SELECT toks[i] || ' ' || toks[i + 1] AS bigram FROM t, range(1, len(toks)) r(i)
), c AS (SELECT bigram, count(*)::BIGINT AS count FROM b GROUP BY bigram)
SELECT (row_number() OVER (ORDER BY count DESC, bigram))::INTEGER AS rank, bigram, count
FROM c QUALIFY rank <= 20
"""


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct space-split tokens per file and overall
    (file null). Sketches merge across partitions, so no token list is gathered."""
    toks = _lines(spark, data_dir).select("file", F.explode(split_on(F.col("line"), " ")).alias("word"))
    return (toks.rollup("file").agg(F.approx_count_distinct("word", rsd).alias("approx_words"),
                                    F.grouping("file").alias("_g"))
            .select("file", "approx_words"))


# --- document frequency ---------------------------------------------------------------

def tf_idf_terms(spark: SparkSession, data_dir: str, min_doc_freq: int = 2) -> DataFrame:
    """Document frequency and inverse document frequency per term, one document per
    file: idf = ln((docs + 1) / (df + 1)), and 0 for terms in fewer than
    ``min_doc_freq`` files."""
    lines = _lines(spark, data_dir)
    pairs = lines.select("file", F.explode(words(F.col("line"), unicode_space=False)).alias("term")).distinct()
    df_t = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    # the document count is one number, read once and used as a literal
    docs = lines.agg(F.count_distinct("file")).collect()[0][0]
    idf = F.when(F.col("df") < min_doc_freq, F.lit(0.0)).otherwise(
        F.log((F.lit(docs) + 1) / (F.col("df") + 1)))
    return df_t.select("term", F.col("df").cast("long"), idf.alias("idf"))


TF_IDF_TERMS_SQL = r"""
WITH p AS (
  SELECT DISTINCT file, unnest(list_filter(regexp_split_to_array(lower(line), '\s+'), lambda x: x <> '')) AS term
  FROM text_lines
), d AS (SELECT count(DISTINCT file) AS docs FROM text_lines)
SELECT term, count(*)::BIGINT AS df,
       CASE WHEN count(*) < 2 THEN 0.0 ELSE ln((any_value(d.docs) + 1) / (count(*) + 1)) END AS idf
FROM p, d GROUP BY term
"""
