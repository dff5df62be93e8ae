"""Streaming word counts: a watched folder of text files, and a stream of lines with a
blocklist."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import split_on
from ..functions.text import words as white_space_words
from ..session import run_dir
from ..sources import kv
from ..sources.folded import KeyValueTable
from ..tables import read_table
from . import common


def word_totals(spark: SparkSession, work: str) -> KeyValueTable:
    return KeyValueTable(spark, os.path.join(work, "word_counts"), "word string", "count bigint")


def run_folder_word_count(lines: DataFrame, work: str) -> DataFrame:
    """Word counts of a stream of text lines (new files of a watched folder). Each batch
    writes its own counts sorted by count, and adds them to the running counts of a
    key-value table. The file source's checkpoint makes each file read once, also
    across restarts."""
    spark = lines.sparkSession
    totals = word_totals(spark, work)
    per_batch = os.path.join(work, "batch_counts")
    words = lines.select(F.explode(split_on(F.col("value"), " ")).alias("word"))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        kv.append_batch(counts.orderBy(F.col("count").desc(), "word"), per_batch, batch_id)
        # read back, not cached: a cached table keeps all shuffle partitions, however small the batch
        totals.add(spark.read.schema("word string, count bigint").parquet(kv.batch_path(per_batch, batch_id)), batch_id)

    common.run(words, os.path.join(work, "checkpoint"), "append", write)
    return totals.read()


def watch_text_folder(spark: SparkSession, folder: str, files_per_trigger: int = 2) -> DataFrame:
    return (spark.readStream.option("maxFilesPerTrigger", files_per_trigger).text(folder))


def run_word_store(lines: DataFrame, work: str, deliveries: int = 1) -> DataFrame:
    """Running word counts of a stream of lines in a store that keeps one text value for each word.

    Every batch writes absolute values, made from the state before it. So a batch may be delivered
    any number of times, as after a crash between write and commit, and changes nothing."""
    store = KeyValueTable(lines.sparkSession, os.path.join(work, "store"), "word string", "value string")
    totals = word_totals(lines.sparkSession, work)
    words = lines.select(F.explode(split_on(F.col("line"), " ")).alias("word"))

    def write(batch: DataFrame, batch_id: int) -> None:
        for _ in range(deliveries):
            counts = batch.groupBy("word").agg(F.count("*").alias("count"))
            totals.add(counts, batch_id)
            store.put(totals.of_batch(batch_id).select("word", F.col("count").cast("string").alias("value")), batch_id)

    common.run(words, os.path.join(work, "checkpoint"), "append", write)
    return store.read()


def kv_sink_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs in the text files, as text values in a key-value store. Every batch is
    delivered twice."""
    lines = common.table_stream(spark, data_dir, "text_lines")
    return run_word_store(lines, run_dir(spark, "kv_sink_word_counts"), deliveries=2)


BLOCKLIST = ["lorv", "ka", "ren"]


KV_SINK_WORD_COUNTS_SQL = """
SELECT word, CAST(count(*) AS VARCHAR) AS value FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""


def run_blocklist_word_count(lines: DataFrame, work: str, blocklist: list[str] = BLOCKLIST) -> DataFrame:
    """Running word counts that leave out listed words (exact, case-sensitive).

    The blocklist is a small table joined to the token stream (broadcast: its size is
    the list's). Blocked tokens are counted under a null word in the same aggregation,
    and their number per batch is also observed as a side metric."""
    spark = lines.sparkSession
    store = os.path.join(work, "kv_words")
    blocked = spark.createDataFrame([(w,) for w in blocklist], "word string").withColumn("_blocked", F.lit(True))
    tokens = lines.select(F.explode(split_on(F.col("line"), " ")).alias("word"))
    flagged = tokens.join(F.broadcast(blocked), "word", "left")
    observed = flagged.observe("blocklist", F.count_if(F.col("_blocked").isNotNull()).alias("dropped"))
    counts = (observed.select(F.when(F.col("_blocked").isNull(), F.col("word")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    common.run(counts, os.path.join(work, "checkpoint"), "update", lambda b, i: kv.write_batch(b, store, i))
    if not kv.has_data(spark, store):
        return spark.createDataFrame([(None, 0)], "word string, count bigint")
    counts = kv.read_latest(spark, store, ["word"]).select("word", F.col("count").cast("long"))
    none = spark.createDataFrame([(None, 0)], "word string, count bigint")  # the null row stands even if nothing was dropped
    return counts.union(none).groupBy("word").agg(F.sum("count").alias("count"))


def stream_word_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = common.table_stream(spark, data_dir, "text_lines")
    return run_blocklist_word_count(lines, run_dir(spark, "stream_word_blocklist"))


STREAM_WORD_BLOCKLIST_SQL = """
WITH t AS (SELECT unnest(string_split(line, ' ')) AS w FROM text_lines)
SELECT CASE WHEN w IN ('lorv', 'ka', 'ren') THEN NULL ELSE w END AS word, count(*)::BIGINT AS count
FROM t WHERE w <> '' GROUP BY 1
"""


# --- SQL per batch, and a stream joined to a static table ----------------------------------------

BATCH_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT explode(split(line, ' ')) AS word FROM {view}) WHERE word <> ''
GROUP BY word
"""


def run_batch_sql_word_count(lines: DataFrame, work: str) -> DataFrame:
    """Each micro-batch registered as a view in its own session and counted with SQL;
    the per-batch counts are stored under the batch id and summed on read."""
    spark = lines.sparkSession
    table = os.path.join(work, "batch_counts")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        view = f"lines_batch_{batch_id}"
        batch.createOrReplaceTempView(view)
        kv.append_batch(batch.sparkSession.sql(BATCH_WORD_COUNT_SQL.format(view=view)), table, batch_id)

    common.run(lines, os.path.join(work, "checkpoint"), "append", per_batch)
    if not kv.has_data(spark, table):
        return spark.createDataFrame([], "word string, count bigint")
    return kv.read_all(spark, table).groupBy("word").agg(F.sum("count").alias("count"))


def stream_batch_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = common.table_stream(spark, data_dir, "text_lines")
    return run_batch_sql_word_count(lines, run_dir(spark, "stream_batch_sql"))


def word_scores(docs: DataFrame) -> DataFrame:
    """A static score per word: the mean label of the labelled texts that use it
    (lower-cased white-space tokens, each text counted once per word)."""
    labelled = docs.dropDuplicates(["id"]).where(F.col("label").isNotNull() & F.col("text").isNotNull())
    toks = labelled.select("id", "label", F.explode(F.array_distinct(white_space_words(F.col("text"), unicode_space=False)))
                           .alias("word"))
    return toks.groupBy("word").agg(F.avg("label").alias("score"))


def run_static_join_top_words(lines: DataFrame, scores: DataFrame, work: str, k: int = 5) -> DataFrame:
    """Running counts of lower-cased words from a stream of lines, joined to a static
    score table; the ``k`` words with the largest score x count."""
    totals = word_totals(lines.sparkSession, work)
    scores = scores.checkpoint(eager=True)
    toks = lines.select(F.explode(white_space_words(F.col("line"), unicode_space=False)).alias("word"))

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        totals.add(counts, batch_id)

    common.run(toks, os.path.join(work, "checkpoint"), "append", write)
    joined = totals.read().join(scores, "word").withColumn("weight", F.col("score") * F.col("count"))
    return joined.orderBy(F.col("weight").desc(), "word").limit(k).select(
        "word", F.col("count").cast("long"), "score", "weight")


def stream_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = word_scores(read_table(spark, data_dir, "labelled_docs"))
    lines = common.table_stream(spark, data_dir, "text_lines")
    return run_static_join_top_words(lines, scores, run_dir(spark, "stream_static_join"))


STREAM_STATIC_JOIN_SQL = r"""
WITH d AS (SELECT DISTINCT ON (id) * FROM labelled_docs),
s AS (SELECT word, avg(label) AS score FROM (
        SELECT DISTINCT id, label, unnest(list_filter(regexp_split_to_array(lower(text), '\s+'), lambda x: x <> '')) AS word
        FROM d WHERE label IS NOT NULL AND text IS NOT NULL) GROUP BY word),
c AS (SELECT word, count(*) AS count FROM (
        SELECT unnest(list_filter(regexp_split_to_array(lower(line), '\s+'), lambda x: x <> '')) AS word FROM text_lines)
      GROUP BY word)
SELECT word, count::BIGINT AS count, score, score * count AS weight FROM c JOIN s USING (word)
ORDER BY weight DESC, word LIMIT 5
"""
