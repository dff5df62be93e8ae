"""Preparing a text corpus for training: from raw documents to packed sequences.

Each stage takes the session, the documents that the stages before it kept, and the folder of
the other tables, and returns documents with the same columns; the last returns the places of
their pieces in the sequences. :func:`run` writes each result and reads it again, so a lost
executor never costs more than the stage at work.

Ids of documents may be missing or repeated. So the first stage adds ``row_id``, a number of its
own for every row, and the later ones decide by it which rows to drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.benchmarks import leaked_items
from tessera.llm.packing import pack_documents
from tessera.llm.secrets import redact_secrets
from tessera.llm.similar import similar_documents
from tessera.llm.toxicity import fit_toxicity, remove_toxic
from tessera.session import run_dir
from tessera.tables import read_table


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_id``. New numbers are written first, so that every later read sees the same ones."""
    if "row_id" in docs.columns:
        return docs
    path = run_dir(spark, "numbered")
    docs.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that are more likely toxic than not; the others get their ``row_id``."""
    kept = remove_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))
    return kept.withColumn("row_id", F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest ``row_id``."""
    docs = numbered(spark, docs)
    repeats = similar_documents(docs, key="row_id").where("row_id <> component_id").select("row_id")
    return docs.join(repeats, "row_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that repeat a passage of a benchmark item."""
    docs = numbered(spark, docs)
    leaks = leaked_items(docs, read_table(spark, sf_dir, "benchmark"), key="row_id").select("row_id").distinct()
    return docs.join(leaks, "row_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every secret replaced by its kind in brackets."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, by ``row_id`` and ``doc_id``."""
    named = numbered(spark, docs).select(F.struct("row_id", "doc_id").alias("row"), "text")
    placed = pack_documents(named, key="row")
    return placed.select("row.*", *[c for c in placed.columns if c != "row"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
