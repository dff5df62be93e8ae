"""Quality scores by votes of the nearest labelled texts.

A text is counted into buckets of terms: the shapes of its words, words that return soon, and
word beginnings. A truncated singular value decomposition of labelled texts turns these counts
into short latent vectors. Every text is compared with all labelled ones by exact cosines, block
by block, and its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .toxicity import held_out
from .words import prefix_hashes, small_batches, word_hashes

LABELLED = 5_000  # most labelled texts that vote
NEIGHBOURS = 15
LATENT = 64  # dimensions of the latent vectors
BUCKETS = 4096
SHAPES = 1024  # of these buckets: returning words in the first ones, then word shapes
RETURNS = (1, 2, 4, 8)  # a word returns after so many words
COMMON = 0.3  # weight of a term that every text has
BLOCK = 256  # texts that are compared at once

# Kinds of bytes in a word's shape: small letters and all beyond ASCII, capitals, digits; signs stand for themselves.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[97:123] = _KIND[128:] = ord("a")
_KIND[65:91] = ord("A")
_KIND[48:58] = ord("0")
_KIND[9:14] = ord(" ")


class QualityModel(NamedTuple):
    """What scoring needs: at most LABELLED vectors and one row of ``axes`` for each bucket."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def word_shapes(texts: pa.Array) -> pa.Array:
    """Texts with each run of one kind of characters written once: ``Hello, WORLD!!`` is ``Aa, A!``."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    kinds = _KIND[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]]
    at = at - at[0]
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[at[:-1][at[:-1] < len(kinds)]] = True
    ends = np.concatenate([[0], np.cumsum(new)])[at]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(kinds[new]))


def count_terms(texts: pa.Array) -> np.ndarray:
    """One row for each text: how often it has the terms of each bucket."""
    (starts, words), at = prefix_hashes(texts, (4, None))
    text = np.repeat(np.arange(len(texts)) * BUCKETS, np.diff(at))
    shapes, shape_at = word_hashes(word_shapes(texts))
    shape_text = np.repeat(np.arange(len(texts)) * BUCKETS, np.diff(shape_at))
    first = len(RETURNS)
    found = [text + SHAPES + (starts % np.uint64(BUCKETS - SHAPES)).astype(np.int64),
             shape_text + first + (shapes % np.uint64(SHAPES - first)).astype(np.int64)]
    for bucket, gap in enumerate(RETURNS):
        found.append(text[gap:][(words[gap:] == words[:-gap]) & (text[gap:] == text[:-gap])] + bucket)
    return np.bincount(np.concatenate(found), minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def weigh_terms(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Damped counts times rarity. Shapes and words are scaled apart, so that many words can't drown the shapes."""
    weights = (np.log1p(counts) * rarity).astype(np.float32)
    return np.concatenate([_unit(weights[:, :SHAPES]), _unit(weights[:, SHAPES:])], axis=1)


def latent_axes(weights: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of ``weights``, by subspace iteration."""
    axes = np.random.default_rng(11).normal(size=(weights.shape[1], LATENT)).astype(np.float32)
    for _ in range(6):
        axes = np.linalg.qr(weights.T @ (weights @ axes))[0]
    return axes


def _blocks(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, text):
        for start in range(0, batch.num_rows, BLOCK):
            yield batch.slice(start, BLOCK)


def _texts_with_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``bucket, texts``: in how many texts each bucket occurs; the last bucket stands for all texts."""
    total = np.zeros(BUCKETS + 1, np.int64)
    for block in _blocks(batches, 0):
        total[:-1] += (count_terms(block.column(0)) > 0).sum(0)
        total[-1] += block.num_rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(total)], ["bucket", "texts"])


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches, 0):
        rows = [(np.flatnonzero(c), c) for c in count_terms(block.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array([at.astype("<u2").tobytes() for at, _ in rows], pa.binary()),
                                          pa.array([c[at].astype("<u4").tobytes() for at, c in rows], pa.binary()), block.column(1)], ["buckets", "counts", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from ``labels``, which has ``key`` and ``label`` (0 or 1; other rows are ignored).

    At most LABELLED of them are used, chosen by a hash of the key; of repeated keys one counts. How
    rare a term is comes from all of ``docs``. Without a label every text scores 0.5."""
    rare = {r["bucket"]: r["texts"] for r in docs.select(text).mapInArrow(_texts_with_term, "bucket long, texts long")
            .groupBy("bucket").agg(F.sum("texts").alias("texts")).collect()}  # one row for each bucket
    rarity = COMMON + np.log((rare.get(BUCKETS, 0) + 1) / (np.array([rare.get(b, 0) for b in range(BUCKETS)]) + 1))
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(LABELLED))
    sample = (docs.select(F.col(key).alias("_own"), F.col(text).alias("_text")).join(F.broadcast(chosen), F.col("_own") == F.col("_key"))
              .groupBy("_key").agg(F.min(F.struct("_text", "_label")).alias("row")).select("row.*"))
    rows = sample.mapInArrow(_sparse_counts, "buckets binary, counts binary, label int").collect()
    weights = np.zeros((len(rows), BUCKETS), np.float32)
    for start in range(0, len(rows), BLOCK):
        counts = np.zeros((len(rows[start:start + BLOCK]), BUCKETS))
        for own, row in zip(counts, rows[start:start + BLOCK], strict=True):
            own[np.frombuffer(row["buckets"], "<u2")] = np.frombuffer(row["counts"], "<u4")
        weights[start:start + BLOCK] = weigh_terms(counts, rarity)
    axes = latent_axes(weights)
    return QualityModel(rarity, axes, _unit(weights @ axes), np.array([r["label"] for r in rows], np.float32))


def vote(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """The share of label 1 among the nearest labelled texts, weighted by cosine."""
    prior = float(model.labels.sum() + 0.5) / (len(model.labels) + 1)
    if not len(model.labels):
        return np.full(len(texts), prior)
    cosines = _unit(weigh_terms(count_terms(texts), model.rarity) @ model.axes) @ model.vectors.T
    nearest = np.argpartition(-cosines, min(NEIGHBOURS, len(model.labels)) - 1, axis=1)[:, :NEIGHBOURS]
    weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(np.float64)
    total = weight.sum(1)
    return np.where(total > 0, (weight * model.labels[nearest]).sum(1) / np.where(total > 0, total, 1), prior)


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` for every row, repeated ones too: how likely the text has label 1. Null and
    empty texts have no neighbours and get the share of label 1 among all labels."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, 1):
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(vote(block.column(1), shared.value))], ["key", "score"])

    keyed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return keyed.mapInArrow(score, f"key {keyed.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document. One fold in four is held out from learning."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    own = held_out(F.col("doc_id"), 4, 2)
    scores = score_quality(docs, fit_quality(docs, labels.where(~own)))
    return scores.select("doc_id", own.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
