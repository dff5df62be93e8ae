"""Whitened embeddings from exact integer statistics.

Entries become integers in steps of 1/64. The bits of all integers of one dimension are packed
across rows: 64 rows share a machine word for each bit. The sum of products of two dimensions is
then a weighted count of the bits that two words have in common, so it is exact at any size. The
products are centred as integers before anything is rounded, and only the finished covariance
matrix goes to the eigenvalue solver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..tables import read_table

STEPS = 64  # integers for each unit of an entry
ORIGIN = 1_000_000
LARGEST = float(1 << 45)  # entries beyond this many steps count as this
WORDS = 1 << 20  # words that are combined at once
FLAT = 1e-10  # a direction with less than this share of the variance counts as flat


class Whitening(NamedTuple):
    """What was learned from the different vectors of one length."""

    n: int
    low: int
    width: int  # bits of the largest integer above ``low``
    sums: np.ndarray  # of each dimension, above ``low``
    axes: np.ndarray  # one column for each component, scaled to variance 1
    explained: np.ndarray
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector has entries, none of them null or non-finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def integers(vector: Column) -> Column:
    """Each entry in whole steps, counted from far below zero."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(LARGEST)), F.lit(-LARGEST))) + ORIGIN)


def _rows(column: pa.Array, low: int, dimensions: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, dimensions) - low


def bit_planes(values: np.ndarray, width: int) -> np.ndarray:
    """``[bit, dimension, word]``: each bit of each column of non-negative ``values``, packed over the rows."""
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    padded[:len(values)] = values
    return np.stack([np.ascontiguousarray(np.packbits((padded >> b & 1).astype(np.uint8), axis=0).T).view(np.uint64) for b in range(width)])


def cross_products(planes: np.ndarray, kind: type) -> np.ndarray:
    """Sums of products of all pairs of columns, by counting the bits that their planes share."""
    width, dimensions, words = planes.shape
    total = np.zeros((dimensions, dimensions), kind)
    few = max(1, WORDS // (dimensions * max(1, words)))
    for a in range(width):
        for b in range(a, width):
            shared = np.concatenate([np.bitwise_count(planes[a, i:i + few, None] & planes[b]).sum(2, dtype=np.int64) for i in range(0, dimensions, few)])
            total += (shared if a == b else shared + shared.T).astype(kind) * (1 << a + b)
    return total


def _scatter(low: int, width: int, dimensions: int):
    """``i, j, total``: sums of products of columns ``i`` <= ``j``, and with ``i`` = -1 the sums of each column ``j``."""
    kind = np.int64 if 2 * width < 22 else object  # products of fewer bits fit a long for 2 ** 40 rows

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, sums = np.zeros((dimensions, dimensions), kind), np.zeros(dimensions, kind)
        for batch in batches:
            planes = bit_planes(_rows(batch.column(0), low, dimensions), width)
            products += cross_products(planes, kind)
            sums += sum(np.bitwise_count(p).sum(1, dtype=np.int64).astype(kind) * (1 << b) for b, p in enumerate(planes))
        i, j = np.triu_indices(dimensions)
        total = [Decimal(int(x)) for x in (*products[i, j], *sums)]
        i, j = np.append(i, np.full(dimensions, -1)), np.append(j, np.arange(dimensions))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total, pa.decimal128(38, 0))], ["i", "j", "total"])
    return scatter


def _centred(rows: np.ndarray, model: Whitening) -> np.ndarray:
    """``n`` times each entry less the sum of its dimension, exact."""
    kind = np.int64 if model.width + model.n.bit_length() < 62 else object
    return model.n * rows.astype(kind) - model.sums.astype(kind)


def _whitened(centred: np.ndarray, model: Whitening) -> np.ndarray:
    return (centred / model.n).astype(np.float64) @ model.axes


def _second_moments(model: Whitening):
    """``i, j, total`` of the whitened vectors, ``i`` = -1 for plain sums."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = model.axes.shape[1]
        total = np.zeros((size + 1, size))
        for batch in batches:
            own = _whitened(_centred(_rows(batch.column(0), model.low, len(model.sums)), model), model)
            total += np.concatenate([own.sum(0, keepdims=True), own.T @ own])
        i, j = np.divmod(np.arange(total.size), size)
        yield pa.RecordBatch.from_arrays([pa.array(i - 1), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])
    return moments


def _fit(distinct: DataFrame, dimensions: int, n: int, low: int, high: int, components: int) -> Whitening:
    width = (high - low).bit_length()
    covariance = np.zeros((dimensions, dimensions), object)
    sums = np.zeros(dimensions, object)
    # At most one row for each pair of dimensions, whatever the number of vectors.
    for i, j, total in distinct.mapInArrow(_scatter(low, width, dimensions), "i long, j long, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total")).collect():
        if i < 0:
            sums[j] = int(total)
        else:
            covariance[i, j] = covariance[j, i] = int(total)
    covariance = ((n * covariance - np.outer(sums, sums)) / n**2).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    spread = covariance.trace()
    kept = np.flatnonzero(values > FLAT * spread)[:components]
    model = Whitening(n, low, width, sums, vectors[:, kept] / np.sqrt(values[kept]), values[kept] / (spread or 1), 0.0)
    moments = np.zeros((len(kept) + 1, len(kept)))
    if len(kept):
        for i, j, total in distinct.mapInArrow(_second_moments(model), "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect():
            moments[i + 1, j] = total / n
    error = np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(len(kept)))
    return model._replace(identity_error=float(error.max(initial=0)))


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 16) -> dict[int, Whitening]:
    """Learn from each different vector once, by vector length; copies don't weigh more.

    Vectors without entries or with a null or non-finite one are ignored. Vectors of different
    lengths have nothing in common and get a model each. Flat directions give no component, so equal
    vectors give none at all."""
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "whitening")
    value = F.col(vector).cast("array<double>")
    vectors.where(usable(value)).select(integers(value).alias("x")).distinct().withColumn("length", F.size("x")).write.parquet(folder)
    distinct = spark.read.parquet(folder)
    found = distinct.groupBy("length").agg(F.count("*"), F.min(F.array_min("x")), F.max(F.array_max("x"))).collect()
    return {length: _fit(distinct.where(F.col("length") == length).select("x"), length, n, low, high, components) for length, n, low, high in found}


def whiten_vectors(vectors: DataFrame, models: dict[int, Whitening], key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, length, whitened, deviation`` for every row with a usable vector; others are dropped.

    ``whitened`` has one entry for each component. ``deviation`` is the squared distance from the
    mean times ``n`` squared, an exact integer; null where that is beyond a long."""
    value = F.col(vector).cast("array<double>")
    rows = vectors.where(usable(value)).select(F.col(key).alias("key"), integers(value).alias("x"))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(1).value_lengths())
            for length in np.unique(lengths):
                own, model = batch.filter(pa.array(lengths == length)), models[int(length)]
                centred = _centred(_rows(own.column(1), model.low, int(length)), model)
                fits = (centred.astype(np.float64) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                deviation = np.where(fits, (centred * centred).sum(1), 0).astype(np.int64)
                yield pa.RecordBatch.from_arrays([own.column(0), pa.array(np.full(own.num_rows, length, np.int32)), pa.array(list(_whitened(centred, model)), pa.list_(pa.float64())),
                                                  pa.array(deviation, mask=~fits)], ["key", "length", "whitened", "deviation"])

    return rows.mapInArrow(whiten, f"key {rows.schema['key'].dataType.simpleString()}, length int, whitened array<double>, deviation long").withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, one row each."""
    vectors = read_table(spark, sf_dir, "embeddings")
    models = fit_whitening(vectors)
    known = spark.createDataFrame([(length, m.n, m.explained.tolist(), m.identity_error) for length, m in models.items()],
                                  "length int, n long, explained array<double>, identity_error double")
    rows = whiten_vectors(vectors, models).join(F.broadcast(known), "length")  # one row for each vector length
    return rows.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", "at").alias("explained"), "identity_error")
