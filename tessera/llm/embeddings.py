"""Near-duplicate embeddings by lattice hashing.

Random projections take a unit vector to points in eight dimensions, where E8 is the densest
lattice. The nearest lattice points of two projections form a cell of one hash table; each
vector is also entered in the neighbouring cells beyond the nearest walls. Vectors that share
a cell are candidates, and their cosine is then computed in double precision.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..graph.components import component_labels
from ..session import run_dir
from ..tables import read_table

TABLES = 16
SCALE = 3.5  # length of a unit vector of 64 dimensions before projection; a longer one meets smaller cells
BLOCK = 1024  # vectors of a crowded cell that are compared at once


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    near = np.rint(points)
    error = points - near
    odd = near.sum(-1) % 2 != 0
    worst = np.abs(error).argmax(-1)[..., None]
    step = np.where(np.take_along_axis(error, worst, -1) >= 0, 1.0, -1.0) * odd[..., None]
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + step, -1)
    return near


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest points of E8: integers with an even sum, or those moved by one half."""
    whole, half = _nearest_d8(points), _nearest_d8(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(-1) <= ((points - half) ** 2).sum(-1)
    return np.where(closer[..., None], whole, half)


@functools.lru_cache(maxsize=8)
def _projections(dimensions: int) -> np.ndarray:
    random = np.random.default_rng(8)
    return SCALE * np.sqrt(dimensions / 64) * np.stack([np.linalg.qr(random.normal(size=(max(dimensions, 8), 8)))[0][:dimensions] for _ in range(2 * TABLES)])


def cells(unit: np.ndarray) -> np.ndarray:
    """The cells of unit vectors, three in each table, as 64-bit numbers."""
    points = np.einsum("nd,tdk->ntk", unit, _projections(unit.shape[1]))
    home = nearest_e8(points)
    beside = nearest_e8(home + 2.2 * (points - home))
    weights = np.random.default_rng(88).integers(1, 2**63, (2 * TABLES, 8), dtype=np.uint64) | np.uint64(1)
    code = lambda x: ((2 * x).astype(np.int64).view(np.uint64) * weights).sum(-1, dtype=np.uint64).reshape(-1, TABLES, 2)
    home, beside = code(home), code(beside)
    both = np.concatenate([home[..., 0] + home[..., 1], beside[..., 0] + home[..., 1], home[..., 0] + beside[..., 1]], axis=1)
    both ^= both >> np.uint64(29)
    return (both * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, room`` for each vector and cell; rooms of other labels or lengths differ."""
    for batch in batches:
        nodes, salts = (np.asarray(batch.column(i)) for i in (0, 1))
        lengths = np.array([len(v) for v in batch.column(2)])
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            rooms = np.sort(cells(_unit(batch.column(2).take(pa.array(own)))) ^ salts[own, None], axis=1)
            new = np.concatenate([np.ones((len(own), 1), bool), rooms[:, 1:] != rooms[:, :-1]], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(nodes[own], new.sum(1))), pa.array(rooms[new])], ["node", "room"])


def _compare(least: float):
    """For each room: how many copies of other vectors each vector links with, and a vector of
    its linked group. A pair that shares several rooms counts in the one with the least number."""
    def one(room: int, first: int, second: int, rows: pa.Table) -> pa.RecordBatch | None:
        unit, nodes, copies, block = _unit(rows["vector"].combine_chunks()), *(np.asarray(rows[c]) for c in ("node", "copies", "block"))
        a, b = np.nonzero(np.triu(unit @ unit.T >= least - 1e-9, 1))
        keep = (block[a] != block[b]) if first != second else np.ones(len(a), bool)
        a, b = a[keep], b[keep]
        if not len(a):
            return None
        exact = np.einsum("nd,nd->n", unit[a], unit[b]) >= least
        a, b = a[exact], b[exact]
        rooms = cells(unit) ^ np.asarray(rows["salt"])[:, None]
        counted = np.zeros(len(nodes), np.int64)
        for start in range(0, len(a), 4096):
            i, j = a[start:start + 4096], b[start:start + 4096]
            shared = np.where((rooms[i][:, :, None] == rooms[j][:, None, :]).any(2), rooms[i], np.iinfo(np.int64).max).min(1) == room
            np.add.at(counted, i[shared], copies[j[shared]])
            np.add.at(counted, j[shared], copies[i[shared]])
        group = np.arange(len(nodes))
        while True:  # the least number among linked vectors spreads
            before = group.copy()
            np.minimum.at(group, a, group[b])
            np.minimum.at(group, b, group[a])
            group = group[group]
            if (group == before).all():
                break
        own = np.unique(np.concatenate([a, b]))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (nodes[own], nodes[group[own]], counted[own])], ["node", "other", "links"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = lambda b: list(zip(*[b.column(i).to_pylist() for i in range(3)], strict=True))
        parts = ((k, b.slice(s, e - s)) for b in batches for k, s, e in _stretches(key(b)))
        for (room, first, second), group in itertools.groupby(parts, key=lambda p: p[0]):
            rows = pa.Table.from_batches([p[1] for p in group])
            if rows.num_rows > 1 and (found := one(room, first, second, rows)):
                yield found
    return compare


def _stretches(keys: list) -> Iterator[tuple]:
    start = 0
    for key, same in itertools.groupby(keys):
        end = start + sum(1 for _ in same)
        yield key, start, end
        start = end


def near_vectors(vectors: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row for every row of ``vectors``: its key, ``n_links`` (other rows linked directly) and
    ``component_id`` (the smallest key reachable by links).

    Rows link when their labels are equal and their cosine is at least ``least``; about one link
    in a hundred at exactly that cosine is missed, and fewer above it. Vectors that are null,
    empty, zero or hold a null or non-finite number, and those with a null label, link with
    nothing, nor do vectors of different lengths. Equal vectors count as one with copies, so a
    crowd of them costs one comparison. Crowded cells are compared in blocks, none left out."""
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "near-vectors")
    value = F.col(vector).cast("array<double>")
    usable = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    node = F.when(F.coalesce(usable, F.lit(False)) & F.col(label).isNotNull(), F.xxhash64(F.col(label), value))
    rows = vectors.select(F.col(key).alias("_key"), node.alias("node"), F.xxhash64(label, F.size(value)).alias("salt"), value.alias("vector"))
    (rows.where("node is not null").groupBy("node")
     .agg(F.count("*").alias("copies"), F.min("_key").alias("least"), F.first("salt").alias("salt"), F.first("vector").alias("vector"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    distinct.select("node", "salt", "vector").mapInArrow(_enter, "node long, room long").write.parquet(f"{folder}/rooms")
    rooms = spark.read.parquet(f"{folder}/rooms")
    crowded = rooms.groupBy("room").count().where("count > 1").select("room", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    entries = rooms.join(crowded, "room").withColumn("block", F.pmod(F.xxhash64("node", "room"), F.col("blocks")))
    entries = (entries.withColumn("beside", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("room", F.least("block", "beside").alias("first"), F.greatest("block", "beside").alias("second"), "block", "node"))
    together = (entries.join(distinct.drop("least"), "node").select("room", "first", "second", "block", "node", "copies", "salt", "vector")
                .repartition("room", "first", "second").sortWithinPartitions("room", "first", "second"))
    together.mapInArrow(_compare(least), "node long, other long, links long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labels = distinct.select("node", "copies", "least").join(component_labels(links.select("node", "other")), "node", "left")
    labels = labels.withColumn("component", F.coalesce("component", "node"))
    smallest = labels.groupBy("component").agg(F.min("least").alias("smallest"))
    found = (labels.join(smallest, "component").join(counts, "node", "left")
             .select("node", "smallest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.select("_key", "node").join(found, "node", "left")
            .select(F.col("_key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("smallest", "_key").alias("component_id")))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings; one of each component is marked to be kept."""
    found = near_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
