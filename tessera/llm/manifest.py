"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

The tree is built by time-forward processing. Its nodes are labelled so that children come before
their parent, and every finished node sends its digest to the parent through a priority queue
ordered by label. Within a block of consecutive nodes the queue is a heap; digests for nodes above
the block go to a table that Spark sorts by label for the next sweep. Then a reversed sweep, from
the root down, delivers to each node the part of the proof that it shares with its siblings.

A node's digest is the SHA-256 of its children's hex digests, one after the other; a node has up
to eight children.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rowid import add_row_id
from ..session import run_dir
from ..tables import read_table

FANOUT = 8
LEVELS = 3  # that one sweep goes up
BLOCK = FANOUT**LEVELS
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PATH = "array<struct<before string, after string>>"


def digest(*columns: Column | str) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and the value; null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in texts]), 256)


def join_digests(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def sweep_up(digests: list[str], levels: int) -> list[list[str]]:
    """The digests of each level above consecutive leaves, the leaves first.

    A label is a level and a place; the smallest label in the queue has all its children waiting."""
    tree = [digests] + [[] for _ in range(levels)]
    queue = [(1, place // FANOUT, place, d) for place, d in enumerate(digests)] if levels else []  # sorted, so it is a heap
    while queue:
        level, node = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, node):
            children.append(heapq.heappop(queue)[3])
        own = join_digests(children)
        tree[level].append(own)
        if level < levels:
            heapq.heappush(queue, (level + 1, node // FANOUT, node, own))
    return tree


def sweep_down(tree: list[list[str]], above: list) -> list[list]:
    """For each leaf of ``tree`` the digests before and after its own on every level, and then those of ``above``."""
    paths = [above]
    for level in reversed(tree[:-1]):
        runs = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
        paths = [[("".join(run[:i]), "".join(run[i + 1:])), *path] for path, run in zip(paths, runs, strict=True) for i in range(len(run))]
    return paths


def _levels(nodes: int) -> int:
    """How far a sweep goes up in a tree that has so many nodes on this level."""
    return next(i for i in range(LEVELS + 1) if i == LEVELS or FANOUT**i >= nodes)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, which follow each other."""
    held, known = [], None
    for batch in batches:
        tree, block = batch["tree"], batch["block"]
        more = max(0, batch.num_rows - 1)
        new = pc.or_(pc.not_equal(tree[1:], tree[:more]), pc.not_equal(block[1:], block[:more]))
        for start, end in itertools.pairwise([*np.flatnonzero(np.append(batch.num_rows > 0, new)), batch.num_rows]):
            key = tree[start].as_py(), block[start].as_py()
            if held and key != known:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            known = key
    if held:
        yield pa.Table.from_batches(held)


def _finish_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: its top node, placed among the other tops of its tree."""
    for group in _groups(batches):
        tree, block, nodes = (group[c][0].as_py() for c in ("tree", "block", "nodes"))
        top = sweep_up(group["digest"].to_pylist(), _levels(nodes))[-1][0]
        yield pa.RecordBatch.from_pylist([{"tree": tree, "place": block, "digest": top, "nodes": -(-nodes // BLOCK)}])


def _deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node's ``row`` with its path to the root. The first row of a block brings the path of its top node."""
    for group in _groups(batches):
        subroot, root, above = (group[c][0].as_py() for c in ("subroot", "root", "path"))
        nodes = group.slice(1).combine_chunks()
        tree = sweep_up(nodes["digest"].to_pylist(), _levels(nodes["nodes"][0].as_py()))
        paths = sweep_down(tree, [(step["before"], step["after"]) for step in above])
        steps = pa.StructArray.from_arrays([pa.array([step[side] for path in paths for step in path], pa.string()) for side in (0, 1)], ["before", "after"])
        ends = np.arange(len(paths) + 1, dtype=np.int32) * len(paths[0])
        yield pa.RecordBatch.from_arrays([nodes["row"].chunk(0), pa.array([subroot] * len(paths), pa.string()), pa.array([root] * len(paths), pa.string()),
                                          pa.ListArray.from_arrays(pa.array(ends), steps)], ["row", "subroot", "root", "path"])


def _in_blocks(nodes: DataFrame, *order: str) -> DataFrame:
    """The nodes of each block together and in order."""
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return nodes.repartition(tasks, "tree", "block").sortWithinPartitions("tree", "block", *order)


def grow(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The levels at which sweeps begin, the leaves first, until every tree has a single node.

    ``leaves`` has ``tree`` (not null), ``place`` (gapless from 0 in each tree), ``digest``, ``nodes``
    (how many there are in the tree) and ``row`` (a struct to give back with the proof)."""
    spark, levels = leaves.sparkSession, []
    block = F.floor(F.col("place") / BLOCK).alias("block")
    while True:
        leaves.write.parquet(f"{folder}/{len(levels)}")
        levels.append(spark.read.parquet(f"{folder}/{len(levels)}"))
        if (levels[-1].agg(F.max("nodes")).first()[0] or 0) <= 1:
            return levels
        tops = _in_blocks(levels[-1].select("tree", block, "place", "digest", "nodes"), "place").mapInArrow(_finish_blocks, "tree string, place long, digest string, nodes long")
        leaves = tops.withColumn("row", F.struct("tree", "place"))


def deliver(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``row, subroot, root, path`` of every leaf. ``tops`` has ``tree, subroot, root, path`` of each tree."""
    tops = tops.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(levels):
        single = level is levels[-1]  # its nodes are the tops themselves, which needs no sweep
        at = F.col("place") if single else F.floor(F.col("place") / BLOCK)
        nodes = level.select("tree", at.alias("block"), "place", "digest", "nodes", "row")
        heads = tops.select("tree", F.col("place").alias("block"), "subroot", "root", "path")
        if single:
            found = nodes.join(heads, ["tree", "block"]).select("row", "subroot", "root", "path")
        else:
            both = heads.withColumn("place", F.lit(-1).cast("long")).unionByName(nodes, allowMissingColumns=True)
            found = _in_blocks(both, "place").mapInArrow(_deliver, f"row {level.schema['row'].dataType.simpleString()}, subroot string, root string, path {PATH}")
        if level is not levels[0]:
            tops = found.select("row.*", "subroot", "root", "path")
    return found


def merkle_proofs(rows: DataFrame, tree: str, order: str, digest: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row.

    Rows with equal ``tree`` (null is a group, too) form a tree with the digest ``subroot``, its
    leaves ordered by ``order``, nulls first, and then by ``digest``, so that repeated rows don't
    disturb the result. The trees, ordered by name, form another one with the digest ``root``.
    ``path`` leads from the leaf to the root: the joined digests before and after the own one on
    each level. An empty table gives an empty one. Columns named like the new ones are replaced."""
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "manifest")
    rows = rows.drop("subroot", "root", "path")
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # null comes before all names
    rows.select(name.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("row")).write.parquet(f"{folder}/rows")
    numbered = add_row_id(spark.read.parquet(f"{folder}/rows"), [F.col("tree"), F.col("order").asc_nulls_first(), F.col("digest")], name="number")
    trees = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("nodes"))
    leaves = numbered.join(trees, "tree").select("tree", (F.col("number") - F.col("first")).alias("place"), "digest", "nodes", "row")
    levels = grow(leaves, f"{folder}/trees")
    subroots = add_row_id(levels[-1].select("tree", "digest"), [F.col("tree")], name="number")
    upper = grow(subroots.select(F.lit("").alias("tree"), (F.col("number") - 1).alias("place"), "digest", F.lit(levels[-1].count()).cast("long").alias("nodes"),
                                 F.struct("tree", "digest").alias("row")), f"{folder}/subroots")
    top = upper[-1].select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    paths = deliver(upper, top).select("row.tree", F.col("row.digest").alias("subroot"), "root", "path")
    return deliver(levels, paths).select("row.*", "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proofs of all documents, one tree for each language, and a trial: a third of the documents are
    changed to small letters, and their proofs must fail wherever that altered the text."""
    docs = read_table(spark, sf_dir, "documents")
    leaf = lambda text: digest("doc_id", "source", "lang", "n_chars", text)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf(F.translate("text", UPPER, LOWER)))
    proofs = merkle_proofs(docs.select("doc_id", "lang", leaf("text").alias("leaf"), changed.alias("changed")), "lang", "doc_id", "leaf")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    folded = fold(F.coalesce("changed", "leaf"), F.col("path"))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
