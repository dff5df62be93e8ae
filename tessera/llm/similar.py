"""Near-duplicate documents: an exact Jaccard join on word shingles, by size and weight.

First, counting leaves only shingles that occur in more than one document, and only documents
made of them for the most part; no other can reach the similarity. Linked sets share rare
shingles, so each set is searched by its rarest ones. Sets with few of those to search are
small: all their pairs of shingles are enumerated, and two small sets must share such a pair.
Sets with many are large: they scan the inverted lists of single shingles, which hold the
small sets too. The boundary between the two is where the estimated cost is least.

Groups of near copies don't grow into all their pairs. Each set is first compared with the most
central one in its lists; only sets that are still in different components are then compared
in pairs, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..graph.components import component_labels
from ..session import run_dir
from ..tables import read_table
from .words import mix, shingle_sets, small_batches

HEAD = np.dtype([("row", "<u8"), ("key", "<i8"), ("known", "?"), ("size", "<i8"), ("set", "<u8")])
#: Rows of both shuffles. ``heads`` describes documents; ``rows``, ``counts`` and ``shingles`` say which
#: documents have which shingles; a shingle without a document only tells that others have it.
PACKED = "part int, settled boolean, heads binary, rows binary, counts binary, shingles binary"
FIELDS = pa.schema([("part", pa.int32()), ("settled", pa.bool_()), *[(c, pa.binary()) for c in ("heads", "rows", "counts", "shingles")]])
LONGEST_ENUMERATED = 64
REPRESENTATIVES = 1  # comparisons of each set with a central one, before the rest in pairs


def _grouped(part: np.ndarray, rows: np.ndarray, shingles: np.ndarray, settled: bool) -> Iterator[dict]:
    """Shingles with their documents, packed by part. Neighbours with equal ``rows`` share one entry."""
    order = np.argsort(part, kind="stable")
    part, rows, shingles = part[order], rows[order], shingles[order]
    edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else np.zeros(1, int)
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        own = rows[a:b]
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        yield {"part": int(part[a]), "settled": settled, "rows": own[first].tobytes(),
               "counts": np.diff(np.append(first, b - a)).astype("<u4").tobytes(), "shingles": shingles[a:b].tobytes()}


def _repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which stand first among equals."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    same = ordered[1:] == ordered[:-1]
    more, first = np.zeros(len(values), bool), np.ones(len(values), bool)
    more[order[1:]] |= same
    more[order[:-1]] |= same
    first[order[1:]] = ~same
    return more, first


def _split(parts: int, width: int):
    """Cut texts into shingles. Those that occur twice in a batch are known to be shared and go
    on with their documents; the others go where all equal shingles meet."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2, 4 << 20):
            shingles, at = shingle_sets(batch.column(2), width)
            sizes = np.diff(at)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
            heads = np.zeros(len(sizes), HEAD)
            heads["set"], heads["size"] = mix(sums[at[1:]] - sums[at[:-1]]), sizes
            heads["known"], heads["key"] = np.asarray(batch.column(0).is_valid()), np.asarray(batch.column(0).fill_null(0))
            heads["row"] = mix(heads["set"] ^ np.asarray(batch.column(1)).view(np.uint64))
            rows = np.repeat(heads["row"], sizes)
            shared, first = _repeated(shingles)
            home = (heads["row"] % np.uint64(parts)).astype(np.int32)
            out = [{"part": int(p), "settled": True, "heads": heads[home == p].tobytes()} for p in np.unique(home)]
            out += _grouped((rows[shared] % np.uint64(parts)).astype(np.int32), rows[shared], shingles[shared], True)
            for some, owner in ((~shared, rows), (shared & first, np.zeros_like(rows))):
                out += _grouped((shingles[some] % np.uint64(parts)).astype(np.int32), owner[some], shingles[some], False)
            yield pa.RecordBatch.from_pylist(out, FIELDS)
    return split


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    joined = lambda name, kind: np.frombuffer(b"".join(x for x in table[name].to_pylist() if x), kind)
    return np.repeat(joined("rows", "<u8"), joined("counts", "<u4")), joined("shingles", "<u8")


def _meet(parts: int):
    """Find the shingles that documents of several batches have."""
    def meet(table: pa.Table) -> pa.Table:
        settled = np.asarray(table["settled"])
        rows, shingles = _unpack(table.filter(pa.array(~settled)))
        found = _repeated(shingles)[0] & (rows != 0)
        order = np.flatnonzero(found)[np.argsort(rows[found], kind="stable")]
        new = list(_grouped((rows[order] % np.uint64(parts)).astype(np.int32), rows[order], shingles[order], True))
        return pa.concat_tables([table.filter(pa.array(settled)), pa.Table.from_pylist(new, FIELDS)])
    return meet


def _gather(least: int):
    """One row for each document; ``shingles`` are its shared ones, if they are enough for a link."""
    def gather(table: pa.Table) -> pa.Table:
        heads = np.frombuffer(b"".join(x for x in table["heads"].to_pylist() if x), HEAD)
        rows, shingles = _unpack(table)
        order = np.lexsort((shingles, rows))
        rows, shingles = rows[order], shingles[order]
        new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1])])[:len(rows)]
        rows, shingles = rows[new], shingles[new].view(np.int64)
        start, end = np.searchsorted(rows, heads["row"]), np.searchsorted(rows, heads["row"], "right")
        enough = (100 * (end - start) >= least * heads["size"]) & (heads["size"] > 0)
        sets = [shingles[a:b] if ok else None for a, b, ok in zip(start, end, enough, strict=True)]
        return pa.table({"key": pa.array(heads["key"], mask=~heads["known"]), "size": heads["size"], "set": heads["set"].view(np.int64),
                         "shingles": pa.array(sets, pa.list_(pa.int64()))})
    return gather


def shared_shingles(docs: DataFrame, key: str, text: str, width: int, least: int) -> DataFrame:
    """``key, size, set, shingles`` for each document: how many distinct shingles it has, a hash of
    them all, and those that other documents have too, or null where these can't suffice."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(key).alias("id"), F.col(text).alias("text")).mapInArrow(_split(parts, width), PACKED)
    met = cut.groupBy("part").applyInArrow(_meet(parts), PACKED)
    return met.groupBy("part").applyInArrow(_gather(least), "key long, size long, set long, shingles array<long>")


def _searched(sets: DataFrame, least: int) -> DataFrame:
    """Add ``rare``: the shingles by which a set is searched, rarest first, with their counts. Two linked
    sets share at least two of them, and at least one that is not the last."""
    each = sets.select("set", "size", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").count().where("count > 1")
    ordered = each.join(counts, "shingle").groupBy("set", "size").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("rare"))
    needed = F.ceil(F.col("size") * least / 100)
    length = F.size("rare") - needed + 2  # shingles of this set alone would come first, and match nothing
    return ordered.withColumn("own", F.col("size") - F.size("rare")).where(length >= 2).withColumn("rare", F.slice("rare", 1, length.cast("int")))


def _boundary(searched: DataFrame) -> int:
    """The number of rare shingles up to which enumerating pairs costs less than scanning lists. A
    list is first compared with one member, so its cost grows slowly with its length."""
    n = F.size("rare")
    scan = F.aggregate("rare", F.lit(0.0), lambda total, x: total + 1 + F.log2(x["count"]))
    costs = searched.groupBy(F.least(n, F.lit(LONGEST_ENUMERATED + 1)).alias("n")).agg(F.sum(n * (n - 1) / 2).alias("pairs"), F.sum(scan).alias("scan")).collect()
    total = lambda x: sum(r["pairs"] if r["n"] <= x else r["scan"] for r in costs)
    return min(range(1, LONGEST_ENUMERATED + 1), key=total)


def _lists(searched: DataFrame, labels: DataFrame | None, boundary: int) -> tuple[DataFrame, DataFrame]:
    """The lists that still hold sets of different components: their members, and for each list its
    ``first``, the large set with the fewest shingles of its own.

    Two sets of one list are candidates if the list is of a pair of shingles or one of them is large.
    ``room`` is how many shingles a set can share at most if it shares none before those of the list."""
    if labels is None:
        searched = searched.withColumn("component", F.col("set"))
    else:
        searched = searched.join(labels.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    large, count = F.size("rare") > boundary, F.size("rare")
    entry = lambda room, *shingles: F.struct(room.cast("int").alias("room"), F.xxhash64(*shingles).alias("list"))
    left = F.col("size") - F.col("own")
    single = F.transform(F.slice("rare", 1, count - 1), lambda x, i: entry(left - i, x["shingle"]))
    pairs = F.flatten(F.transform("rare", lambda x, i: F.transform(F.slice("rare", i + 2, count), lambda y, j: entry(left - i - j, x["shingle"], y["shingle"]))))
    columns = ["set", "size", "own", "component"]
    lists = (searched.select(*columns, large.alias("large"), F.lit(False).alias("paired"), F.inline(single))
             .union(searched.where(~large).select(*columns, F.lit(False), F.lit(True), F.inline(pairs))))
    mixed = (lists.groupBy("list", "paired").agg(F.min(F.struct(~F.col("large"), "own", "set", "size", "component", "large", "room")).alias("first"),
                                                 F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x <> y and (paired or first.large)").drop("x", "y"))
    return lists, mixed


def _linked(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The pairs ``a, b`` whose Jaccard similarity is at least ``least`` percent."""
    side = lambda name: sets.select(F.col("set").alias(name), F.col("size").alias(f"size_{name}"), F.col("shingles").alias(f"shingles_{name}"))
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= least * (F.col("size_a") + F.col("size_b") - both)).select("a", "b")


def _possible(x: str, y: str, least: int) -> Column:
    """Whether two sets of a list have room for as many common shingles as their sizes ask for."""
    return F.least(f"{x}room", f"{y}room") * (100 + least) >= least * (F.col(f"{x}size") + F.col(f"{y}size"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, least: int = 75) -> DataFrame:
    """One row for every row of ``docs``: its key, ``n_shingles`` and ``component_id``, the smallest key
    that can be reached over links.

    Documents link when their sets of distinct ``width``-word shingles have a Jaccard similarity of at
    least ``least`` percent; every such link counts. Documents with fewer words have one shingle, their
    whole sequence. Null, empty and blank texts link with nothing. Repeated rows link like copies; a
    null key stays null unless the document links with one that has a key."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "similar")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    every = saved(shared_shingles(docs, key, text, width, least), "documents")
    sets = saved(every.where("shingles is not null").groupBy("set").agg(
        F.min("key").alias("least"), F.first("size").alias("size"), F.first("shingles").alias("shingles")), "sets")
    searched = saved(_searched(sets, least), "searched")
    boundary, links, labels = _boundary(searched), None, None
    for turn in range(REPRESENTATIVES):  # each set is compared with the most central one in its lists
        lists, mixed = _lists(searched, labels, boundary)
        near = (lists.join(mixed, ["list", "paired"]).where((F.col("component") != F.col("first.component")) & _possible("", "first.", least))
                .groupBy("set").agg(F.min(F.struct("first.own", "first.set")).alias("first")).select(F.col("set").alias("a"), F.col("first.set").alias("b")))
        new = _linked(near, sets, least)
        links = saved(new if links is None else links.union(new), f"links-{turn}")
        labels = component_labels(links)
    lists, mixed = _lists(searched, labels, boundary)
    apart = saved(lists.join(mixed.drop("first"), ["list", "paired"]), "apart")  # then all that are still apart, pair by pair
    x, y = apart.alias("x"), apart.alias("y")
    pairs = x.join(y, (F.col("x.list") == F.col("y.list")) & (F.col("x.paired") == F.col("y.paired")) & (F.col("x.set") > F.col("y.set"))
                   & (F.col("x.component") != F.col("y.component")) & (F.col("x.paired") | F.col("x.large") | F.col("y.large"))
                   & _possible("x.", "y.", least)).select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()
    labels = component_labels(links.union(_linked(saved(pairs, "pairs"), sets, least)))
    named = sets.select("set", "least").join(labels.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = named.groupBy("component").agg(F.min("least").alias("smallest"))
    found = named.join(smallest, "component").select("set", "smallest")
    return (every.drop("shingles").withColumn("set", F.when(F.col("size") > 0, F.col("set"))).join(found, "set", "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("smallest", "key").alias("component_id")))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
