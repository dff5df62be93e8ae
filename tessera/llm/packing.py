"""Packing documents into sequences of fixed length by linear grouping and best fit.

The plan needs only how many pieces have each length, so its size depends on the sequence
length and not on the corpus. Large lengths are rounded up within groups of equal
cardinality; with so few sizes, the best mix of configurations (sets of sizes that fill a
sequence) is a small linear program, solved by column generation. Then the real lengths
take the places of the rounded ones, and the rest goes to the sequence where it fits best.
Spark numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir
from ..tables import read_table
from .token_ids import default_tokenizer, id_encoder

GROUPS = 24
PIECES = "key {}, piece int, start long, length long, ids_crc32 long"


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """``(pieces of each size, sequences)`` that nearly meet the demand with the fewest
    sequences: the linear optimum by column generation, rounded down."""
    size, need = np.array(sizes), np.array(demand, float)
    columns = np.diag(capacity // size).astype(float)
    for _ in range(40 * len(sizes)):
        worth = np.linalg.solve(columns.T, np.ones(len(size)))
        best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for c in range(int(size.min()), capacity + 1):  # the configuration worth most
            value = np.where(size <= c, best[np.maximum(c - size, 0)] + worth, -1.0)
            i = int(value.argmax())
            best[c], last[c] = (value[i], i) if value[i] > best[c - 1] + 1e-12 else (best[c - 1], -1)
        if best[capacity] <= 1 + 1e-7:
            break
        new, c = np.zeros(len(size)), capacity
        while c > 0:
            if last[c] < 0:
                c -= 1
            else:
                new[last[c]] += 1
                c -= int(size[last[c]])
        used, change = np.linalg.solve(columns, need), np.linalg.solve(columns, new)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        columns[:, int(ratio.argmin())] = new
    used = np.floor(np.linalg.solve(columns, need) + 1e-6).astype(int)
    return [(tuple(int(v) for v in columns[:, j]), int(n)) for j, n in enumerate(used) if n > 0]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Runs of equal sequences for ``counts`` pieces of each length: ``(how many sequences,
    [(length, pieces of it in each sequence), ...])``. Every piece has exactly one place."""
    left = {length: n for length, n in counts.items() if n > 0}
    runs: list[list] = []
    large = sorted((length for length in left if capacity // 8 < length < capacity), reverse=True)
    total, groups = sum(left[x] for x in large), []
    for length in large:  # groups of nearly equal cardinality, each with its largest length first
        if not groups or groups[-1][1] >= total / GROUPS:
            groups.append([length, 0, []])
        groups[-1][1] += left[length]
        groups[-1][2].append(length)
    if groups:
        for picks, sequences in configurations([g[0] for g in groups], [g[1] for g in groups], capacity):
            wanted = [i for i, n in enumerate(picks) for _ in range(n)]
            while sequences:  # as many equal sequences as the next real lengths allow
                taken, space = defaultdict(int), capacity
                for i in wanted[:-1]:
                    if real := next((x for x in groups[i][2] if left[x] > taken.get(x, 0)), None):
                        taken[real] += 1
                        space -= real
                # Real lengths leave more room than rounded ones: the last place takes the longest that fits.
                if real := next((x for x in range(min(space, capacity - 1), capacity // 8, -1) if left.get(x, 0) > taken.get(x, 0)), None):
                    taken[real] += 1
                    space -= real
                if space > capacity // 256:
                    break  # no documents left that fill it: best fit places them
                run = min([sequences, *(left[x] // n for x, n in taken.items())])
                for x, n in taken.items():
                    left[x] -= run * n
                runs.append([run, list(taken.items())])
                sequences -= run
    room: dict[int, list] = defaultdict(list)
    for run in runs:
        room[capacity - sum(x * n for x, n in run[1])].append(run)
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            space = next((s for s in range(length, capacity) if room.get(s)), capacity)
            run = room[space].pop() if room.get(space) else [-(-n // (capacity // length)), []]
            each = min(space // length, n)  # best fit goes on filling the sequence it has chosen
            filled = min(run[0], n // each)
            if filled < run[0]:
                room[space].append([run[0] - filled, list(run[1])]) if run[1] else None
            room[space - each * length].append([filled, [*run[1], (length, each)]])
            n -= filled * each
    return [(run[0], run[1]) for runs in room.values() for run in runs]


def places(runs: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, int, int]]:
    """``(length, first, end, each, sequence, offset)``: pieces number ``first`` to ``end`` of this
    length go to the sequences from ``sequence`` on, ``each`` to one, from ``offset`` on."""
    rows, number, sequence = [], defaultdict(int), 0
    for count, content in runs:
        offset = 0
        for length, each in content:
            first = number[length]
            number[length] += count * each
            rows.append((length, first, number[length], each, sequence, offset))
            offset += length * each
        sequence += count
    return rows


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's pieces: its ids and then ``end_id``, cut from the end into pieces of
    ``capacity`` ids, so that only the first may be shorter. Null texts count as empty."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = id_encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(t.as_py()) + end
                at, total = 0, len(ids) // 4
                for piece in range(-(-total // capacity)):
                    length = (total - 1) % capacity + 1 if piece == 0 else capacity
                    rows.append((k, piece, at, length, zlib.crc32(ids[4 * at:4 * (at + length)])))
                    at += length
            kinds = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                             ["key", "piece", "start", "length", "ids_crc32"])

    keyed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return keyed.mapInArrow(cut, PIECES.format(keyed.schema["key"].dataType.simpleString())).withColumnRenamed("key", key)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    No sequence exceeds ``capacity`` and offsets have no gaps. The order of equal lengths is
    free, so repeated rows need no tie-break. Columns with the names of the results are
    replaced; an empty table gives an empty one. The rows are written to the work folder
    first, so that counting and numbering see the same ones."""
    spark, path = pieces.sparkSession, run_dir(pieces.sparkSession, "packing")
    pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    saved = spark.read.parquet(path)
    counts = {r["length"]: r["count"] for r in saved.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = spark.createDataFrame(places(plan_sequences(counts, capacity)), "length long, _first long, _end long, _each long, _sequence long, _at long")
    # A length may hold most rows: number it in blocks, and add what the blocks before it have.
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    saved = saved.withColumn("_block", F.pmod(F.xxhash64("_row"), F.lit(blocks)))
    before = (saved.groupBy("length", "_block").count()
              .select("length", "_block", (F.sum("count").over(Window.partitionBy("length").orderBy("_block")) - F.col("count")).alias("_before")))
    number = F.row_number().over(Window.partitionBy("length", "_block").orderBy("_row")) - 1
    numbered = saved.withColumn("_number", number).join(before, ["length", "_block"]).withColumn("_number", F.col("_number") + F.col("_before"))
    here = numbered.join(F.broadcast(plan), (numbered["length"] == plan["length"]) & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end")))
    nth = F.col("_number") - F.col("_first")
    return here.select(*[numbered[c] for c in pieces.columns if c not in ("sequence_id", "offset")],
                       (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                       (F.col("_at") + nth % F.col("_each") * numbered["length"]).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0, key: str = "doc_id") -> DataFrame:
    """Where each piece of each document lies in the packed sequences. Null keys and repeated rows stay;
    pieces of rows with one key can only be told apart by a key that differs."""
    return pack_pieces(cut_documents(docs, tokenizer or default_tokenizer(), capacity, end_id, key), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
