"""Token files that can be read one document at a time.

A file is a row of independent zstandard frames, one per document, each holding the
document's ids as little-endian unsigned 32-bit integers. After them come two frames that
zstandard readers skip: the document ids, and a seek table in the public seekable format,
with each frame's sizes and the checksum of its content. So any zstandard tool restores the
whole stream, and a reader of a few documents fetches and decompresses only their frames.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir
from ..tables import read_table
from .token_ids import default_tokenizer, id_encoder

SKIPPABLE_KEYS, SKIPPABLE_SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
KEY = np.dtype([("known", "u1"), ("key", "<i8")])
FRAMES_PER_READ = 2048


def write_frames(out, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write ``(key, ids)`` documents to a binary file; returns how many documents and ids."""
    packer, entries, keys, tokens = zstandard.ZstdCompressor(level=3), [], [], 0
    for key, ids in documents:
        frame = packer.compress(ids)
        out.write(frame)
        entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        keys.append((key is not None, key or 0))
        tokens += len(ids) // 4
    table = np.array(entries, ENTRY).tobytes()
    named = np.array(keys, KEY).tobytes()
    out.write(struct.pack("<II", SKIPPABLE_KEYS, len(named)) + named)
    out.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table) + 9) + table + struct.pack("<IBI", len(entries), HAS_CHECKSUMS, SEEKABLE))
    return len(entries), tokens


class TokenFile:
    """Random access to a file of :func:`write_frames`, given as a seekable binary file."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, 2)
        source.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        table = end - 9 - count * ENTRY.itemsize
        source.seek(table - 8 - count * KEY.itemsize)
        both = source.read(count * KEY.itemsize + 8 + count * ENTRY.itemsize)
        self.keys = np.frombuffer(both, KEY, count)
        self.entries = np.frombuffer(both, ENTRY, count, count * KEY.itemsize + 8)
        self.at = np.concatenate([[0], np.cumsum(self.entries["stored"], dtype=np.int64)])
        self.first_token = np.concatenate([[0], np.cumsum(self.entries["size"] // 4, dtype=np.int64)])

    def documents(self, start: int = 0, end: int | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """``(key, ids before it in the file, ids)`` of documents ``start`` to ``end``; a damaged
        one raises ValueError."""
        unpack = zstandard.ZstdDecompressor().decompress
        for i in range(start, len(self.entries) if end is None else min(end, len(self.entries))):
            self.source.seek(int(self.at[i]))
            ids = unpack(self.source.read(int(self.entries["stored"][i])), max_output_size=int(self.entries["size"][i])) if self.entries["size"][i] else b""
            if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.entries["checksum"][i]:
                raise ValueError(f"document {i} of the file is damaged")
            yield int(self.keys["key"][i]) if self.keys["known"][i] else None, int(self.first_token[i]), ids

    def find(self, key: int) -> list[bytes]:
        """The ids of each document with this key; only their frames are read."""
        return [next(self.documents(int(i)))[2] for i in np.flatnonzero(self.keys["known"] & (self.keys["key"] == key))]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write the documents in ascending key order to
    files in ``folder``, which all executors must be able to reach.

    Returns the list of files: ``file_no`` (their order), ``file``, ``documents``, ``tokens``. It is
    written too, so a task that ran twice leaves a file that no list names. Null texts count
    as empty; null keys come first; repeated rows stay; an empty table gives no files."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_encoder(tokenizer).encode
        end = struct.pack("<I", end_id)
        rows = ((k, encode(t) + end) for b in batches for k, t in zip(b.column(0).to_pylist(), b.column(1), strict=True) for t in [t.as_py()])
        first = next(rows, None)
        if first is None:
            return
        store, path = fs.FileSystem.from_uri(f"{folder}/files")
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.zst"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            count, tokens = write_frames(out, (r for part in ([first], rows) for r in part))
        yield pa.RecordBatch.from_pylist([{"file_no": TaskContext.get().partitionId(), "file": f"{folder}/files/{name}", "documents": count, "tokens": tokens}])

    spark = docs.sparkSession
    ordered = docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t")).repartitionByRange("k").sortWithinPartitions("k", "t")
    ordered.mapInArrow(write, "file_no long, file string, documents long, tokens long").write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Every document of the listed files: ``key``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` and, if wanted, ``ids``. Files are read in parts of many frames."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in b.to_pylist()):
            store, path = fs.FileSystem.from_uri(part["file"])
            with store.open_input_file(path) as source:
                rows = []
                for k, before, ids in TokenFile(source).documents(part["first"], part["first"] + FRAMES_PER_READ):
                    row = {"key": k, "start": part["before"] + before, "n_tokens": len(ids) // 4, "ids_crc32": zlib.crc32(ids)}
                    rows.append(row | ({"ids": np.frombuffer(ids, "<u4").astype("<i8")} if with_ids else {}))
                    if with_ids and len(rows) == 64:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
                       + ([("ids", pa.list_(pa.int64()))] if with_ids else []))
    before = F.sum("tokens").over(Window.orderBy("file_no")) - F.col("tokens")  # one row for each file
    parts = files.withColumn("before", before).select("file", "before", F.explode(F.sequence(F.lit(0), F.col("documents") - 1, F.lit(FRAMES_PER_READ))).alias("first"))
    # The rows are tiny but stand for much work, so the number of tasks is named: it would shrink otherwise.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(tasks, "file", "first").mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return where each one lies in
    the token stream, with the CRC-32 of the ids that came back."""
    files = write_token_files(read_table(spark, sf_dir, "documents"), tokenizer or default_tokenizer(), run_dir(spark, "token-files"), end_id=2)
    return read_token_files(files, with_ids=False).withColumnRenamed("key", "doc_id")
