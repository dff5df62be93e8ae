"""A language model in a compressed n-gram trie, and scores of texts under it.

The trie has two levels, each cut into files by word. The first holds the vocabulary: sorted
word hashes, whose rank is the word's number, and counts. The second holds the successors of
each word, as one rising sequence of ``context * vocabulary + successor``, with a probability
of one byte each. Both sequences are stored by Elias and Fano's method: the low bits of every
number as they are, and the high bits as distances in a bit string. A file is mapped into
memory, so a reader touches only the pages it needs, and its size doesn't count as memory.
"""

from __future__ import annotations

import functools
import json
import math
import mmap
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..tables import read_table
from .words import mix, small_batches, word_hashes

END = mix(np.array([3], np.uint64))[0]  # stands after each text, and before the first word
DISCOUNT = 0.75
BATCH = 16 << 20  # bytes of text that are counted at once
SCORED = 4 << 20  # bytes of text that are scored at once
_ZEROS = np.array([8 - i.bit_count() for i in range(256)], np.uint8)
_NTH_ZERO = np.array([([b for b in range(8) if not i >> b & 1] + [8] * 8)[:8] for i in range(256)], np.uint8)


def elias_fano(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """The parts that store sorted, distinct numbers below ``universe``."""
    low = max(0, min(56, (universe // max(1, len(values))).bit_length() - 1))
    high = (values >> np.uint64(low)).astype(np.int64)
    bits = np.zeros(-(-(len(values) + (universe >> low) + 2) // 512) * 512, np.uint8)
    bits[high + np.arange(len(values))] = 1
    upper = np.packbits(bits, bitorder="little")
    zeros = np.concatenate([[0], np.cumsum(512 - bits.reshape(-1, 512).sum(1, dtype=np.int64))])
    planes = np.zeros((len(values), low), np.uint8)
    for b in range(low):
        planes[:, b] = values >> np.uint64(b) & np.uint64(1)
    lower = np.append(np.packbits(planes.ravel(), bitorder="little"), np.zeros(8, np.uint8))
    return {"upper": upper, "zeros": zeros, "lower": lower, "size": np.array([len(values), low])}


def _select_zero(parts: dict[str, np.ndarray], n: np.ndarray) -> np.ndarray:
    """Where the zero number ``n`` of the upper bits stands."""
    block = np.searchsorted(parts["zeros"], n, "right") - 1
    left = n - parts["zeros"][block]
    content = parts["upper"].reshape(-1, 64)[block]
    zeros = np.cumsum(_ZEROS[content], axis=1, dtype=np.int16)
    byte = (zeros <= left[:, None]).sum(1)
    row = np.arange(len(n))
    left = left - np.where(byte > 0, zeros[row, byte - 1], 0)
    return block * 512 + byte * 8 + _NTH_ZERO[content[row, byte], left]


def find(parts: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """The rank of each value in a stored sequence, or -1."""
    found = np.full(len(values), -1)
    size, low = (int(x) for x in parts["size"])
    bits = np.ndarray(len(parts["lower"]) - 7, "<u8", parts["lower"], strides=(1,))
    mask = np.uint64((1 << low) - 1)
    for at in range(0, len(values), 1 << 15):
        own = values[at:at + (1 << 15)]
        high, rest = (own >> np.uint64(low)).astype(np.int64), own & mask
        start = np.where(high > 0, _select_zero(parts, np.maximum(high - 1, 0)) + 1, 0) - high
        end = _select_zero(parts, high) - high
        last = end.copy()
        stored = lambda i: bits[i * low >> 3] >> (i * low & 7).astype(np.uint64) & mask
        while (open_ := start < end).any():  # search among the numbers with these high bits
            middle = (start + end) // 2
            less = open_ & (stored(np.minimum(middle, max(size - 1, 0))) < rest)
            start, end = np.where(less, middle + 1, start), np.where(open_ & ~less, middle, end)
        hit = start < last
        hit[hit] = stored(start[hit]) == rest[hit]
        found[at:at + (1 << 15)][hit] = start[hit]
    return found


def save_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays to a new file in ``folder``, which may be in any store; returns its address."""
    header = json.dumps({k: (v.dtype.str, len(v)) for k, v in arrays.items()}).encode()
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(len(header).to_bytes(8, "little") + header)
        for v in arrays.values():
            out.write(v.tobytes())
    return f"{folder}/{name}"


@functools.lru_cache(maxsize=4096)
def mapped_arrays(file: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory. One from a remote store is fetched to an unnamed
    local file first, which goes with the process."""
    store, path = fs.FileSystem.from_uri(file)
    if isinstance(store, fs.LocalFileSystem):
        with open(path, "rb") as source:
            data = mmap.mmap(source.fileno(), 0, access=mmap.ACCESS_READ)
    else:
        with tempfile.TemporaryFile() as local, store.open_input_stream(path) as source:
            while part := source.read(1 << 24):
                local.write(part)
            local.flush()
            data = mmap.mmap(local.fileno(), 0, access=mmap.ACCESS_READ)
    at = 8 + int.from_bytes(data[:8], "little")
    arrays = {}
    for name, (kind, size) in json.loads(data[8:at]).items():
        arrays[name] = np.frombuffer(data, kind, size, at)
        at += arrays[name].nbytes
    return arrays


class Vocabulary:
    """The first level: files of words by the leading bits of their hash, in order."""

    def __init__(self, files: list[str], sizes: list[int], tokens: int):
        self.files, self.first, self.tokens = files, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), tokens

    @property
    def size(self) -> int:
        return int(self.first[-1])

    @property
    def step(self) -> float:
        """Probabilities are kept as one byte: multiples of this, in log10. 255 of them reach the smallest one."""
        return max(1 / 32, (math.log10(max(1, self.tokens)) + 1) / 255)

    def shard(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(len(self.files)) >> np.uint64(32)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word of a sorted array, -1 for unknown ones."""
        edges = np.searchsorted(self.shard(hashes), np.arange(len(self.files) + 1))
        out = np.full(len(hashes), -1)
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if b > a and self.files[i]:
                own = find(mapped_arrays(self.files[i]), hashes[a:b])
                out[a:b] = np.where(own >= 0, own + self.first[i], -1)
        return out

    def counts(self, numbers: np.ndarray) -> np.ndarray:
        """How often each word of a sorted array of numbers occurs; 0 for -1."""
        edges = np.searchsorted(numbers, self.first)
        out = np.zeros(len(numbers), np.int64)
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if b > a:
                out[a:b] = mapped_arrays(self.files[i])["counts"][numbers[a:b] - self.first[i]]
        return out

    def base(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words with these counts, one added to each and to all unknown words."""
        return (counts + 1) / (self.tokens + self.size + 1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after each text, and where each text's tokens begin."""
    words, at = word_hashes(texts)
    tokens = np.insert(words, at[1:], END)
    return tokens, at + np.arange(len(at))


def _numbered(vocabulary: Vocabulary, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's number and count."""
    words, place = np.unique(tokens, return_inverse=True)
    numbers = vocabulary.find(words)
    known = numbers >= 0
    counts = np.zeros(len(words), np.int64)
    counts[known] = vocabulary.counts(numbers[known])
    return numbers[place], counts[place]


def _before(numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The token before each token; a text begins after an END."""
    before = np.empty_like(numbers)
    before[1:] = numbers[:-1]
    before[at[:-1]] = numbers[at[1:] - 1]
    return before


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def build_vocabulary(texts: DataFrame, folder: str) -> Vocabulary:
    """Count the words of all texts (one column) and write the first level to ``folder``."""
    spark = texts.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = Vocabulary([""] * shards, [], 0).shard

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, BATCH):
            words, counts = np.unique(_tokens(batch.column(0))[0], return_counts=True)
            edges = np.searchsorted(place(words), np.arange(shards + 1))
            yield pa.RecordBatch.from_pylist([{"shard": i, "words": words[a:b].tobytes(), "counts": counts[a:b].astype("<u4").tobytes()}
                                              for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a])

    def write(table: pa.Table) -> pa.Table:
        words, counts = _merged(_joined(table, "words", "<u8"), _joined(table, "counts", "<u4").astype(np.int64))
        file = save_arrays(f"{folder}/words", {**elias_fano(words, 1 << 64), "counts": counts})
        return pa.Table.from_pylist([{"shard": table["shard"][0].as_py(), "file": file, "words": len(words), "tokens": int(counts.sum())}])

    (texts.mapInArrow(count, "shard long, words binary, counts binary").groupBy("shard")
     .applyInArrow(write, "shard long, file string, words long, tokens long").write.parquet(f"{folder}/word-files"))
    files = {r["shard"]: r for r in spark.read.parquet(f"{folder}/word-files").collect()}  # one row for each file
    return Vocabulary([files[i]["file"] if i in files else "" for i in range(shards)], [files[i]["words"] if i in files else 0 for i in range(shards)],
                      sum(r["tokens"] for r in files.values()))


def build_successors(texts: DataFrame, vocabulary: Vocabulary, folder: str) -> list[str]:
    """Write the second level: for each word, its successors and their smoothed probabilities.

    DISCOUNT is taken off each count, and what that frees is shared out by the base probability."""
    shards = len(vocabulary.files)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, BATCH):
            tokens, at = _tokens(batch.column(0))
            numbers = _numbered(vocabulary, tokens)[0]
            pairs, counts = np.unique(_before(numbers, at) * vocabulary.size + numbers, return_counts=True)
            context, next_ = np.divmod(pairs, vocabulary.size)
            edges = np.searchsorted(context, vocabulary.first)
            yield pa.RecordBatch.from_pylist([{"shard": i, "contexts": context[a:b].astype("<u4").tobytes(), "next": next_[a:b].astype("<u4").tobytes(), "counts": counts[a:b].astype("<u4").tobytes()}
                                              for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a])

    def write(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        first, words = vocabulary.first[shard], int(vocabulary.first[shard + 1] - vocabulary.first[shard])
        keys = (_joined(table, "contexts", "<u4").astype(np.int64) - first) * vocabulary.size + _joined(table, "next", "<u4")
        keys, counts = _merged(keys, _joined(table, "counts", "<u4").astype(np.int64))
        context, next_ = np.divmod(keys, vocabulary.size)
        seen = mapped_arrays(vocabulary.files[shard])["counts"]
        different, place = np.unique(next_, return_inverse=True)
        shared = DISCOUNT * np.bincount(context, minlength=words) / seen
        chance = (counts - DISCOUNT) / seen[context] + shared[context] * vocabulary.base(vocabulary.counts(different))[place]
        code = lambda p: np.clip(np.rint(-np.log10(p) / vocabulary.step), 0, 255).astype(np.uint8)
        file = save_arrays(f"{folder}/successors", {**elias_fano(keys.astype(np.uint64), words * vocabulary.size), "chance": code(chance), "backoff": code(shared)})
        return pa.Table.from_pylist([{"shard": shard, "file": file}])

    (texts.mapInArrow(count, "shard long, contexts binary, next binary, counts binary").groupBy("shard")
     .applyInArrow(write, "shard long, file string").write.parquet(f"{folder}/successor-files"))
    files = {r["shard"]: r["file"] for r in texts.sparkSession.read.parquet(f"{folder}/successor-files").collect()}
    return [files.get(i, "") for i in range(shards)]


def score_texts(docs: DataFrame, vocabulary: Vocabulary, successors: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, n_known, base_score, score`` for every row; null texts count as empty. The
    scores are log10 probabilities of the whole text with its end, by single words and by the model."""
    def chances(numbers: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
        logs, before = np.log10(vocabulary.base(counts)), _before(numbers, at)
        known = np.flatnonzero(before >= 0)
        pairs, place = np.unique(before[known] * (vocabulary.size + 1) + numbers[known] + 1, return_inverse=True)
        context, next_ = np.divmod(pairs, vocabulary.size + 1)
        edges = np.searchsorted(context, vocabulary.first)
        chance, backoff = np.full(len(pairs), np.nan), np.zeros(len(pairs))
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if b > a:
                level, own = mapped_arrays(successors[i]), context[a:b] - vocabulary.first[i]
                backoff[a:b] = -vocabulary.step * level["backoff"][own]
                some = np.flatnonzero(next_[a:b] > 0)
                found = find(level, (own[some] * vocabulary.size + next_[a:b][some] - 1).astype(np.uint64))
                chance[a + some[found >= 0]] = -vocabulary.step * level["chance"][found[found >= 0]]
        logs[known] = np.where(np.isnan(chance), backoff, chance)[place] + np.where(np.isnan(chance)[place], logs[known], 0)
        return logs

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, SCORED):
            tokens, at = _tokens(batch.column(1))
            numbers, counts = _numbered(vocabulary, tokens)
            total = lambda x: pa.array(np.add.reduceat(x, at[:-1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(at)), total((counts > 0).astype(np.int64)), total(np.log10(vocabulary.base(counts))),
                                              total(chances(numbers, counts, at))], ["key", "n_tokens", "n_known", "base_score", "score"])

    keyed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return keyed.mapInArrow(score, f"key {keyed.schema['key'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("key", key)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability under a model of six sevenths of the documents."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "language-model")
    held_out: Column = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    training = docs.where(~held_out).select("text")
    vocabulary = build_vocabulary(training, folder)
    scores = score_texts(docs, vocabulary, build_successors(training, vocabulary, folder))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
