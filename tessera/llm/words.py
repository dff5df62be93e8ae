"""Words of texts as 64-bit hashes, computed for whole Arrow columns at once.

A word is a run of characters other than space and the five ASCII control characters from
tab to carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20  # bytes hashed at once
_random = np.random.default_rng(5)
BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE[65:91] = BYTE[97:123]
BASE = np.uint64(0x5851F42D4C957F2D)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(size: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < size:
        inverse = np.uint64(pow(int(BASE), -1, 2**64))
        _powers[:] = [np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, b)])) for b in (BASE, inverse)]
    return _powers


def small_batches(batches: Iterable[pa.RecordBatch], text: int, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, or of one longer text."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0)), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, text after text, and where each text's words begin (one more
    number than texts). Null texts have no words."""
    (hashes,), at = prefix_hashes(texts, (None,))
    return hashes, at


def prefix_hashes(texts: pa.Array, lengths: tuple[int | None, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """Like :func:`word_hashes`, with the hashes of each word's first bytes for each of ``lengths``.
    None and lengths beyond a word's own mean the whole word."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    at = at - at[0]
    hashes, starts, low = [[np.zeros(0, np.uint64)] for _ in lengths], [np.zeros(0, np.int64)], 0
    while low < len(data):
        high = min(low + BLOCK, len(data))
        while high < len(data):  # a block ends after white space or with a text
            cut = np.flatnonzero(SPACE[data[low:high]])
            ends = at[(at > low) & (at <= high)]
            if len(cut) or len(ends):
                high = max(low + int(cut[-1]) + 1 if len(cut) else 0, int(ends[-1]) if len(ends) else 0)
                break
            high = min(high + BLOCK, len(data))
        part = data[low:high]
        powers, inverses = _power(max(len(part), BLOCK))
        gap = SPACE[part]
        first = ~gap
        first[1:] &= gap[:-1]
        edges = at[(at >= low) & (at < high)] - low
        first[edges] |= ~gap[edges]
        begin = np.flatnonzero(first)
        values = BYTE[part] * powers[:len(part)]
        values[gap] = 0
        if len(begin):
            after = np.append(begin[1:], len(part))
            for found, length in zip(hashes, lengths, strict=True):
                if length is None:
                    sums = np.add.reduceat(values, begin)
                else:
                    ends = np.minimum(begin + length, after)
                    sums = np.add.reduceat(np.append(values, np.uint64(0)), np.stack([begin, ends], 1).ravel())[::2]
                found.append(mix(sums * inverses[begin]))
            starts.append(begin + low)
        low = high
    return [np.concatenate(h) for h in hashes], np.searchsorted(np.concatenate(starts), at)


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of ``width`` consecutive words, sorted within each text, and where each
    text's begin. A text with fewer words has its whole sequence as the only one."""
    words, at = word_hashes(texts)
    weights = [mix(np.array([i + 1], np.uint64))[0] | np.uint64(1) for i in range(width)]
    rows = max(0, len(words) - width + 1)
    shingles = np.zeros(len(words), np.uint64)
    for i, w in enumerate(weights):
        shingles[:rows] += words[i:i + rows] * w
    shingles = mix(shingles)
    sets, sizes = [], [0]
    for start, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if end - start >= width:
            own = np.sort(shingles[start:end - width + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif end > start:
            own = _short(words[start:end], weights)
        else:
            own = words[:0]
        sets.append(own)
        sizes.append(len(own))
    return np.concatenate([words[:0], *sets]), np.cumsum(sizes)


def _short(words: np.ndarray, weights: list[np.uint64]) -> np.ndarray:
    total = np.array([len(words)], np.uint64)
    for word, weight in zip(words, weights, strict=False):
        total = total + word * np.array([weight])
    return mix(total)
