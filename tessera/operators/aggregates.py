"""User-defined aggregates that combine before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Aggregate(Protocol):
    """An aggregate of numbers whose state is a one-dimensional array of doubles.

    Merging must give the same result in any order and grouping."""

    def start(self, values: np.ndarray) -> np.ndarray:
        """The state of some values of a group; there may be none."""

    def merge(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The state of both sets of values together."""

    def finish(self, state: np.ndarray) -> float | None:
        """The result for a whole group."""


class Median:
    """The exact median. The state counts each different value, so it suits values of limited variety."""

    def start(self, values):
        return np.concatenate(np.unique(values, return_counts=True)).astype(float)

    def merge(self, one, other):
        (a, m), (b, n) = one.reshape(2, -1), other.reshape(2, -1)
        values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        return np.concatenate([values, np.bincount(place, np.concatenate([m, n]), len(values))])

    def finish(self, state):
        values, counts = state.reshape(2, -1)
        if not len(values):
            return None
        upto = counts.cumsum()
        middle = np.searchsorted(upto, [(upto[-1] + 1) // 2, upto[-1] // 2 + 1])
        return float(values[middle].mean())


def partial_states(rows: DataFrame, key: str, value: str, aggregate: Aggregate, held: int = 100_000) -> DataFrame:
    """States ``(key, state)`` built where the rows lie: one for each key and task, or a few when a task
    meets more than ``held`` keys."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict = {}

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(states), kind), pa.array(list(states.values()), pa.list_(pa.float64()))], [key, "state"])
            states.clear()
            return batch

        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            coded = batch.column(0).dictionary_encode("encode")
            group, values = coded.indices.to_numpy(), batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            order = np.argsort(group, kind="stable")
            ends = np.searchsorted(group[order], np.arange(1, len(coded.dictionary)))
            for k, part in zip(coded.dictionary.to_pylist(), np.split(values[order], ends)):
                state = aggregate.start(part[~np.isnan(part)])
                states[k] = aggregate.merge(states[k], state) if k in states else state
            if len(states) > held:
                yield flush()
        if states:
            yield flush()

    rows = rows.select(key, F.col(value).cast("double").alias("_value"))
    return rows.mapInArrow(build, f"`{key}` {rows.schema[key].dataType.simpleString()}, state array<double>")


def aggregate_by_key(rows: DataFrame, key: str, value: str, aggregate: Aggregate, name: str) -> DataFrame:
    """``(key, name)``: a user aggregate of ``value`` for each key, null included.

    Null and NaN values are left out. Tasks reduce their rows to states first, so a key that holds half of
    all rows sends one small state for each task."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, state, kind = None, None, None

        def result(keys: list, values: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(values, pa.float64())], [key, name])

        for batch in batches:  # equal keys follow each other
            kind, keys, values = batch.schema.field(0).type, [], []
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = part.values.to_numpy(zero_copy_only=False)
                if state is not None and k == open_key:
                    state = aggregate.merge(state, part)
                    continue
                if state is not None:
                    keys.append(open_key)
                    values.append(aggregate.finish(state))
                open_key, state = k, part
            yield result(keys, values)
        if state is not None:
            yield result([open_key], [aggregate.finish(state)])

    states = partial_states(rows, key, value, aggregate).repartition(key).sortWithinPartitions(key)
    return states.mapInArrow(merge, f"`{key}` {states.schema[key].dataType.simpleString()}, `{name}` double")
