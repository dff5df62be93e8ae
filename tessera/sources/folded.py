"""Tables that a stream fills batch by batch and that never have to be read whole again.

Each batch has a folder of its own and replaces it if it runs again after a failure. From time to
time all rows so far are merged into a snapshot. A read opens the newest snapshot and the few
batches after it, so its cost follows the size of the result and not the age of the stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVERY = 16  # batches between two snapshots


class FoldedTable:
    """A table under ``path`` with the columns ``schema``. ``merge`` turns the rows of several batches
    into one state; it must not matter in which order or grouping they are merged."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], every: int = EVERY):
        self.spark, self.path, self.schema, self.merge, self.every = spark, path, schema, merge, every
        self.columns = spark.createDataFrame([], schema).columns

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add one batch. It may be written again, with the same rows."""
        rows.select(*self.columns).write.mode("overwrite").parquet(self.folder("batches", batch_id))
        if (batch_id + 1) % self.every == 0:
            self.replace(self._merged(batch_id + 1, batch_id), batch_id)  # not from the snapshot that it replaces

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the whole table as of this batch. They are merged already."""
        rows.select(*self.columns).write.mode("overwrite").parquet(self.folder("snapshots", batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """The table, or as it was before a batch. A batch that runs again thus starts from the same state."""
        return self._merged(before, before)

    def has_rows(self) -> bool:
        """Whether anything is stored. The rows need not be merged to tell."""
        return not self._stored(None, None)[0].isEmpty()

    def _merged(self, before: int | None, snapshot_before: int | None) -> DataFrame:
        rows, merged = self._stored(before, snapshot_before)
        return rows if merged else self.merge(rows)

    def _stored(self, before: int | None, snapshot_before: int | None) -> tuple[DataFrame, bool]:
        """The rows of the newest snapshot and the batches after it, and whether they are merged."""
        early = lambda kind, end: [n for n in self._written(kind) if end is None or n < end]
        base = max(early("snapshots", snapshot_before), default=None)
        batches = [self.folder("batches", n) for n in early("batches", before) if base is None or n > base]
        snapshot = [] if base is None else [self.folder("snapshots", base)]
        if not batches + snapshot:  # the limit shows the planner that there are no rows, so it leaves out what they would be joined to
            return self.spark.createDataFrame([], self.schema).limit(0), False
        return self.spark.read.schema(self.schema).parquet(*batches, *snapshot), not batches

    def begins(self, batch_id: int) -> bool:
        """Whether no batch before this one has stored anything."""
        return not any(n < batch_id for kind in ("batches", "snapshots") for n in self._written(kind))

    def folder(self, kind: str, batch_id: int) -> str:
        return os.path.join(self.path, kind, str(batch_id))

    def _written(self, kind: str) -> list[int]:
        """The numbers of the folders that were finished."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(os.path.join(self.path, kind))
        store = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not store.exists(folder):
            return []
        return [int(s.getPath().getName()) for s in store.listStatus(folder) if store.exists(hadoop.Path(s.getPath(), "_SUCCESS"))]


class KeyValueTable:
    """One entry for each key; the newest batch wins. ``keys`` and ``values`` declare the columns."""

    def __init__(self, spark: SparkSession, path: str, keys: str, values: str, every: int = EVERY):
        self.keys, self.values = (spark.createDataFrame([], s).columns for s in (keys, values))
        self.table = FoldedTable(spark, path, f"{keys}, {values}, batch bigint", self._newest, every)

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*self.keys).agg(F.max("batch").alias("batch"), F.max_by(F.struct(*self.values), "batch").alias("value"))
        return newest.select(*self.keys, "value.*", "batch")

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Store entries, replacing those with the same keys."""
        self.table.write(self._of(rows, batch_id), batch_id)

    def _of(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return rows.withColumn("batch", F.lit(batch_id).cast("long"))

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Store the sums of the entries so far and ``increments``, which has one row for each key."""
        if self.table.begins(batch_id):  # the increments are the whole table
            self.table.replace(self._of(increments, batch_id), batch_id)
            return
        same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys]
        old = self.table.read(batch_id).alias("old").join(increments.alias("new"), same, "left_semi")
        both = old.select(*self.keys, *self.values).unionByName(increments.select(*self.keys, *self.values))
        self.put(both.groupBy(*self.keys).agg(*[F.sum(v).alias(v) for v in self.values]), batch_id)

    def of_batch(self, batch_id: int) -> DataFrame:
        """The entries that one batch has stored."""
        kind = "batches" if batch_id in self.table._written("batches") else "snapshots"  # the first one may be the whole table
        return self.table.spark.read.schema(self.table.schema).parquet(self.table.folder(kind, batch_id)).select(*self.keys, *self.values)

    def read(self) -> DataFrame:
        return self.table.read().select(*self.keys, *self.values)
