"""What stream jobs remember between batches: which records they have seen, and which results are final.

Both states are small tables that are read as of the batch before. A batch that runs again after a
failure therefore starts from the same state and writes the same result.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.messages import IDENTITY
from ..operators.intervals import merge_intervals
from ..sources.folded import FoldedTable

RANGE = 1 << 20  # offsets of one topic partition that a task handles together


class SeenRecords:
    """The offsets that a consumer has read, as intervals.

    A topic partition without gaps leaves one interval for each RANGE of offsets, however many
    records it has and in whatever order its parts arrive. Nothing expires, so a partition may lag
    behind another by any time."""

    KEYS = ["topic", "partition", "range"]

    def __init__(self, spark: SparkSession, path: str):
        self.table = FoldedTable(spark, path, "topic string, partition int, range bigint, first bigint, last bigint",
                                 lambda rows: merge_intervals(rows, self.KEYS, 1))

    @contextmanager
    def fresh(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """The records of a batch that no batch before had, each once; they are noted as seen.

        All records should be given, also useless ones: they fill the gaps between the others."""
        at = F.col("offset")
        records = batch.select("topic", "partition", F.floor(at / RANGE).alias("range"), at.alias("first"), at.alias("last"), F.struct("*").alias("row"))
        both = records.unionByName(self.table.read(batch_id), allowMissingColumns=True)
        order = Window.partitionBy(*self.KEYS).orderBy("first", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
        reach = F.max("last").over(order)
        fresh = (both.withColumn("_new", F.coalesce(F.col("first") > reach, F.lit(True)))
                 .where(F.col("_new") & F.col("row").isNotNull()).drop("_new").persist())
        try:
            self.table.write(merge_intervals(fresh, self.KEYS, 1), batch_id)
            yield fresh.select("row.*")
        finally:
            fresh.unpersist()


def of_records(work: str, feed: DataFrame, handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A batch function that hands the valid new records of each batch (``reason`` is null) to ``handle``."""
    seen = SeenRecords(feed.sparkSession, os.path.join(work, "seen"))

    def run(batch: DataFrame, batch_id: int) -> None:
        with seen.fresh(batch, batch_id) as records:
            handle(records.where("reason IS NULL"), batch_id)
    return run


class FinishedOnce:
    """Results that are appended once, when the watermark has passed them, and corrected afterwards.

    The watermark lies ``delay`` behind the latest event of the batches before. Rows for results
    that are complete by then go to a table of corrections, and a read merges them in, so no
    record is lost however late it is. ``complete`` says when a row is complete, in microseconds.
    ``fixed`` means that a batch has one row for each result, and that all rows of a result are complete
    at the same time, as those of a window are. Then only corrections can change a finished result,
    and without any a read merges nothing."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], complete: Column, delay: dt.timedelta, fixed: bool = False):
        table = lambda name, schema, merge: FoldedTable(spark, os.path.join(path, name), schema, merge)
        self.spark, self.merge, self.complete, self.delay, self.fixed = spark, merge, complete, delay // dt.timedelta(microseconds=1), fixed
        self.open, self.corrections = table("open", schema, merge), table("corrections", schema, merge)
        self.finished = FoldedTable(spark, os.path.join(path, "finished"), schema, lambda rows: rows, every=1 << 62)  # only ever appended to
        self.latest = table("latest", "event bigint", lambda rows: rows.agg(F.max("event").alias("event")))

    def add(self, rows: DataFrame, latest: int | None, batch_id: int) -> None:
        """Merge in the partial results ``rows`` of a batch whose latest event was at ``latest``."""
        before = self.latest.read(batch_id).first()["event"]
        now = max((t for t in (before, latest) if t is not None), default=None)
        self.latest.replace(self.spark.createDataFrame([(now,)], "event bigint"), batch_id)
        passed = lambda event: F.lit(False) if event is None else self.complete <= event - self.delay
        rows = rows.persist()
        if self.fixed and self.open.begins(batch_id):  # nothing is late, and there is nothing to merge with
            current = rows
        else:
            self.corrections.write(rows.where(passed(before)), batch_id)
            current = self.merge(self.open.read(batch_id).unionByName(rows.where(~passed(before)).select(*self.open.columns))).persist()
        self.finished.write(current.where(passed(now)), batch_id)
        self.open.replace(current.where(~passed(now)), batch_id)
        current.unpersist()
        rows.unpersist()

    def read(self) -> DataFrame:
        """All results with their corrections, those still open included."""
        results = self.finished.read().unionByName(self.open.read())
        if self.fixed and not self.corrections.has_rows():
            return results
        return self.merge(results.unionByName(self.corrections.read()))


def latest_event(records: DataFrame, time: str) -> int | None:
    """The latest time among records, in microseconds."""
    return records.agg(F.max(F.unix_micros(time))).first()[0]
