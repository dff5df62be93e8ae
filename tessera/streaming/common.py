"""Stream sources and a runner for bounded replays.

Sources: a message-bus topic (Kafka; the connector must be on the classpath), a folder
that receives files, or a table file read as a stream. Every query runs with a
checkpoint, so a restart resumes from the committed offsets and state.

``run`` drives a query with the ``availableNow`` trigger: all input present at start is
processed in one or more micro-batches and the query stops. A scheduled deployment
would use a processing-time trigger with the same query.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

FEED_SCHEMA = "topic string, partition int, offset bigint, ts timestamp, key string, value string"

# State of every query lives in RocksDB (on local disk of each executor, checkpointed to
# the query's checkpoint folder), so de-duplication and aggregation state can grow past
# executor memory.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
               # commit a change log per batch instead of uploading a snapshot each time
               "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


def topic_stream(spark: SparkSession, servers: str, topics: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to message-bus topics from the earliest offset, as feed rows."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", starting).load())
    return raw.selectExpr("topic", "partition", "offset", "timestamp AS ts",
                          "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")


def folder_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a folder, oldest first, at most ``max_files_per_trigger`` per batch."""
    r = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet`` read as a stream (the file source
    takes a folder or a glob, so the file is matched by a glob)."""
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    glob = os.path.join(data_dir, f"{name}.parq[u]et")
    return folder_stream(spark, glob, schema, max_files_per_trigger=max_files_per_trigger)


def run(stream: DataFrame, checkpoint: str, mode: str, batch_fn=None, fmt: str | None = None,
        path: str | None = None, query_name: str | None = None, conf: dict | None = None) -> StreamingQuery:
    """Run a query over all currently available input and wait for it to stop.

    ``conf`` holds session settings applied while the query starts (the engine keeps
    them in the checkpoint, so restarts use the same values)."""
    spark = stream.sparkSession
    # a state store the session chose explicitly is kept
    defaults = {k: v for k, v in STATE_STORE.items() if spark.conf.get(k, None) is None}
    conf = {**defaults, **(conf or {})}
    saved = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        return _run(stream, checkpoint, mode, batch_fn, fmt, path, query_name)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _run(stream, checkpoint, mode, batch_fn, fmt, path, query_name) -> StreamingQuery:
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    if batch_fn is not None:
        w = w.foreachBatch(batch_fn)
    elif fmt:
        w = w.format(fmt)
        if path:
            w = w.option("path", path)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def final_watermark(q: StreamingQuery) -> dt.datetime | None:
    """The event-time watermark after the last batch of a finished query (UTC)."""
    for p in reversed(q.recentProgress or []):
        wm = (p.get("eventTime") or {}).get("watermark")
        if wm:
            return dt.datetime.strptime(wm, "%Y-%m-%dT%H:%M:%S.%fZ")
    return None
