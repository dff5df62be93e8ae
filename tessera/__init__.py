"""tessera: batch, streaming, ML and graph jobs for a shop and campus data platform,
written as plain Spark DataFrame / SQL / Structured Streaming code.

Subpackages
-----------
functions  column expressions that parse raw records (messages, text, logs, line files)
operators  reusable DataFrame transforms (keyed aggregates, ranking, sampling, sketches)
sources    readers and writers (files, quarantine, key-value and wide-column tables, JDBC, catalog)
streaming  Structured Streaming jobs and replay-safe sinks
ml         feature, model and evaluation jobs on pyspark.ml
graph      graph jobs as iterated joins
plans      the named jobs: each takes (spark, data_dir) and returns a DataFrame
"""

__version__ = "0.1.0"
