"""Shards of equal size by histogram sort.

Rows are ordered by a key, and the boundaries between shards are found before any row
moves: each round counts the exact bytes below a grid of candidate keys across all
partitions and refines the grid around the boundaries that are not yet close enough. Then
the rows are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir

DIGIT = 12  # bits of the key that one round of counting refines: at most 4,096 probes a boundary
ROUNDS = 11  # 2 * 64 bits of key


def _digits(level: int) -> Column:
    """The key's first ``level`` digits as text. The key has 128 bits: 16 hex digits of the
    row's group, then 16 of the row."""
    return F.substring("_key", 1, level * DIGIT // 4)


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[str]:
    """Keys at which shards 1, 2, ... begin: the boundary nearest to each equal share of
    ``_size``. Only counts come to the driver, at most 4,096 for each open boundary."""
    total = keyed.agg(F.sum("_size")).first()[0] or 0
    goals = {i: total * i / shards for i in range(1, shards)}
    slack = tolerance * total / shards
    best: dict[int, tuple[float, str]] = {i: (goal, "") for i, goal in goals.items()}
    open_at = {"": (0, set(goals))} if total else {}
    for level in range(1, ROUNDS + 1):
        if not open_at:
            break
        inside = keyed if level == 1 else keyed.where(_digits(level - 1).isin(list(open_at)))
        counts: dict[str, list] = {}
        for digits, size, rows in inside.groupBy(_digits(level).alias("d")).agg(F.sum("_size"), F.count("*")).collect():
            counts.setdefault(digits[: (level - 1) * DIGIT // 4], []).append((digits, size, rows))
        closer: dict[str, tuple[int, set]] = {}
        for prefix, (below, wanted) in open_at.items():
            for digits, size, rows in sorted(counts.get(prefix, [])):
                for i in wanted:
                    best[i] = min(best[i], (abs(below - goals[i]), digits))
                    if below < goals[i] <= below + size and rows > 1:
                        closer.setdefault(digits, (below, set()))[1].add(i)
                below += size
            for i in wanted:  # the boundary after the last probe is the next one's start, or the end
                if abs(below - goals[i]) < best[i][0]:
                    best[i] = (abs(below - goals[i]), prefix + "g" if prefix else "g")
        open_at = {d: (below, left) for d, (below, wanted) in closer.items() if (left := {i for i in wanted if best[i][0] > slack})}
    return sorted(digits for _, digits in best.values())


def shard_rows(df: DataFrame, size: str, group: str, shards: int = 24, tolerance: float = 0.002) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    Shards hold nearly equal sums of the column ``size`` (null counts as 0): they differ from
    an equal share by ``tolerance`` of it or by one row. Rows with equal ``group`` values lie
    together unless a boundary has to cut a group, as it must when one group outweighs a shard.
    Nulls form a group; repeated rows each get a slot. An empty table gives an empty one.
    Columns named ``shard`` or ``slot`` are replaced. The rows are written to the work
    folder first, so that every round of counting and the exchange see the same rows."""
    spark = df.sparkSession
    path = run_dir(spark, "shards")
    row = F.xxhash64(F.monotonically_increasing_id())
    key = F.concat(*[F.lpad(F.hex(x), 16, "0") for x in (F.xxhash64(group), row)])
    (df.drop("shard", "slot").withColumns({"_key": F.lower(key), "_size": F.coalesce(F.col(size), F.lit(0)).cast("long")})
     .write.parquet(path))
    keyed = spark.read.parquet(path)
    splitters = find_splitters(keyed, shards, tolerance)
    shard = F.lit(0)
    for s in splitters:
        shard = shard + (F.col("_key") >= s).cast("int")
    # Slots are numbered in blocks of a shard, so that no task has to hold a whole shard.
    blocks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 4)
    placed = keyed.withColumns({"shard": shard, "_block": F.pmod(F.xxhash64("_key"), F.lit(blocks))})
    before = (placed.groupBy("shard", "_block").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy("shard").orderBy("_block")) - F.col("count")).drop("count"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_key"))
    return (placed.withColumn("_place", place).join(before, ["shard", "_block"])
            .withColumn("slot", F.col("_before") + F.col("_place") - 1).drop("_key", "_size", "_block", "_place", "_before"))


def document_shards(spark, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal UTF-8 bytes (plus 8 for the id), with the
    CRC-32 of each text to check what was placed. Copies of a text lie together."""
    from ..tables import read_table

    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return shard_rows(docs, "size", "text_hash").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
