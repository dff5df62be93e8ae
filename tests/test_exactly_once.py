"""Stream state on small made-up records: nothing is lost or counted twice, in any order and after replays."""

import datetime as dt
import os
import random
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.functions.messages import parse_clicks, parse_orders
from tessera.operators.intervals import merge_intervals
from tessera.plans import clicks as batch_clicks
from tessera.sources.folded import FoldedTable, KeyValueTable
from tessera.streaming import clicks, common, words
from tessera.streaming.exactly_once import RANGE, SeenRecords
from tests.oracle import assert_same, duck_for


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="state-")


def lagging(spark, data_dir, name):
    """A feed whose topic partitions arrive one after the other, each only when the one before has ended."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix="partitions-")
    for i, partition in enumerate(sorted(set(table.column("partition").to_pylist()))):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(pc.equal(table.column("partition"), partition)), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return common.folder_stream(spark, folder, spark.read.parquet(folder).schema, max_files_per_trigger=1)


def test_hours_keep_lagging_partitions(spark, sf0001, work):
    assert_same(clicks.run_clicks_per_os_hour(lagging(spark, sf0001, "click_feed"), work), duck_for(sf0001), batch_clicks.CLICKS_PER_OS_HOUR_SQL)


def test_runs_keep_lagging_partitions(spark, sf0001, work):
    found = clicks.run_idle_runs(lagging(spark, sf0001, "click_feed"), work)
    assert sorted(found.collect()) == sorted(clicks.stream_keyed_state_idle(spark, sf0001).collect())
    assert found.agg(F.sum("events")).first()[0] == duck_for(sf0001).sql(batch_clicks.VALID_CLICKS_SQL + "SELECT count(*) FROM valid_clicks").fetchall()[0][0]


def test_seen_records_are_few_intervals(spark, work):
    """Any cut and order, with repeats: each record is new once, and a partition without gaps leaves one interval."""
    draw = random.Random(5)
    records = [("t", p, o) for p in (0, 1) for o in range(RANGE - 500, RANGE + 500) if (p, o) != (1, RANGE + 7)] * 2
    draw.shuffle(records)
    seen, fresh = SeenRecords(spark, work), []
    for batch_id, start in enumerate(range(0, len(records), 900)):
        batch = spark.createDataFrame(records[start:start + 900], "topic string, partition int, offset long")
        for _ in range(2):  # a batch that runs again finds the same records new
            with seen.fresh(batch, batch_id) as rows:
                found = [tuple(r) for r in rows.collect()]
        fresh += found
    assert sorted(fresh) == sorted(set(records))
    assert {tuple(r) for r in seen.table.read().collect()} == {
        ("t", 0, 0, RANGE - 500, RANGE - 1), ("t", 0, 1, RANGE, RANGE + 499), ("t", 1, 0, RANGE - 500, RANGE - 1),
        ("t", 1, 1, RANGE, RANGE + 6), ("t", 1, 1, RANGE + 8, RANGE + 499)}


def test_intervals_merge_in_any_grouping(spark):
    rows = [(u, t, t, 1) for u in ("a", None) for t in (0, 4, 9, 20, 21, 30, 30, 41)]
    single = spark.createDataFrame(rows, "uid string, first long, last long, n long").withColumn("slice", F.floor(F.col("first") / 10))
    whole = merge_intervals(single, ["uid"], 9, ("n",)).collect()
    assert sorted((r["first"], r["last"], r["n"]) for r in whole if r["uid"] is None) == [(0, 9, 3), (20, 30, 4), (41, 41, 1)]
    assert sorted(map(str, merge_intervals(merge_intervals(single, ["uid", "slice"], 9, ("n",)), ["uid"], 9, ("n",)).collect())) == sorted(map(str, whole))


def test_a_read_opens_one_snapshot_and_few_batches(spark, work):
    table = FoldedTable(spark, work, "k string, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), every=3)
    for batch_id in range(8):
        for _ in range(2):
            table.write(spark.createDataFrame([("a", 1), (None, batch_id)], "k string, n long"), batch_id)
    assert {r["k"]: r["n"] for r in table.read().collect()} == {"a": 8, None: 28}
    assert {r["k"]: r["n"] for r in table.read(before=5).collect()} == {"a": 5, None: 10}
    assert len({os.path.dirname(f) for f in table.read().inputFiles()}) == 3


def test_absolute_values(spark, work):
    table = KeyValueTable(spark, work, "k string", "n long", every=2)
    for batch_id, keys in enumerate((["a", None], ["a", "b"], [], [None, "b"])):
        for _ in range(2):
            table.add(spark.createDataFrame([(k, 10**batch_id) for k in keys], "k string, n long"), batch_id)
    assert {r["k"]: r["n"] for r in table.read().collect()} == {"a": 11, "b": 1010, None: 1001}


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_first_entries_are_the_whole_table(spark, work):
    """They are stored as they are, and read without merging, until another batch adds to them."""
    table, kinds = KeyValueTable(spark, work, "k string", "n long"), "k string, n long"
    for batch_id, rows in enumerate(([("a", 1), (None, 2), ("b", None)], [(None, 5), ("b", 7), ("c", None)])):
        for _ in range(2):
            table.add(spark.createDataFrame(rows, kinds), batch_id)
            assert {r["k"] for r in table.of_batch(batch_id).collect()} == {k for k, _ in rows}
        assert (exchanges(table.read()) == 0) == (batch_id == 0)
    assert {r["k"]: r["n"] for r in table.read().collect()} == {"a": 1, None: 7, "b": 7, "c": None}


def test_an_empty_table_is_not_joined(spark, work):
    """The planner leaves out what would be joined to a table that has no rows yet."""
    rows = spark.range(9).groupBy((F.col("id") % 3).alias("k")).agg(F.count("*").alias("n"))
    empty = FoldedTable(spark, work, "k long, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))).read(0)
    assert exchanges(empty.join(rows, "k", "left_semi").unionByName(rows)) == exchanges(rows) == 1


def test_word_store_ignores_replays(spark, sf0001):
    assert_same(words.kv_sink_word_counts(spark, sf0001), duck_for(sf0001), words.KV_SINK_WORD_COUNTS_SQL)


def test_late_moments_equal_all_at_once(spark):
    parts = spark.createDataFrame([("a", 3, 2.0, 2.0), ("a", 1, 10.0, 0.0), ("b", 1, 5.0, 0.0)], "grp string, n long, mean double, spread double")
    got = {r["grp"]: (r["n"], r["mean"], r["spread"]) for r in clicks.merge_moments(parts).collect()}
    assert got == {"a": (4, 4.0, 50.0), "b": (1, 5.0, 0.0)}  # of 1, 2, 3 and 10


@pytest.mark.parametrize("parse, name", [(parse_orders, "order_feed"), (parse_clicks, "click_feed")])
def test_json_is_parsed_once(spark, sf0001, parse, name):
    feed = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
    plan = parse(feed).where("reason IS NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_ids_are_integers_or_digit_strings(spark):
    ids = {"7": "7", "-7": "-7", "-0": "0", '"07"': "7", '"-7"': None, "7.0": None, "null": None, "true": None, '"x"': None}
    feed = spark.createDataFrame([(i, f'{{"id":{v},"price":1}}') for i, v in enumerate(ids)], "offset long, value string")
    assert {r["offset"]: r["product_id"] for r in parse_orders(feed, keep=["offset"]).collect()} == dict(enumerate(ids.values()))


def test_event_time_must_be_text(spark):
    rows = [(i, f'{{"uid":"a","click_count":1,"event_time":{t}}}') for i, t in enumerate(('"1000"', "1000", "null", '"x"'))]
    got = parse_clicks(spark.createDataFrame(rows, "offset long, value string"), keep=["offset"])
    assert {r["offset"]: r["event_ms"] for r in got.collect()} == {0: 1000, 1: None, 2: None, 3: None}
