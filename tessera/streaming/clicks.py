"""Streaming jobs over the click topic: per-user totals, hourly activity by operating
system, idle-timeout runs per user, a running A/B test and the combined activity feed."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.distributions import t_p_value
from ..functions.messages import IDENTITY, parse_clicks, parse_orders
from ..operators.intervals import merge_intervals
from ..session import run_dir
from ..sources import kv
from ..sources.folded import FoldedTable, KeyValueTable
from . import common
from .exactly_once import FinishedOnce, SeenRecords, latest_event, of_records


# --- per-user totals ----------------------------------------------------------------------

def run_user_click_totals(feed: DataFrame, work: str) -> DataFrame:
    """Sum of click_count and number of valid events per user (uid trimmed and lower-cased), kept as
    absolute values in a key-value table. Invalid messages are quarantined with their reason."""
    spark = feed.sparkSession
    totals = KeyValueTable(spark, os.path.join(work, "user_clicks"), "uid string", "clicks bigint, events bigint")
    seen, quarantine = SeenRecords(spark, os.path.join(work, "seen")), os.path.join(work, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        with seen.fresh(batch, batch_id) as records:
            bad = records.where("reason IS NOT NULL").select(*IDENTITY, "ts", "value", "reason")
            kv.append_batch(bad, quarantine, batch_id)
            totals.add(records.where("reason IS NULL").groupBy("uid").agg(F.sum("clicks").alias("clicks"), F.count("*").alias("events")), batch_id)

    parsed = parse_clicks(feed, keep=IDENTITY + ["ts", "value"])
    parsed = parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))  # only the quarantine needs it
    common.run(parsed, os.path.join(work, "checkpoint"), "append", write)
    return totals.read()


def user_click_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = common.table_stream(spark, data_dir, "click_feed")
    return run_user_click_totals(feed, run_dir(spark, "user_click_totals_stream"))


# --- hourly clicks by operating system -----------------------------------------------------

def user_hours(rows: DataFrame) -> DataFrame:
    """Add up the clicks of a user in one hour and operating system."""
    return rows.groupBy("hour_start", "os_type", "uid").agg(F.sum("clicks").alias("clicks"))


def run_clicks_per_os_hour(feed: DataFrame, work: str, delay: dt.timedelta = dt.timedelta(hours=12)) -> DataFrame:
    """Clicks and distinct users per (event hour, os). Finished hours are appended once, when the
    watermark has passed them; later records correct them. Users are kept one by one, so that a
    late click of a known user doesn't count the user again."""
    complete = F.unix_micros("hour_start") + 3_600_000_000
    hours = FinishedOnce(feed.sparkSession, os.path.join(work, "hours"), "hour_start timestamp, os_type string, uid string, clicks bigint", user_hours, complete, delay)

    def add(records: DataFrame, batch_id: int) -> None:
        timed = records.where("event_ms IS NOT NULL").withColumn("at", F.timestamp_millis("event_ms"))
        hours.add(user_hours(timed.withColumn("hour_start", F.date_trunc("hour", "at"))), latest_event(timed, "at"), batch_id)

    common.run(parse_clicks(feed, keep=IDENTITY), os.path.join(work, "checkpoint"), "append", of_records(work, feed, add))
    return hours.read().groupBy("hour_start", "os_type").agg(F.sum("clicks").alias("clicks"), F.count("*").alias("users"))


def clicks_per_os_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = common.table_stream(spark, data_dir, "click_feed")
    return run_clicks_per_os_hour(feed, run_dir(spark, "clicks_per_os_hour"))


# --- idle-timeout runs per user ------------------------------------------------------------

def run_idle_runs(feed: DataFrame, work: str, gap: dt.timedelta = dt.timedelta(minutes=30), delay: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Runs of each user's clicks (by record time) separated by more than ``gap`` of silence.

    The state of a user is a few summaries of runs, which merge in any order. Each batch makes them
    per user and hour, so that the clicks of one busy user are spread over many tasks, and then
    joins the runs that go on across hours. A run is appended once, when the watermark has passed
    its end and the gap; later records still extend or join runs."""
    quiet = gap // dt.timedelta(microseconds=1)
    sums = ("events", "clicks")
    runs = FinishedOnce(feed.sparkSession, os.path.join(work, "runs"), "uid string, first bigint, last bigint, events bigint, clicks bigint",
                        lambda rows: merge_intervals(rows, ["uid"], quiet, sums), F.col("last") + quiet, delay)

    def add(records: DataFrame, batch_id: int) -> None:
        at = F.unix_micros("ts")
        single = records.select("uid", F.date_trunc("hour", "ts").alias("hour"), at.alias("first"), at.alias("last"), F.lit(1).cast("long").alias("events"), "clicks")
        runs.add(merge_intervals(single, ["uid", "hour"], quiet, sums), latest_event(records, "ts"), batch_id)

    common.run(parse_clicks(feed, keep=IDENTITY + ["ts"]), os.path.join(work, "checkpoint"), "append", of_records(work, feed, add))
    return runs.read().select("uid", F.timestamp_micros("first").alias("run_start"), F.timestamp_micros("last").alias("run_end"), "events", "clicks")


def stream_keyed_state_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = common.table_stream(spark, data_dir, "click_feed")
    return run_idle_runs(feed, run_dir(spark, "stream_keyed_state_idle"))


# --- running two-group test ------------------------------------------------------------------

def welch_test(groups: DataFrame) -> DataFrame:
    """One row of Welch's t-test from per-group (grp, n, mean, var) rows for groups 'a' and 'b'."""
    g = groups.groupBy().pivot("grp", ["a", "b"]).agg(F.first("n").alias("n"), F.first("mean").alias("mean"),
                                                      F.first("var").alias("var"))
    se2a = F.col("a_var") / F.col("a_n")
    se2b = F.col("b_var") / F.col("b_n")
    t = (F.col("a_mean") - F.col("b_mean")) / F.sqrt(se2a + se2b)
    df = (se2a + se2b) ** 2 / (se2a ** 2 / (F.col("a_n") - 1) + se2b ** 2 / (F.col("b_n") - 1))
    out = g.select(F.coalesce(F.col("a_n"), F.lit(0)).cast("long").alias("n_a"),
                   F.coalesce(F.col("b_n"), F.lit(0)).cast("long").alias("n_b"),
                   F.col("a_mean").alias("mean_a"), F.col("b_mean").alias("mean_b"),
                   F.col("a_var").alias("var_a"), F.col("b_var").alias("var_b"), t.alias("t"), df.alias("df"))
    return out.withColumn("p_value", t_p_value(F.col("t"), F.col("df")))


def merge_moments(rows: DataFrame) -> DataFrame:
    """``n``, ``mean`` and ``spread`` (the sum of squared distances from the mean) of each group from those of its parts."""
    part = Window.partitionBy("grp")
    apart = F.col("mean") - F.sum(F.col("n") * F.col("mean")).over(part) / F.sum("n").over(part)
    return (rows.withColumn("_spread", F.col("spread") + F.col("n") * apart * apart)
            .groupBy("grp").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"), F.sum("_spread").alias("spread"), F.sum("n").alias("n")))


def run_ab_test(feed: DataFrame, work: str, group_a: str = "android", group_b: str = "ios") -> DataFrame:
    """Running count, mean and sample variance of click_count for two groups of users (by operating
    system). Each batch adds one row of moments for each group; the Welch t-test is computed from
    the merged ones."""
    moments = FoldedTable(feed.sparkSession, os.path.join(work, "groups"), "grp string, n bigint, mean double, spread double", merge_moments)
    grp = F.when(F.col("os_type") == group_a, "a").when(F.col("os_type") == group_b, "b")

    def add(records: DataFrame, batch_id: int) -> None:
        moments.write(records.select(grp.alias("grp"), "clicks").where("grp IS NOT NULL").groupBy("grp")
                      .agg(F.count("*").alias("n"), F.avg("clicks").alias("mean"), (F.var_pop("clicks") * F.count("*")).alias("spread")), batch_id)

    common.run(parse_clicks(feed, keep=IDENTITY), os.path.join(work, "checkpoint"), "append", of_records(work, feed, add))
    return welch_test(moments.read().select("grp", "n", "mean", F.when(F.col("n") > 1, F.col("spread") / (F.col("n") - 1)).alias("var")))


def stream_ab_test_os(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = common.table_stream(spark, data_dir, "click_feed")
    return run_ab_test(feed, run_dir(spark, "stream_ab_test_os"))


# --- combined hourly activity ------------------------------------------------------------------

def run_combined_activity(orders_feed: DataFrame, clicks_feed: DataFrame, work: str) -> DataFrame:
    """Both feeds in one query: each parsed with its own rule and unioned, each record counted once (the
    topic tells the feeds apart) and summed per UTC hour of record time in a key-value table."""
    names = ["orders", "sales", "click_events", "clicks"]
    hours = KeyValueTable(orders_feed.sparkSession, os.path.join(work, "hourly_activity"), "hour_start timestamp", ", ".join(f"{c} bigint" for c in names))
    row = lambda *values: [F.lit(v).cast("long").alias(c) if isinstance(v, int) else F.col(v).alias(c) for v, c in zip(values, names, strict=True)]
    keep = IDENTITY + ["ts"]
    both = (parse_orders(orders_feed, keep=keep).select(*keep, "reason", *row(1, "price", 0, 0))
            .unionByName(parse_clicks(clicks_feed, keep=keep).select(*keep, "reason", *row(0, 0, 1, "clicks"))))

    def add(records: DataFrame, batch_id: int) -> None:
        hours.add(records.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(*[F.sum(c).alias(c) for c in names]), batch_id)

    common.run(both, os.path.join(work, "checkpoint"), "append", of_records(work, orders_feed, add))
    return hours.read()


def stream_combine_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_combined_activity(common.table_stream(spark, data_dir, "order_feed"),
                                 common.table_stream(spark, data_dir, "click_feed"),
                                 run_dir(spark, "stream_combine_feeds"))
