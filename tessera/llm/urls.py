"""URL filter: domain rules first, then a list of unwanted URLs.

A listed URL is looked up in two steps. A blocked Bloom filter (each key sets four bits
inside one 256-bit block) passes the few possible hits, and only those are hash-joined
with the list itself, which removes the false positives. The filter has a fixed number of
blocks, so its broadcast size does not depend on the length of the list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 15  # 32,768 blocks of 4 longs: 1.3 MB with the block number
WORDS = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that track a visit and never change the page.
TRACKING = r"^(utm_[^=]*|ref|gclid|fbclid|sessionid)(=|$)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty like :func:`url_host`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.`` or ``m.`` prefix, default port, trailing
    slash, fragment or tracking parameters; the other parameters sorted. Null without a host."""
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^(www|m)\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"/+$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.when(host != "", F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``(verdict, "host/path")`` rules that fits, as a struct; null if none does.

    A rule fits its host and every subdomain when the path starts with the rule's path, so
    an empty path fits no rule."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _bits(key: Column) -> list[Column]:
    """For each word of a key's block, a long with the key's one bit set."""
    return [F.expr(f"shiftleft(1L, cast(pmod(shiftrightunsigned(_mix, {6 * i}), 64) as int))").alias(f"_m{i}")
            for i in range(WORDS)]


def _keyed(df: DataFrame) -> DataFrame:
    df = df.withColumn("_mix", F.xxhash64("_url", F.lit(1)))
    return df.select("*", F.pmod(F.xxhash64("_url"), F.lit(BLOCKS)).alias("_block"), *_bits(F.col("_mix")))


def bloom_blocks(listed: DataFrame) -> DataFrame:
    """The filter of the distinct keys ``_url``: a row for each block in use, at most BLOCKS."""
    return _keyed(listed).groupBy("_block").agg(*[F.bit_or(f"_m{i}").alias(f"_w{i}") for i in range(WORDS)])


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = (), url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` to every row of ``pages``.

    ``listed`` has unwanted URLs in its first column, in any spelling; nulls and repeats in it
    are ignored. A fitting rule decides; otherwise a listed URL is blocked and any other
    allowed. Null or malformed URLs have an empty host and path and are allowed. Repeated
    rows stay, and columns of ``pages`` with the names of the results are replaced."""
    keys = listed.select(canonical_url(F.col(listed.columns[0])).alias("_url")).where("_url is not null").distinct()
    out = (pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
           .withColumn("_url", canonical_url(F.col(url)))
           .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)))
    columns = [c for c in out.columns if c not in ("_url", "_rule", "rule", "verdict", "listed")]
    probed = _keyed(out).join(F.broadcast(bloom_blocks(keys)), "_block", "left")
    possible = F.lit(True)
    for i in range(WORDS):
        possible &= F.coalesce(F.col(f"_w{i}").bitwiseAND(F.col(f"_m{i}")) != 0, F.lit(False))
    probed = probed.withColumn("_possible", possible & F.col("_url").isNotNull())
    misses = probed.where(~F.col("_possible")).withColumn("listed", F.lit(False))
    hits = (probed.where("_possible").join(keys.withColumn("_hit", F.lit(True)), "_url", "left")
            .withColumn("listed", F.coalesce("_hit", F.lit(False))))
    wanted = [*columns, F.col("_rule.rule").alias("rule"),
              F.coalesce("_rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed"]
    return misses.select(*wanted).unionByName(hits.select(*wanted))
