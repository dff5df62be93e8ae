"""Parsing message-bus records (order and click events).

A feed row is ``(topic, partition, offset, ts, key, value)``; ``value`` is JSON text.
Parsing is a single ``from_json`` against a declared schema, evaluated JVM-side.
Strict JSON is enforced (no single quotes, no NaN/Infinity literals).

Order rule: ``value`` is a JSON object whose ``id`` is a non-null JSON integer or a
string of ASCII digits and whose ``price`` is a non-null JSON integer. Declaring
``price`` as ``long`` makes Spark's parser reject quoted and fractional prices;
``id`` is read as text so both numbers and digit strings survive.

Click rule: ``uid`` a non-null string, ``click_count`` a JSON number with an integral
value (``3`` and ``3.0`` count 3; quoted or missing is invalid).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY = ["topic", "partition", "offset"]

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ORDER_SCHEMA = "id string, price long"
CLICK_SCHEMA = "uid string, event_time string, os_type string, click_count double"

DIGITS = r"^[0-9]+\z"


def _strip_leading_zeros(c: Column) -> Column:
    return F.regexp_replace(c, r"^0+(?=[0-9])", "")


def whole_object(value: Column, fields: str) -> Column:
    """Struct of ``fields`` parsed from text that is one JSON object and nothing else.

    The parser alone ignores what follows an object, so the text is read as the first of
    two array elements, and the second must be the marker that was put there."""
    both = F.from_json(F.concat(F.lit("["), value, F.lit(',{"_end":true}]')), f"array<struct<{fields}, _end boolean>>", JSON_OPTIONS)
    return F.get(F.get(F.filter(F.array(both), lambda b: (F.size(b) == 2) & F.get(b, F.lit(1))["_end"]), F.lit(0)), F.lit(0))


def parsed_once(feed: DataFrame, columns: list[str], message: Column) -> DataFrame:
    """``columns``, ``value`` and the parsed ``message`` as ``_m``. It is the row of a generator, which the
    planner never copies into the expressions that use it, so each text is parsed once."""
    value = [] if "value" in columns else ["value"]
    return feed.select(*columns, *value, F.inline(F.array(F.struct(message.alias("_m")))))


def trimmed(c: Column) -> Column:
    """Without white space of any kind at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def order_fields(value: Column) -> Column:
    """Struct with ``id`` (string) and ``price`` (long) parsed from an order message."""
    return whole_object(value, ORDER_SCHEMA)


def parse_orders(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``product_id`` (decimal text), ``price`` and ``reason`` to feed rows.

    ``reason`` is null for valid records, else one of ``not_json_object``,
    ``bad_id``, ``bad_price``. ``keep`` chooses the feed columns carried along
    (default: all six)."""
    cols = keep if keep is not None else feed.columns
    parsed = parsed_once(feed, cols, order_fields(F.col("value")))
    id_s = F.col("_m.id")
    # A leading minus sign is only valid for a JSON integer, not for a quoted string.
    id_ok = F.when(id_s.rlike(r"^-[0-9]+\z"), ~_is_string(id_s, F.col("value"), "id")).otherwise(id_s.rlike(DIGITS))
    id_ok = F.coalesce(id_ok, F.lit(False))
    price = F.col("_m.price")
    is_object = F.col("_m").isNotNull() & F.json_object_keys(F.col("value")).isNotNull()
    reason = (F.when(id_ok & price.isNotNull(), F.lit(None).cast("string"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("not_json_object"))
              .when(~id_ok, F.lit("bad_id"))
              .otherwise(F.lit("bad_price")))
    product_id = F.when(id_s == "-0", "0").otherwise(_strip_leading_zeros(id_s))
    out = parsed.select(*cols, F.when(reason.isNull(), product_id).alias("product_id"),
                        F.when(reason.isNull(), price).alias("price"), reason.alias("reason"))
    return out


def valid_orders(feed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid order records, each ``(topic, partition, offset)`` once, with
    ``product_id`` and ``price`` added to the identity and the ``extra`` feed columns.

    Only the identity, ``extra`` columns, ``product_id`` and ``price`` are kept, and
    the big ``value`` text is dropped *before* the de-duplication shuffle, so the
    shuffle moves a few dozen bytes per record. Redelivered copies are identical
    rows, so any copy may be kept.

    A job may use the result twice. The planner takes two uses of ``dropDuplicates`` for
    different aggregations, so that each shuffles its rows again; with ``groupBy`` it
    knows them as the same."""
    keep = list(dict.fromkeys(IDENTITY + (extra or [])))
    parsed = parse_orders(feed, keep=keep).where(F.col("reason").isNull()).drop("reason")
    return parsed.groupBy(*IDENTITY).agg(*[F.first(c).alias(c) for c in parsed.columns if c not in IDENTITY])


def click_fields(value: Column) -> Column:
    return whole_object(value, CLICK_SCHEMA)


def _is_string(parsed: Column, value: Column, field: str) -> Column:
    """Whether ``field`` of the JSON object ``value``, read as text into ``parsed``, is a string there.
    Only text that could stem from another JSON type is parsed a second time."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), f"$.{field}", "variant"))
    other = parsed.rlike(r"^(-?[0-9][0-9.eE+-]*\z|true\z|false\z|\[|\{)")
    return F.when(other, F.coalesce(kind == "STRING", F.lit(False))).otherwise(parsed.isNotNull())


def parse_clicks(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``uid`` (trimmed, lower-cased), ``clicks`` (long), ``os_type`` (trimmed,
    lower-cased), ``event_ms`` (epoch ms when event_time is a digit string) and
    ``reason`` (null when valid) to click feed rows."""
    cols = keep if keep is not None else feed.columns
    parsed = parsed_once(feed, cols, click_fields(F.col("value")))
    uid = F.col("_m.uid")
    uid_ok = _is_string(uid, F.col("value"), "uid")
    cc = F.col("_m.click_count")
    cc_ok = cc.isNotNull() & (cc == F.floor(cc)) & cc.try_cast("long").isNotNull()
    is_object = F.col("_m").isNotNull() & F.json_object_keys(F.col("value")).isNotNull()
    reason = (F.when(uid_ok & cc_ok, F.lit(None).cast("string"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("not_json_object"))
              .when(~uid_ok, F.lit("bad_uid"))
              .otherwise(F.lit("bad_click_count")))
    et = F.col("_m.event_time")
    return parsed.select(
        *cols,
        F.lower(trimmed(uid)).alias("uid"),
        F.when(cc_ok, cc.try_cast("long")).alias("clicks"),
        F.lower(trimmed(F.col("_m.os_type"))).alias("os_type"),
        F.when(et.rlike(DIGITS) & _is_string(et, F.col("value"), "event_time"), et.try_cast("long")).alias("event_ms"),
        reason.alias("reason"),
    )


def valid_clicks(feed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid click records, each ``(topic, partition, offset)`` once, narrow columns."""
    keep = list(dict.fromkeys(IDENTITY + (extra or [])))
    parsed = parse_clicks(feed, keep=keep)
    return parsed.where(F.col("reason").isNull()).drop("reason").dropDuplicates(IDENTITY)


def epoch_ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)
