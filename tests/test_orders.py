import pytest

from tessera.functions.messages import parse_orders
from tessera.plans import orders
from tessera.plans.orders import order_messages
from tests.oracle import assert_same, duck_for

EXACT = [
    (orders.order_totals_batch, orders.ORDER_TOTALS_SQL),
    (orders.order_dedupe, orders.ORDER_DEDUPE_SQL),
    (orders.order_feed_to_parquet, orders.ORDER_FEED_TO_PARQUET_SQL),
    (orders.order_hot_product_share, orders.ORDER_HOT_PRODUCT_SHARE_SQL),
    (orders.order_hourly_rollup, orders.ORDER_HOURLY_ROLLUP_SQL),
    (orders.order_weekday_pivot, orders.ORDER_WEEKDAY_PIVOT_SQL),
    (orders.order_running_totals, orders.ORDER_RUNNING_TOTALS_SQL),
    (orders.order_price_band_join, orders.ORDER_PRICE_BAND_JOIN_SQL),
    (orders.order_message_publish, orders.ORDER_MESSAGE_PUBLISH_SQL),
]

@pytest.mark.parametrize("fn,sql", EXACT, ids=[f.__name__ for f, _ in EXACT])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck_for(sf001), sql)


@pytest.mark.parametrize("fn,sql", EXACT[:3], ids=[f.__name__ for f, _ in EXACT[:3]])
def test_odd_rows(spark, odd, fn, sql):
    assert_same(fn(spark, odd), duck_for(odd), sql)


def test_only_whole_objects_with_proper_ids_are_orders(spark):
    values = ['{"id":1,"price":2}', '{"id":1,"price":2} garbage', '{"id":1,"price":2},{"a":1}', '{"id":"12\\n","price":2}',
              '{"id":"' + "7" * 40 + '","price":3}', "heartbeat", None]
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    parsed = parse_orders(rows)
    assert [r["reason"] for r in parsed.orderBy("offset").collect()] == [None, "not_json_object", "not_json_object", "bad_id", None, "not_json_object", "not_json_object"]
    sent = [r["value"] for r in order_messages(parsed.where("reason is null")).orderBy("source_offset").collect()]
    assert sent == ['{"id":1,"price":2}', '{"id":' + "7" * 40 + ',"price":3}']
