import pytest

from tessera.plans import storage as st
from tests.oracle import assert_same, duck_for

CASES = [
    (st.csv_round_trip, st.ORDERS_SQL), (st.json_to_parquet, st.ORDERS_SQL), (st.orc_io, st.ORDERS_SQL),
    (st.text_round_trip, st.NATION_LINES_SQL), (st.whole_file_scan, st.WHOLE_FILE_SCAN_SQL),
    (st.binary_scan, st.BINARY_SCAN_SQL), (st.sequence_file_io, st.SEQUENCE_FILE_IO_SQL),
    (st.save_modes, st.SAVE_MODES_SQL), (st.bucketed_sink, st.BUCKETED_SINK_SQL),
    (st.schema_merge_scan, st.SCHEMA_MERGE_SCAN_SQL), (st.orders_table_lifecycle, st.ORDERS_TABLE_LIFECYCLE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_round_trips(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck_for(sf001), sql)


def test_libsvm_io(spark, sf001):
    rows = st.libsvm_io(spark, sf001).collect()
    n = duck_for(sf001).sql("SELECT count(*) FROM libsvm_lines WHERE trim(line) <> ''").fetchall()[0][0]
    assert len(rows) == n
