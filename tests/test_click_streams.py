import math

from tessera.functions.distributions import chi2_sf, t_two_sided_p
from tessera.functions.messages import parse_clicks
from tessera.plans import clicks
from tessera.streaming import clicks as sc
from tessera.streaming import words
from tests.oracle import assert_same, duck_for


def test_distribution_tails():
    assert math.isclose(t_two_sided_p(2.228138851986, 10), 0.05, rel_tol=1e-6)
    assert math.isclose(t_two_sided_p(0.0, 5), 1.0, rel_tol=1e-12)
    assert math.isclose(chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-6)
    assert math.isclose(chi2_sf(18.307038053275146, 10), 0.05, rel_tol=1e-6)


def test_user_click_totals(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(sc.user_click_totals_stream(spark, d), duck_for(d), clicks.USER_CLICK_TOTALS_SQL)


def test_clicks_per_os_hour(spark, sf001):
    assert_same(sc.clicks_per_os_hour(spark, sf001), duck_for(sf001), clicks.CLICKS_PER_OS_HOUR_SQL)


def test_click_event_lag(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(clicks.click_event_lag(spark, d), duck_for(d), clicks.CLICK_EVENT_LAG_SQL)


def test_chi_square(spark, sf001):
    got = clicks.chi_square_os_clicks(spark, sf001).collect()[0]
    stat, dof = duck_for(sf001).sql(clicks.CHI_SQUARE_STATISTIC_SQL).fetchall()[0]
    assert math.isclose(got["statistic"], stat, rel_tol=1e-9)
    assert got["dof"] == dof
    assert math.isclose(got["p_value"], chi2_sf(stat, dof), rel_tol=1e-6, abs_tol=1e-12)


def test_ab_test(spark, sf001):
    got = sc.stream_ab_test_os(spark, sf001).collect()[0]
    rows = duck_for(sf001).sql(clicks.VALID_CLICKS_SQL + """
        SELECT os_type, count(*), avg(clicks), var_samp(clicks) FROM valid_clicks
        WHERE os_type IN ('android', 'ios') GROUP BY os_type""").fetchall()
    s = {r[0]: r[1:] for r in rows}
    (na, ma, va), (nb, mb, vb) = s["android"], s["ios"]
    t = (ma - mb) / math.sqrt(va / na + vb / nb)
    df = (va / na + vb / nb) ** 2 / ((va / na) ** 2 / (na - 1) + (vb / nb) ** 2 / (nb - 1))
    assert (got["n_a"], got["n_b"]) == (na, nb)
    assert math.isclose(got["t"], t, rel_tol=1e-9) and math.isclose(got["df"], df, rel_tol=1e-9)
    assert math.isclose(got["p_value"], t_two_sided_p(t, df), rel_tol=1e-9)


def test_idle_runs_brute_force(spark, sf001):
    rows = duck_for(sf001).sql(clicks.VALID_CLICKS_SQL + "SELECT uid, epoch_us(ts), clicks FROM valid_clicks").fetchall()
    per = {}
    for uid, t, c in rows:
        per.setdefault(uid, []).append((t, c))
    want = set()
    gap = 30 * 60 * 1_000_000
    for uid, ev in per.items():
        ev.sort()
        start, end, n, k = ev[0][0], ev[0][0], 0, 0
        for t, c in ev:
            if t - end > gap:
                want.add((uid, start, end, n, k))
                start, n, k = t, 0, 0
            end, n, k = t, n + 1, k + c
        want.add((uid, start, end, n, k))
    got = set()
    for r in sc.stream_keyed_state_idle(spark, sf001).selectExpr(
            "uid", "unix_micros(run_start)", "unix_micros(run_end)", "events", "clicks").collect():
        got.add(tuple(r))
    assert got == want


def test_combine_feeds(spark, sf001):
    import datetime as dt
    from tessera.plans.orders import VALID_ORDERS_SQL
    con = duck_for(sf001)
    want = {}
    for h, n, p in con.sql(VALID_ORDERS_SQL + "SELECT date_trunc('hour', ts), count(*), sum(price) "
                                              "FROM valid_orders GROUP BY 1").fetchall():
        want.setdefault(h.astimezone(dt.timezone.utc).replace(tzinfo=None), [0, 0, 0, 0])[0:2] = [n, p]
    for h, n, c in con.sql(clicks.VALID_CLICKS_SQL + "SELECT date_trunc('hour', ts), count(*), sum(clicks) "
                                                    "FROM valid_clicks GROUP BY 1").fetchall():
        want.setdefault(h.astimezone(dt.timezone.utc).replace(tzinfo=None), [0, 0, 0, 0])[2:4] = [n, c]
    got = {r[0]: list(r[1:]) for r in sc.stream_combine_feeds(spark, sf001).collect()}
    assert got == want


def test_blocklist(spark, sf001):
    assert_same(words.stream_word_blocklist(spark, sf001), duck_for(sf001), words.STREAM_WORD_BLOCKLIST_SQL)


def test_batch_sql_and_static_join(spark, sf001):
    from tessera.plans import text
    assert_same(words.stream_batch_sql(spark, sf001), duck_for(sf001), text.WORD_COUNT_SQL)
    assert_same(words.stream_static_join(spark, sf001), duck_for(sf001), words.STREAM_STATIC_JOIN_SQL)


def test_only_strings_are_users(spark):
    users = ['"ab"', '"12"', '"[x"', '12', '1.5', 'true', '{"a":1}', '[1]', 'null']
    rows = [(i, f'{{"uid":{u},"click_count":1}}') for i, u in enumerate(users)]
    got = parse_clicks(spark.createDataFrame(rows, "offset long, value string"), keep=["offset"])
    assert {r["offset"]: r["reason"] for r in got.collect()} == {i: None if i < 3 else "bad_uid" for i in range(len(users))}
