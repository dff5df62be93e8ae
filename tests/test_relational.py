import pytest

from tessera.plans import relational as r
from tests.oracle import assert_same, duck_for

CASES = [
    (r.sum_by_key, r.SUM_BY_KEY_SQL), (r.count_by_key, r.COUNT_BY_KEY_SQL), (r.average_by_key, r.AVERAGE_BY_KEY_DUCK),
    (r.collect_by_key, r.COLLECT_BY_KEY_DUCK), (r.concat_by_key, r.CONCAT_BY_KEY_DUCK),
    (r.global_aggregate, r.GLOBAL_AGGREGATE_SQL), (r.group_having, r.GROUP_HAVING_SQL),
    (r.count_distinct, r.COUNT_DISTINCT_DUCK), (r.summary_statistics, r.SUMMARY_STATISTICS_DUCK),
    (r.rollup, r.ROLLUP_DUCK), (r.cube, r.CUBE_DUCK), (r.grouping_sets, r.GROUPING_SETS_DUCK), (r.pivot, r.PIVOT_DUCK),
    (r.histogram, r.HISTOGRAM_SQL), (r.window_ranking, r.WINDOW_RANKING_SQL), (r.window_lead_lag, r.WINDOW_LEAD_LAG_SQL),
    (r.window_first_last, r.WINDOW_FIRST_LAST_DUCK), (r.window_rows_frame, r.WINDOW_ROWS_FRAME_SQL),
    (r.window_range_frame, r.WINDOW_RANGE_FRAME_SQL), (r.limit_rows, r.LIMIT_ROWS_SQL), (r.top_k, r.TOP_K_SQL),
    (r.key_range_filter, r.KEY_RANGE_FILTER_SQL), (r.union_all, r.UNION_ALL_SQL), (r.union_distinct, r.UNION_DISTINCT_SQL),
    (r.intersect, r.INTERSECT_SQL), (r.except_distinct, r.EXCEPT_DISTINCT_SQL), (r.subtract_rows, r.SUBTRACT_ROWS_DUCK),
    (r.join_inner, r.JOIN_INNER_SQL), (r.join_left, r.JOIN_LEFT_SQL), (r.join_right, r.JOIN_RIGHT_SQL),
    (r.join_full, r.JOIN_FULL_SQL), (r.join_semi, r.JOIN_SEMI_DUCK), (r.join_anti, r.JOIN_ANTI_DUCK),
    (r.join_natural, r.JOIN_NATURAL_SQL), (r.join_broadcast, r.JOIN_BROADCAST_SQL), (r.subquery_scalar, r.SUBQUERY_SCALAR_SQL),
    (r.subquery_in_exists, r.SUBQUERY_IN_EXISTS_SQL), (r.cte_derived_table, r.CTE_DERIVED_TABLE_SQL),
    (r.project, r.PROJECT_SQL), (r.filter_rows, r.FILTER_ROWS_SQL), (r.predicates, r.PREDICATES_DUCK),
    (r.select_by_regex, r.SELECT_BY_REGEX_DUCK), (r.explode_tokens, r.EXPLODE_TOKENS_DUCK),
    (r.broadcast_parameter, r.BROADCAST_PARAMETER_SQL), (r.string_functions, r.STRING_FUNCTIONS_DUCK),
    (r.regex_functions, r.REGEX_FUNCTIONS_DUCK), (r.arithmetic, r.ARITHMETIC_DUCK), (r.math_functions, r.MATH_FUNCTIONS_DUCK),
    (r.datetime_functions, r.DATETIME_FUNCTIONS_DUCK), (r.conditional_functions, r.CONDITIONAL_FUNCTIONS_DUCK),
    (r.array_functions, r.ARRAY_FUNCTIONS_DUCK), (r.struct_functions, r.STRUCT_FUNCTIONS_DUCK),
    (r.json_functions, r.JSON_FUNCTIONS_DUCK), (r.xpath_functions, r.XPATH_FUNCTIONS_DUCK),
    (r.table_generators, r.TABLE_GENERATORS_DUCK), (r.script_transform, r.SCRIPT_TRANSFORM_DUCK),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck_for(sf001), sql)


@pytest.mark.parametrize("fn,sql", [(r.casts_and_literals, r.CASTS_AND_LITERALS_DUCK), (r.map_functions, r.MAP_FUNCTIONS_DUCK)])
def test_typed_values(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck_for(sf001), sql)


def test_distinct_estimates_are_close(spark, sf001):
    exact = dict(duck_for(sf001).sql("SELECT l_returnflag, count(DISTINCT l_partkey) FROM lineitem GROUP BY 1").fetchall())
    got = {x["l_returnflag"]: x["approx_parts"] for x in r.approx_distinct(spark, sf001).collect()}
    assert set(got) == set(exact) and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_random_columns_follow_their_distributions(spark, sf001):
    rows = r.random_columns(spark, sf001).collect()
    n, u, z = len(rows), [x["u"] for x in rows], [x["z"] for x in rows]
    assert len({x["id"] for x in rows}) == n and 0 <= min(u) and max(u) < 1
    assert abs(sum(u) / n - 0.5) < 2 / n ** 0.5 and abs(sum(z) / n) < 5 / n ** 0.5
    assert abs(sum(x * x for x in z) / n - 1) < 8 / n ** 0.5


def test_encodings(spark, sf001):
    assert_same(r.encoding_functions(spark, sf001).drop("spark_hash"), duck_for(sf001), r.ENCODING_FUNCTIONS_DUCK)
