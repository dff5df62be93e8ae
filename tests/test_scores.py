import pytest
from pyspark.sql import functions as F

from tessera.plans import scores
from tests.oracle import assert_same, duck_for

EXACT = [
    (scores.top3_scores, scores.TOP3_SCORES_SQL),
    (scores.top3_per_class, scores.TOP3_PER_CLASS_SQL),
    (scores.secondary_sort_scores, scores.SECONDARY_SORT_SCORES_SQL),
    (scores.class_score_stats, scores.CLASS_SCORE_STATS_SQL),
    (scores.score_histogram, scores.SCORE_HISTOGRAM_SQL),
    (scores.score_rank_window, scores.SCORE_RANK_WINDOW_SQL),
]


@pytest.mark.parametrize("fn,sql", EXACT, ids=[f.__name__ for f, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), duck_for(d), sql)


def test_stratified_sample_counts_and_repeats(spark, sf001):
    con = duck_for(sf001)
    want = dict(con.sql(scores.VALID_SCORES_SQL + """
        SELECT class, floor(count(*) / 10 + 0.5)::BIGINT FROM valid_scores GROUP BY class""").fetchall())
    a = scores.score_stratified_sample(spark, sf001)
    got = {r["class"]: r["n"] for r in a.groupBy("class").agg(F.count("*").alias("n")).collect()}
    assert {k: v for k, v in want.items() if v} == got
    b = scores.score_stratified_sample(spark, sf001)
    assert sorted(a.collect()) == sorted(b.collect())
    # every sampled row is a distinct input line
    valid = con.sql(scores.VALID_SCORES_SQL + "SELECT class, score, count(*) FROM valid_scores GROUP BY ALL").fetchall()
    avail = {(c, s): n for c, s, n in valid}
    for r in a.groupBy("class", "score").count().collect():
        assert r["count"] <= avail[(r["class"], r["score"])]
