import math
import re
import unicodedata
from collections import Counter

import pytest

from tessera.plans import text
from tests.oracle import assert_same, duck_for

EXACT = [
    (text.word_count, text.WORD_COUNT_SQL),
    (text.count_matching_lines, text.COUNT_MATCHING_LINES_SQL),
    (text.ngram_top, text.NGRAM_TOP_SQL),
    (text.tf_idf_terms, text.TF_IDF_TERMS_SQL),
]


@pytest.mark.parametrize("fn,sql", EXACT, ids=[f.__name__ for f, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), duck_for(d), sql)


def test_word_count_order(spark, sf001):
    rows = text.word_count(spark, sf001).collect()
    keys = [(-r["count"], r["word"].encode("utf-16-be")) for r in rows]
    assert [(-r["count"], r["word"]) for r in rows] == sorted((-r["count"], r["word"]) for r in rows)
    assert len(keys) == len(set(r["word"] for r in rows))


# Java's (?U)\s white space, used to check the normalised counts by brute force.
_WS = re.compile("[\t\n\x0b\f\r \x85\xa0  -     　]+")


def _norm_tokens(line):
    for t in _WS.split(line.lower()):
        i, j = 0, len(t)
        while i < j and unicodedata.category(t[i]).startswith("P"):
            i += 1
        while j > i and unicodedata.category(t[j - 1]).startswith("P"):
            j -= 1
        if t[i:j]:
            yield t[i:j]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_word_count_normalised_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    lines = [r[0] for r in duck_for(d).sql("SELECT line FROM text_lines").fetchall()]
    want = Counter(t for line in lines for t in _norm_tokens(line))
    got = {r["word"]: r["count"] for r in text.word_count_normalised(spark, d).collect()}
    assert got == dict(want)


def test_approx_distinct_within_5_percent(spark, sf001):
    con = duck_for(sf001)
    exact = dict(con.sql("""SELECT file, count(DISTINCT w) FROM (
        SELECT file, unnest(string_split(line, ' ')) AS w FROM text_lines) WHERE w <> '' GROUP BY ROLLUP(file)""").fetchall())
    got = {r["file"]: r["approx_words"] for r in text.approx_distinct_words(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    ok = sum(1 for f, n in exact.items() if abs(got[f] - n) <= 0.05 * n)
    assert ok >= math.ceil(0.95 * len(exact))
