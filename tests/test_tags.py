import itertools
import math
from collections import Counter

from tessera.plans import tags
from tests.oracle import assert_same, duck_for


def _baskets(con):
    rows = con.sql(tags.VALID_TAGS_SQL + "SELECT cons_no, list(DISTINCT tag_code) FROM valid_tags GROUP BY cons_no").fetchall()
    return [frozenset(b) for _, b in rows]


def _frequent(baskets, support=0.02):
    need = math.ceil(support * len(baskets))
    out, k = {}, 1
    current = Counter(frozenset([i]) for b in baskets for i in b)
    while current:
        level = {s: n for s, n in current.items() if n >= need}
        out.update(level)
        items = sorted({i for s in level for i in s})
        k += 1
        cands = {frozenset(c) for s in level for i in items for c in [s | {i}] if len(c) == k}
        current = Counter({c: sum(1 for b in baskets if c <= b) for c in cands})
    return out


def test_tag_frame(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(tags.tag_frame(spark, d), duck_for(d), tags.TAG_FRAME_SQL)


def test_frequent_sets_brute_force(spark, sf001):
    baskets = _baskets(duck_for(sf001))
    want = {tuple(sorted(s)): n for s, n in _frequent(baskets).items()}
    got = {tuple(r["items"]): r["freq"] for r in tags.tag_frequent_sets(spark, sf001).collect()}
    assert got == want


def test_rules_brute_force(spark, sf001):
    baskets = _baskets(duck_for(sf001))
    freq = _frequent(baskets)
    n = len(baskets)
    want = {}
    for s, f in freq.items():
        if len(s) < 2:
            continue
        for c in s:
            a = s - {c}
            conf = f / freq[a]
            if conf >= 0.3:
                want[(tuple(sorted(a)), c)] = (conf, conf / (freq[frozenset([c])] / n), f / n)
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"], r["support"])
           for r in tags.tag_association_rules(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[k], v))
