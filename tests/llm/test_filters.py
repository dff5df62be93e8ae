"""URL rules and lists, secrets, toxicity and benchmark leaks on small made-up rows."""

import random

from pyspark.sql import functions as F

from tessera.llm.benchmarks import leaked_items
from tessera.llm.secrets import find_spans, redact_secrets, secret_spans
from tessera.llm.toxicity import fit_toxicity, remove_toxic, score_toxicity
from tessera.llm.urls import judge_urls

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"))


def test_urls(spark):
    pages = spark.createDataFrame([
        (1, "http://A.Example.NET/en/1", "x"), (2, "https://example.net/fr", "x"), (3, "https://notexample.com/de/1", "x"),
        (4, "https://www.shop.org/a/?utm_source=q&b=2&a=1#top", None), (5, "shop.org/a", "x"), (6, None, "x"), (7, "http://b.net", "x"),
        (4, "https://www.shop.org/a/?utm_source=q&b=2&a=1#top", None)], "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("http://shop.org:80/a?a=1&b=2",), ("http://shop.org:80/a?a=1&b=2",), (None,), ("junk",)], "url string")
    got = sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, listed, RULES).collect())
    assert got == [
        (1, "a.example.net", "/en/1", "example.net/en/", "allow"), (2, "example.net", "/fr", "net/", "block"),
        (3, "notexample.com", "/de/1", None, "allow"), (4, "www.shop.org", "/a/", None, "block"), (4, "www.shop.org", "/a/", None, "block"),
        (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "b.net", "", None, "allow")]
    assert judge_urls(pages.limit(0), listed.limit(0), RULES).count() == 0


def test_url_list_has_no_false_positives(spark):
    pages = spark.range(20000).select("id", F.concat(F.lit("http://h.org/"), "id").alias("url"))
    found = judge_urls(pages, pages.where("id % 3 = 0").select("url")).where("verdict = 'block'").agg(F.count("*"), F.sum(F.col("id") % 3)).first()
    assert tuple(found) == (6667, 0)


# The credentials below are made up for the test.
WEAK = "x9Kq2LmZ7pRt4VbN8wYc3"


def test_weak_secrets_need_a_complement(spark):
    assert find_spans(f"see {WEAK} there") == []
    text = f"login: bob1 then {WEAK}"
    assert [k for k, _, _ in find_spans(text)] == ["login", "key"]
    assert [k for k, _, _ in find_spans("login: bob1" + " and so on" * 40 + f" {WEAK}")] == []
    assert find_spans("secret=token:abcdefgh") == []  # the first match takes both names, and its value is short
    # A part is no complement of itself, and a path is no secret.
    assert find_spans("https://cdn.site.com/v/aB3dE5gH7jK9mN1pQ3rS5") == []
    assert find_spans("see https://a.example.com and /home/Work2024/ProjectAlphaBeta/v3") == []
    assert [k for k, _, _ in find_spans("https://cdn.site.com/v/aB3dE5gH7jK9mN1pQ3rS5 with Kj8/dF3kL0pQwE7rTyU1i")] == ["endpoint", "key"]
    docs = spark.createDataFrame([(1, f"é {text}", 7), (2, None, 7), (3, "", 7), (None, "PASSWORD='abc123/x' end", 7)], "doc_id long, text string, spans int")
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secret_spans(docs).collect()}
    assert spans == {1: [("login", 2, 13), ("key", 19, 40)], 2: [], 3: [], None: [("assign", 0, 18)]}
    assert {r["doc_id"]: r["text"] for r in redact_secrets(docs).collect()} == {1: "é login: bob1 then [key]", 2: None, 3: "", None: "[assign]' end"}


def test_toxicity_is_learned(spark):
    draw = random.Random(4)
    plain = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(300)]
    rows = []
    for i in range(1500):
        words = draw.choices(plain, k=30)
        if i % 5 == 0:
            words[draw.randrange(30)] = draw.choice(["zorking", "zorkish,", "quibbler", "vexatron"])
            words[draw.randrange(30)] = draw.choice(["zorked", "vexation"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (9001, None, 0), (9002, "", 0)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 1000").select("doc_id", "toxic"))
    held = score_toxicity(docs, model).join(docs.select("doc_id", "toxic"), "doc_id").where("doc_id >= 1000").collect()
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in held) >= 0.98 * len(held)
    assert {r["doc_id"] for r in remove_toxic(docs, model).where("doc_id > 9000").collect()} == {9001, 9002}
    nothing = fit_toxicity(docs.limit(0).drop("toxic"), docs.limit(0).select("doc_id", "toxic"))
    assert score_toxicity(docs, nothing).agg(F.max("score")).first()[0] < 0.01


def test_changed_questions_are_found(spark):
    item = "On monday the farmer named Alice sold 12 apples and 12 pears to Bob in the market."
    docs = spark.createDataFrame([
        (1, f"Before it. {item} And after."), (2, item.replace("12", "15").replace("Alice", "Carol")), (3, item.replace("12", "15", 1)),
        (4, " ".join(item.split()[:9])), (5, None), (6, ""), (1, f"Before it. {item} And after.")], "doc_id long, text string")
    items = spark.createDataFrame([(8, item), (9, None)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["changed"]) for r in leaked_items(docs, items).collect()} == {(1, 8, False), (2, 8, True)}
    assert leaked_items(docs, items.limit(0)).count() == leaked_items(docs.limit(0), items).count() == 0


def _leaks(spark, item, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r["changed"] for r in leaked_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}


def test_names_are_found_in_any_case_and_place(spark):
    passage = "In the early spring Alice Brown met Carl Young near Green Lake while Dora Hill and her brother walked home again."
    assert _leaks(spark, passage, passage.lower(), f"so {passage.upper()}", passage) == {0: False, 1: False, 2: False}
    item = "Alice has 5 apples. Bob gives her 3 more apples. Carol takes 2 apples away. How many apples are left?"
    other = "Dora has 7 apples. Emil gives her 4 more apples. Fay takes 6 apples away. How many apples are left?"
    assert _leaks(spark, item, f"Solve this. {other}", item.lower().replace("5", "8")) == {0: True, 1: True}


def test_copies_full_of_numbers_are_found(spark):
    item = "Find the median of 12, 15, 18, 21, 22, 27, 30, 34, 38, 41, 45, 47, 50, 52, 55, 58, 60."
    assert _leaks(spark, item, f"Now: {item}", "Find the median of " + ", ".join(map(str, range(70, 87))) + ".") == {0: False}


def test_short_items_are_found_whole(spark):
    item = "What is the capital city of the state of New South Wales?"
    assert _leaks(spark, item, f'They ask: "{item}" Then they wait.', item.lower(), item.replace("New South Wales", "Old West Kent"),
                  item.replace("capital", "largest"), "What is the capital city of the state?") == {0: False, 1: False, 2: True}
    assert _leaks(spark, "Who wrote Hamlet?", "Tell me: who wrote Hamlet? Nobody knows.", "Who wrote Macbeth?", "Tell me who wrote Hamlet.") == {0: False}


def test_a_short_item_must_stand_by_itself(spark):
    """An item of one common word is no leak wherever the word occurs, also beside windows of its length."""
    texts = ["So the end.", "Well.\n\nThe\nend", "the", " \n the\n!! and", "The (whole) story of the house", ""]
    assert _leaks(spark, "the", *texts) == {1: False, 2: False, 3: False}
    assert _leaks(spark, "one two three four five six seven", "one two three four five six seven eight", "one two three four five six seven") == {1: False}


def test_different_values_may_become_equal(spark):
    item = "On monday the farmer sold 12 apples and 15 pears to people in the market."
    assert _leaks(spark, item, item.replace("12", "9").replace("15", "9")) == {0: True}
    assert _leaks(spark, item.replace("15", "12"), item) == {}
