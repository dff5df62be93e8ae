"""Benchmark decontamination by template matching.

Numbers, names and units become typed placeholders, so a question with other values keeps its
template. Benchmark items are cut into windows at every word and documents into windows side by
side; a common passage of 13 words always holds one whole window of a document. Shorter items are
one window, and documents are cut at every word for them. Windows meet in a hash join, and each
match is followed to both sides and its placeholders compared: equal values must stand where the
benchmark has equal values. A short item says little, so it counts only where it stands by itself,
as whole sentences or lines.

Capitals show names, but a copy may be in other letter case. So windows are also compared in lower
case with the names as they are, and word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table

WINDOW = 7
LEAST = 2 * WINDOW - 1  # words that a document must share with an item, or all if it has fewer
BESIDE = LEAST - WINDOW  # words to each side of a window that can matter
LITERAL = 8  # so many of them must be plain words if values differ
BITS = 1 << 20  # of the filter that keeps windows without a partner out of the join

UNITS = ("km|cm|mm|m|kg|g|mg|lb|oz|l|ml|s|ms|h|min|minutes?|hours?|days?|weeks?|months?|years?|miles?|meters?|metres?|feet|inches"
         "|percent|dollars?|euros?|pounds?|cents?|degrees?")
#: A capital letter begins a name, in mid-sentence for certain; a unit follows a number.
CAPITALISED = r"(?<![\p{L}\p{N}'’-])\p{Lu}[\p{L}'’-]*"
NAME = r"(?<=[\p{L},;] )\p{Lu}[\p{L}'’-]*"
NUMBER = r"[$€£]?\d+(?:[.,:/]\d+)*%?"
#: White space after which a sentence or line begins, with the signs that open its first word.
BEGIN = r"""((?:[.!?:][)"'”’\]]*[\x20\x09-\x0D]+|[\x20\x09-\x0D]*[\n\r][\x20\x09-\x0D]*)["'“‘(\[]*)(?=[^.,;:!?)"'”’\]\x20\x09-\x0D])"""
BREAK = r"""[.,;:!?)"'”’\]]*[\x20\x09-\x0D]+["'“‘(\[]*"""
#: Where a passage can lie around a window: its first word and its length, the longest first.
SPANS = sorted(((BESIDE + 1 - before, before + WINDOW + after) for before in range(BESIDE + 1) for after in range(BESIDE + 1)
                if before + WINDOW + after >= LEAST), key=lambda span: -span[1])


def _split(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), BREAK), "")


def template_words(text: Column, names: str | None = CAPITALISED) -> Column:
    """The words of a text in lower case without the punctuation around them; ``names`` are ``@``,
    numbers ``#`` and units ``~``. There are as many as :func:`plain_words` finds."""
    text = F.concat(F.lit(" "), text, F.lit(" "))
    text = F.regexp_replace(F.regexp_replace(text, names, "@") if names else text, NUMBER, "#")
    return _split(F.regexp_replace(F.lower(text), rf"(?<=# )(?:{UNITS})(?=[.,;:!? ])", "~"))


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, split where its template is split."""
    return _split(F.concat(F.lit(" "), text, F.lit(" ")))


def first_words(text: Column) -> Column:
    """For each of the :func:`plain_words` but the first, whether a sentence or line begins with it."""
    return F.transform(_split(F.concat(F.lit(" "), F.regexp_replace(text, BEGIN, "$1\u0001"), F.lit(" "))), lambda w: w.startswith("\u0001"))


def _around(words: Column, start: Column) -> Column:
    """The window that begins after ``start`` words, with BESIDE words or blanks to each side."""
    blank = F.array_repeat(F.lit(""), LEAST)
    return F.slice(F.concat(F.slice(blank, 1, BESIDE), words, blank), start + 1, WINDOW + 2 * BESIDE)


def _windows(words: Column, length: int | Column, step: int, whole: Column | None = None) -> Column:
    """``start, hash`` of each whole window, one every ``step`` words. Windows that stand for a ``whole``
    item (its length, else null) have hashes of their own."""
    length = F.lit(length) if isinstance(length, int) else length
    last = F.size(words) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda s: F.struct(s.alias("start"), F.xxhash64(F.slice(words, s + 1, length), *([] if whole is None else [whole])).alias("hash")))


def _filter_bits(windows: DataFrame) -> Column:
    """A constant array of BITS bits, with one set for each window."""
    word = F.pmod(F.shiftright("hash", 6), F.lit(BITS // 64))
    rows = windows.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).collect()  # at most BITS / 64
    bits = ["0"] * (BITS // 64)
    for r in rows:
        bits[r["word"]] = str(r["bits"])
    return F.split(F.lit(",".join(bits)), ",").cast("array<bigint>")


def _is_value(word: Column) -> Column:
    return word.rlike("[@#~]")


def _item_windows(items: DataFrame, item: str, text: str) -> DataFrame:
    """Every window of the items: its ``hash``, the words around it in three forms, and ``whole``, the
    number of words of an item that is one window. Templates need enough plain words around them."""
    words = (items.select(F.col(item).alias("_item"), F.coalesce(text, F.lit("")).alias("_text"))
             .select("_item", template_words(F.col("_text")).alias("t"), template_words(F.col("_text"), None).alias("n"),
                     plain_words(F.col("_text")).alias("p"), template_words(F.col("_text"), NAME).alias("m"))
             .where(F.size("p") > 0).withColumn("whole", F.when(F.size("p") < LEAST, F.size("p"))))
    cut = lambda form: _windows(F.col(form), F.coalesce("whole", F.lit(WINDOW)), 1, F.col("whole"))
    form = lambda name, exact: F.transform(cut(name), lambda w: F.struct(w["start"], w["hash"], F.lit(exact).alias("exact")))
    return (words.select("*", F.inline(F.concat(form("t", False), form("n", False), form("p", True))))
            .select("_item", "hash", "whole", "exact", *[_around(F.col(c), F.col("start")).alias(f"item_{c}") for c in "tpm"])
            .where(F.col("exact") | (F.size(F.filter("item_m", lambda x: (x != "") & ~_is_value(x))) >= LITERAL)).drop("exact").distinct())


def leaked_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """``key, item, words, changed`` for each document and benchmark item that share a passage: how long
    it is (up to 19 words are counted), and whether names, numbers or units differ in it.

    A passage has at least 13 words. An item with fewer must be there whole and by itself: a sentence or
    line of the document begins with it, and another one after it. If values differ, 8 of its
    words must be plain ones. Null and empty texts match nothing; rows with the same key are one document."""
    own = _item_windows(items, item, text)
    bits = _filter_bits(own)
    lengths = sorted(r["whole"] for r in own.where("whole is not null").select("whole").distinct().collect())  # fewer than LEAST
    possible = lambda w: F.getbit(F.get(bits, F.pmod(F.shiftright(w["hash"], 6), F.lit(BITS // 64)).cast("int")), w["hash"].bitwiseAND(F.lit(63)).cast("int")) == 1
    begins = lambda word: (word == 0) | F.coalesce(F.get("first", word), F.lit(True))  # the text ends before a missing word
    alone = lambda n: lambda w: possible(w) & begins(w["start"]) & begins(w["start"] + n)
    cuts = [F.filter(_windows(F.col(form), WINDOW, WINDOW), possible) for form in "tnp"]
    cuts += [F.filter(_windows(F.col(form), n, 1, F.lit(n)), alone(n)) for n in lengths for form in ("tnp" if n >= LITERAL else "p")]
    found = (docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
             .withColumns({"t": template_words(F.col("_text")), "n": template_words(F.col("_text"), None), "p": plain_words(F.col("_text")), "first": first_words(F.col("_text"))})
             .select("_key", "t", "p", F.inline(F.array_distinct(F.concat(*cuts))))
             .select("_key", "hash", _around(F.col("t"), F.col("start")).alias("t"), _around(F.col("p"), F.col("start")).alias("p")))
    words = F.transform(F.arrays_zip("t", "p", "item_t", "item_p", "item_m"), lambda x: F.struct(
        ((x["item_p"] != "") & ((x["p"] == x["item_p"]) | (x["t"] == x["item_t"]))).alias("same"), (x["p"] == x["item_p"]).alias("equal"),
        _is_value(x["item_m"]).alias("value"), _is_value(x["item_t"]).alias("slot"), x["p"].alias("p"), x["item_p"].alias("q")))

    def matches(span: Column) -> Column:
        part = F.slice("around", span["first"], span["words"])
        slots = F.filter(part, lambda x: x["slot"])
        pairs = F.array_distinct(F.transform(slots, lambda x: F.struct(x["p"], x["q"])))
        consistent = F.size(pairs) == F.size(F.array_distinct(F.transform(slots, lambda x: x["q"])))
        plain = F.size(F.filter(part, lambda x: x["equal"] & ~x["value"]))
        return F.forall(part, lambda x: x["same"]) & (F.forall(part, lambda x: x["equal"]) | ((plain >= LITERAL) & consistent))

    span = lambda first, length: F.struct(F.lit(first).alias("first"), length.alias("words"))
    spans = F.when(F.col("whole").isNotNull(), F.array(span(BESIDE + 1, F.col("whole")))).otherwise(F.array(*[span(a, F.lit(n)) for a, n in SPANS]))
    return (found.join(own, "hash").select("_key", "_item", words.alias("around"), spans.alias("spans"))
            .withColumn("span", F.get(F.filter("spans", matches), F.lit(0))).where("span is not null")
            .withColumn("changed", F.exists(F.slice("around", F.col("span.first"), F.col("span.words")), lambda x: ~x["equal"]))
            .groupBy("_key", "_item").agg(F.max("span.words").alias("words"), F.min("changed").alias("changed"))
            .withColumnsRenamed({"_key": key, "_item": item}))


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that repeats part of a benchmark item, with that item."""
    return leaked_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
