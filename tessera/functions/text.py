"""Tokenisers as column expressions (Java regexes evaluated in generated code).

``split_on(line, " ")`` follows a literal delimiter; ``words(line)`` splits on runs of
Unicode white space; ``normalised_words`` also lower-cases (full Unicode) and strips
leading and trailing punctuation (Unicode category P).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UNICODE_SPACE = r"(?U)\s+"
ASCII_SPACE = r"\s+"
EDGE_PUNCTUATION = r"^\p{P}+|\p{P}+$"


def split_on(line: Column, delimiter: str = " ", keep_empty: bool = False) -> Column:
    """Tokens between literal ``delimiter`` characters.

    ``keep_empty=False`` drops empty tokens. ``keep_empty=True`` follows the JVM
    ``String.split`` convention: trailing empty tokens are removed, so an empty line
    gives one empty token and a delimiter-only line none."""
    parts = F.split(line, re.escape(delimiter), -1)
    if not keep_empty:
        return F.filter(parts, lambda t: t != "")
    trimmed = F.regexp_replace(line, f"(?:{re.escape(delimiter)})+$", "")
    return F.when(line == "", F.array(F.lit(""))).otherwise(
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, re.escape(delimiter), -1)))


def words(line: Column, lower: bool = True, unicode_space: bool = True) -> Column:
    """Non-empty tokens of ``line`` split on runs of white space."""
    text = F.lower(line) if lower else line
    return F.filter(F.split(text, UNICODE_SPACE if unicode_space else ASCII_SPACE, -1), lambda t: t != "")


def normalised_words(line: Column) -> Column:
    """Lower-cased tokens with leading/trailing punctuation removed; empty ones dropped."""
    toks = F.split(F.lower(line), UNICODE_SPACE, -1)
    stripped = F.transform(toks, lambda t: F.regexp_replace(t, EDGE_PUNCTUATION, ""))
    return F.filter(stripped, lambda t: t != "")


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs joined by one space (none for fewer than two tokens).

    The token array is zipped with itself shifted by one, so each row's tokens are
    computed a fixed number of times (indexing into ``tokens`` inside a lambda would
    re-evaluate the expression per element)."""
    n = F.size(tokens)
    left = F.slice(tokens, 1, F.greatest(n - 1, F.lit(0)))
    right = F.slice(tokens, 2, F.greatest(n - 1, F.lit(0)))
    zipped = F.arrays_zip(left.alias("a"), right.alias("b"))
    return F.transform(zipped, lambda p: F.concat(p["a"], F.lit(" "), p["b"]))
