"""Parsers for line-oriented input files, as column expressions (JVM-side regexes).

Each ``parse_*`` keeps the valid lines and returns typed columns; the matching
``*_rejects`` gives the rest with a reason, for quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# class name, blanks (spaces or tabs), integer score; surrounding blanks allowed.
SCORE_LINE = r"^\s*(\S+)[ \t]+(-?[0-9]+)\s*$"
CLASS_NUMBER = r"^(?i)class([0-9]+)$"
# two integers separated by white space
EDGE_LINE = r"^\s*(-?[0-9]+)\s+(-?[0-9]+)\s*$"
RATING_LINE = r"^([0-9]+)::([0-9]+)::([0-9]+(?:\.[0-9]+)?)::([0-9]+)$"


def parse_scores(lines: DataFrame, col: str = "line", lower_class: bool = True) -> DataFrame:
    """Valid score lines as ``(class string, score int)``; scores compare as numbers."""
    cls = F.regexp_extract(F.col(col), SCORE_LINE, 1)
    score = F.regexp_extract(F.col(col), SCORE_LINE, 2).try_cast("int")
    ok = F.col(col).rlike(SCORE_LINE)
    out = lines.where(ok).select((F.lower(cls) if lower_class else cls).alias("class"), score.alias("score"))
    return out.where(F.col("score").isNotNull())


def class_number(cls: Column) -> Column:
    """The integer after ``class`` (any case), or null."""
    return F.when(cls.rlike(CLASS_NUMBER), F.regexp_extract(cls, CLASS_NUMBER, 1).try_cast("int"))


def parse_tags(lines: DataFrame, col: str = "line") -> DataFrame:
    """Consumer tag lines ``cons_no,org_no,tag_code``: fields trimmed, tag upper-cased;
    valid lines have exactly three fields and a non-empty tag. Adds ``reason``
    (null when valid)."""
    parts = F.split(F.col(col), ",", -1)
    n = F.size(parts)
    tag = F.upper(F.trim(F.get(parts, 2)))
    reason = (F.when(n != 3, F.lit("field_count"))
              .when(F.coalesce(tag, F.lit("")) == "", F.lit("empty_tag")))
    return lines.select(col,
                        F.trim(F.get(parts, 0)).alias("cons_no"),
                        F.trim(F.get(parts, 1)).alias("org_no"),
                        tag.alias("tag_code"), reason.alias("reason"))


def parse_edges(lines: DataFrame, col: str = "line") -> DataFrame:
    """Directed edges ``(src, dst)`` from an edge-list file; comment lines (``#``),
    empty lines and lines that are not two integers are skipped."""
    keep = lines.where(~F.trim(F.col(col)).startswith("#") & F.col(col).rlike(EDGE_LINE))
    return keep.select(
        F.regexp_extract(F.col(col), EDGE_LINE, 1).try_cast("bigint").alias("src"),
        F.regexp_extract(F.col(col), EDGE_LINE, 2).try_cast("bigint").alias("dst"),
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def libsvm_entries(lines: DataFrame, col: str = "line") -> DataFrame:
    """``label index:value ...`` lines as ``(label double, indices array<int>, values array<double>)``
    with 0-based indices."""
    toks = F.split(F.trim(F.col(col)), r"\s+")
    feats = F.filter(F.slice(toks, 2, F.size(toks)), lambda t: t.contains(":"))
    return lines.where(F.trim(F.col(col)) != "").select(
        F.get(toks, 0).cast("double").alias("label"),
        F.transform(feats, lambda t: (F.split(t, ":").getItem(0).cast("int") - 1)).alias("indices"),
        F.transform(feats, lambda t: F.split(t, ":").getItem(1).cast("double")).alias("values"),
    )


def libsvm_vectors(lines: DataFrame, dim: int, col: str = "line") -> DataFrame:
    """``(label, features)`` with ``features`` an ML vector of size ``dim``. Indices ascend, as the format asks."""
    from pyspark.ml.functions import array_to_vector
    ent = libsvm_entries(lines, col).withColumn("indices", F.filter("indices", lambda i: i < dim))

    def with_gap(i, n):  # the zeros since the index before, then the value
        before = F.when(n > 0, F.get("indices", n - 1)).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(0.0), i - before - 1), F.array(F.get("values", n)))

    last = F.when(F.size("indices") > 0, F.get("indices", F.size("indices") - 1)).otherwise(-1)
    dense = F.concat(F.flatten(F.transform("indices", with_gap)), F.array_repeat(F.lit(0.0), F.lit(dim - 1) - last))
    return ent.select("label", array_to_vector(dense).alias("features"))


def parse_ratings(lines: DataFrame, col: str = "line") -> DataFrame:
    """``user::item::rating::seconds`` with a numeric rating; other lines skipped."""
    def g(i):
        return F.regexp_extract(F.col(col), RATING_LINE, i)

    return (lines.where(F.col(col).rlike(RATING_LINE))
            .select(g(1).cast("bigint").alias("user"), g(2).cast("bigint").alias("item"),
                    g(3).cast("double").alias("rating"), g(4).cast("bigint").alias("seconds")))
