"""Evaluation of binary scores: area under ROC (ties counted half) and the threshold
with the best F1, from per-score counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import cumulative_before


def binary_metrics(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: ``auc``, ``best_threshold`` (predict 1 when score >= t; the smallest t on
    ties) and ``best_f1``.

    Rows are reduced to one row per distinct score with its positive and negative
    counts; running totals below each score come from a distributed prefix sum."""
    per = (scored.groupBy(F.col(score).alias("s"))
           .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")))
    tot = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).collect()[0]
    p_all, n_all = int(tot["P"] or 0), int(tot["N"] or 0)
    cum = cumulative_before(per, "s", ["pos", "neg"])
    tp = F.lit(p_all) - F.col("pos_before")
    fp = F.lit(n_all) - F.col("neg_before")
    f1 = F.when(tp > 0, 2 * tp / (2 * tp + fp + (F.lit(p_all) - tp))).otherwise(F.lit(0.0))
    auc_part = F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))
    denom = float(p_all) * float(n_all)
    auc = cum.agg((F.sum(auc_part) / F.lit(denom) if denom else F.lit(None).cast("double")).alias("auc"))
    best = cum.select(F.col("s").alias("best_threshold"), f1.alias("best_f1")) \
        .orderBy(F.col("best_f1").desc(), F.col("best_threshold").asc()).limit(1)
    # two one-row results side by side
    both = auc.unionByName(best, allowMissingColumns=True)
    return both.agg(F.max("auc").alias("auc"), F.max("best_threshold").alias("best_threshold"),
                    F.max("best_f1").alias("best_f1"))
