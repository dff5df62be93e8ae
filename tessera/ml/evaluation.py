"""Evaluation and statistics on the shared tables: multiclass, regression, multilabel
and ranking metrics, correlation, a Kolmogorov-Smirnov test and kernel density."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import RankingEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, KolmogorovSmirnovTest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lines import parse_ratings
from ..plans.relational import views
from ..tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    views(spark, data_dir)
    return spark.table(name)


def multiclass_metrics(spark, data_dir):
    """Taking a document's quality as the label and its toxicity as the prediction:
    accuracy, then precision, recall and F1 per class, from one grouped confusion count."""
    lab = _t(spark, data_dir, "labels").select(F.col("quality").alias("y"), F.col("toxic").alias("p")).dropna()
    conf = lab.groupBy("y", "p").agg(F.count(F.lit(1)).alias("n")).persist()
    total = conf.agg(F.sum("n")).collect()[0][0] or 0
    correct = conf.where(F.col("y") == F.col("p")).agg(F.sum("n")).collect()[0][0] or 0
    classes = conf.select(F.col("y").alias("c")).union(conf.select("p")).distinct()
    tp = conf.where(F.col("y") == F.col("p")).select(F.col("y").alias("c"), F.col("n").alias("tp"))
    pred = conf.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("predicted"))
    act = conf.groupBy(F.col("y").alias("c")).agg(F.sum("n").alias("actual"))
    per = classes.join(tp, "c", "left").join(pred, "c", "left").join(act, "c", "left").fillna(0)
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.when(F.col("actual") > 0, F.col("tp") / F.col("actual")).otherwise(F.lit(0.0))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return per.select(F.col("c").cast("int").alias("class"), precision.alias("precision"), recall.alias("recall"),
                      f1.alias("f1"), F.lit(correct / total if total else None).cast("double").alias("accuracy"))


MULTICLASS_METRICS_SQL = """
WITH l AS (SELECT quality AS y, toxic AS p FROM labels WHERE quality IS NOT NULL AND toxic IS NOT NULL),
c AS (SELECT y AS c FROM l UNION SELECT p FROM l),
s AS (SELECT c.c, count(*) FILTER (WHERE l.y = c.c AND l.p = c.c) AS tp, count(*) FILTER (WHERE l.p = c.c) AS pr,
             count(*) FILTER (WHERE l.y = c.c) AS ac FROM c, l GROUP BY c.c)
SELECT c::INTEGER AS class, CASE WHEN pr > 0 THEN tp / pr ELSE 0.0 END AS precision,
       CASE WHEN ac > 0 THEN tp / ac ELSE 0.0 END AS recall,
       CASE WHEN tp > 0 THEN 2 * (tp / pr) * (tp / ac) / ((tp / pr) + (tp / ac)) ELSE 0.0 END AS f1,
       (SELECT avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) FROM l) AS accuracy
FROM s
"""


def regression_metrics(spark, data_dir):
    """RMSE, MSE, R2 and MAE of a simple price model (quantity times the average unit
    price) against line prices, as one aggregate."""
    li = _t(spark, data_dir, "lineitem").select("l_quantity", "l_extendedprice").dropna().where("l_quantity > 0")
    unit = li.agg(F.avg(F.col("l_extendedprice") / F.col("l_quantity"))).collect()[0][0]
    p = li.select(F.col("l_extendedprice").alias("y"), (F.col("l_quantity") * F.lit(unit)).alias("p"))
    m = p.agg(F.avg((F.col("p") - F.col("y")) ** 2).alias("mse"), F.avg(F.abs(F.col("p") - F.col("y"))).alias("mae"),
              F.sum((F.col("p") - F.col("y")) ** 2).alias("sse"), F.var_pop("y").alias("vy"), F.count(F.lit(1)).alias("n"))
    return m.select(F.sqrt("mse").alias("rmse"), "mse", (1 - F.col("sse") / (F.col("vy") * F.col("n"))).alias("r2"),
                    "mae")


REGRESSION_METRICS_SQL = """
WITH li AS (SELECT l_quantity, l_extendedprice FROM lineitem WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL
            AND l_quantity > 0),
u AS (SELECT avg(l_extendedprice / l_quantity) AS unit FROM li),
p AS (SELECT l_extendedprice AS y, l_quantity * unit AS p FROM li, u)
SELECT sqrt(avg((p - y) * (p - y))) AS rmse, avg((p - y) * (p - y)) AS mse,
       1 - sum((p - y) * (p - y)) / (var_pop(y) * count(*)) AS r2, avg(abs(p - y)) AS mae
FROM p
"""


def multilabel_metrics(spark, data_dir):
    """Each user's set of event types in the first half of the period, taken as a
    prediction of the set in the second half: precision, recall and Hamming loss."""
    e = _t(spark, data_dir, "events")
    mid = e.agg(F.min("ts"), F.max("ts")).collect()[0]
    cut = mid[0] + (mid[1] - mid[0]) / 2
    first = e.where(F.col("ts") < F.lit(cut)).groupBy("user_id").agg(F.array_sort(F.collect_set("event_type")).alias("p"))
    second = e.where(F.col("ts") >= F.lit(cut)).groupBy("user_id").agg(F.array_sort(F.collect_set("event_type")).alias("y"))
    labels = e.select("event_type").distinct().count()
    j = first.join(second, "user_id")
    inter = F.size(F.array_intersect("p", "y"))
    union = F.size(F.array_union("p", "y"))
    return j.agg(F.avg(inter / F.size("p")).alias("precision"), F.avg(inter / F.size("y")).alias("recall"),
                 F.avg((union - inter) / F.lit(labels)).alias("hamming_loss"), F.count(F.lit(1)).alias("users"))


def ranking_metrics(spark, data_dir, k: int = 5):
    """Each user's items in most-recent-first order (by the latest rating of each) taken as a ranking, judged against
    the items the user rated 4 or more: precision at 5, NDCG at 5 and MAP."""
    r = (parse_ratings(read_table(spark, data_dir, "rating_lines")).groupBy("user", "item")
         .agg(F.max(F.struct("seconds", "rating")).alias("_m")).select("user", "item", "_m.*"))
    per = r.groupBy("user").agg(
        F.transform(F.sort_array(F.collect_list(F.struct(-F.col("seconds"), F.col("item"))), True),
                    lambda x: x["item"].cast("double")).alias("prediction"),
        F.collect_set(F.when(F.col("rating") >= 4, F.col("item").cast("double"))).alias("label"))
    out = {}
    for name, metric, extra in [("precision_at_5", "precisionAtK", {"k": k}), ("ndcg_at_5", "ndcgAtK", {"k": k}),
                                ("map", "meanAveragePrecision", {})]:
        ev = RankingEvaluator(metricName=metric, predictionCol="prediction", labelCol="label", **extra)
        out[name] = float(ev.evaluate(per))
    return spark.createDataFrame([tuple(out.values())], ", ".join(f"{n} double" for n in out))


def correlation(spark, data_dir):
    """Pearson and Spearman correlation between line quantity and price."""
    li = _t(spark, data_dir, "lineitem").select("l_quantity", "l_extendedprice").dropna()
    v = VectorAssembler(inputCols=["l_quantity", "l_extendedprice"], outputCol="v").transform(li)
    pearson = Correlation.corr(v, "v", "pearson").collect()[0][0].toArray()[0, 1]
    spearman = Correlation.corr(v, "v", "spearman").collect()[0][0].toArray()[0, 1]
    return spark.createDataFrame([(float(pearson), float(spearman))], "pearson double, spearman double")


CORRELATION_PEARSON_SQL = """
SELECT corr(l_quantity, l_extendedprice) FROM lineitem WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL
"""


def ks_test(spark, data_dir):
    """One-sample Kolmogorov-Smirnov test of event values against a normal distribution
    with their own mean and deviation."""
    e = _t(spark, data_dir, "events").select(F.col("value").cast("double")).dropna()
    mu, sd = e.agg(F.avg("value"), F.stddev_samp("value")).collect()[0]
    r = KolmogorovSmirnovTest.test(e, "value", "norm", float(mu), float(sd)).collect()[0]
    return spark.createDataFrame([(float(r["statistic"]), float(r["pValue"]))], "statistic double, p_value double")


def kernel_density(spark, data_dir, points=(0.0, 50.0, 100.0, 200.0), bandwidth: float = 10.0):
    """Gaussian kernel density of event values at a few points: the points are a literal
    list, and each density is an average over all values."""
    e = _t(spark, data_dir, "events").select(F.col("value").cast("double")).dropna()
    c = 1.0 / (bandwidth * math.sqrt(2 * math.pi))
    aggs = [F.avg(F.exp(-0.5 * ((F.col("value") - F.lit(p)) / bandwidth) ** 2) * c).alias(f"d{i}")
            for i, p in enumerate(points)]
    row = e.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(float(p)).alias("point"), F.col(f"d{i}").alias("density"))
                               for i, p in enumerate(points)]))
    return row.select(stack.alias("s")).select("s.point", "s.density")


KERNEL_DENSITY_SQL = """
SELECT p.point, avg(exp(-0.5 * power((value - p.point) / 10.0, 2)) / (10.0 * sqrt(2 * pi()))) AS density
FROM events, (VALUES (0.0), (50.0), (100.0), (200.0)) p(point) WHERE value IS NOT NULL GROUP BY p.point
"""
