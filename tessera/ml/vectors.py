"""Learning on sparse labelled vectors (``label index:value`` lines): tree models,
multinomial logistic regression, k-means (save, load, score), PCA and per-dimension
statistics, plus k-means updated batch by batch on a stream."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lines import libsvm_entries, libsvm_vectors
from ..operators.rowid import add_row_id
from ..session import run_dir
from ..sources import kv
from ..streaming import common
from ..tables import read_table

DIM = 120


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "libsvm_lines")


def vectors(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    return libsvm_vectors(_lines(spark, data_dir), dim)


# --- trees ---------------------------------------------------------------------------------

def read_libsvm_file(spark: SparkSession, lines: DataFrame, folder: str, dim: int = DIM) -> DataFrame:
    """Write the lines as a LIBSVM text file and read it with Spark's LIBSVM reader."""
    lines.select("line").write.mode("overwrite").text(folder)
    return spark.read.format("libsvm").option("numFeatures", str(dim)).load(folder)


def hash_split(df: DataFrame, test_fraction: float = 0.3, seed: int = 13) -> tuple[DataFrame, DataFrame]:
    """Repeatable split by a seeded hash of each row's label and features."""
    h = F.pmod(F.xxhash64(F.lit(seed), "label", vector_to_array("features")), F.lit(1000)) / F.lit(1000.0)
    marked = df.withColumn("_u", h)
    return (marked.where(F.col("_u") >= test_fraction).drop("_u"), marked.where(F.col("_u") < test_fraction).drop("_u"))


def tree_classifiers(spark: SparkSession, data_dir: str, seed: int = 13) -> DataFrame:
    """Decision tree, random forest (10 trees) and boosted trees (10 rounds, labels 0 and
    1 only) on the LIBSVM lines; label and category indexers are fitted on the training
    70% (unseen labels kept) and each model is scored on its held-out rows."""
    data = read_libsvm_file(spark, _lines(spark, data_dir), os.path.join(run_dir(spark, "tree_classifiers"), "libsvm"))
    train, test = hash_split(data, 0.3, seed)
    train, test = train.persist(), test.persist()
    results = []
    specs = [("tree", DecisionTreeClassifier(seed=seed), None),
             ("forest", RandomForestClassifier(numTrees=10, seed=seed), None),
             ("boosted", GBTClassifier(maxIter=10, seed=seed), [0.0, 1.0])]
    for name, est, only in specs:
        tr, te = train, test
        if only is not None:
            tr, te = tr.where(F.col("label").isin(*only)), te.where(F.col("label").isin(*only))
        labels = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep", stringOrderType="alphabetAsc").fit(tr)
        cats = VectorIndexer(inputCol="features", outputCol="x", maxCategories=4, handleInvalid="keep").fit(tr)
        model = est.setLabelCol("y").setFeaturesCol("x").fit(cats.transform(labels.transform(tr)))
        scored = model.transform(cats.transform(labels.transform(te)))
        acc = scored.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("a"))
        results.append(acc.select(F.lit(name).alias("model"), F.col("n").alias("test_rows"),
                                  F.coalesce("a", F.lit(0.0)).alias("accuracy")))
    out = results[0].unionByName(results[1]).unionByName(results[2])
    return out.withColumn("test_error", 1.0 - F.col("accuracy"))


# --- logistic regression -------------------------------------------------------------------

def logistic_regression_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial elastic-net logistic regression (10 iterations, regularisation 0.3,
    mixing 0.8) on all lines: non-zero coefficients per (class, feature 1..120) and the
    intercepts as feature 0. The coefficient table is bounded by classes x features."""
    data = vectors(spark, data_dir)
    model = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, family="multinomial").fit(data)
    coef = model.coefficientMatrix.toArray()
    rows = []
    for c in range(coef.shape[0]):
        rows.append((c, 0, float(model.interceptVector[c])))
        for j in np.nonzero(coef[c])[0]:
            rows.append((c, int(j) + 1, float(coef[c, j])))
    return spark.createDataFrame(rows, "class_label int, feature int, coefficient double")


# --- k-means ---------------------------------------------------------------------------------

def distance_to(features: str, centres: list[list[float]], cluster: str) -> F.Column:
    """Euclidean distance from each row's features to the centre of its cluster."""
    arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    centre = F.element_at(arr, F.col(cluster) + 1)
    return F.sqrt(F.aggregate(F.zip_with(vector_to_array(features), centre, lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))


def kmeans_vectors(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1, rounds: int = 20) -> DataFrame:
    """K-means (k=2, seed 1, at most 20 rounds) on the vectors; the model is saved, loaded
    and used to score every line: cluster and distance to its centre."""
    lines = _lines(spark, data_dir).select("line", F.col("_metadata.file_path").alias("_f"),
                                           F.col("_metadata.row_index").alias("_r"))
    numbered = add_row_id(lines, [F.col("_f"), F.col("_r")], name="line_no")
    data = _numbered_features(numbered, DIM).persist()
    model = KMeans(k=k, seed=seed, maxIter=rounds, featuresCol="features").fit(data)
    path = os.path.join(run_dir(spark, "kmeans_vectors"), "model")
    model.write().overwrite().save(path)
    loaded = KMeansModel.load(path)
    centres = [list(map(float, c)) for c in loaded.clusterCenters()]
    scored = loaded.transform(data)
    return scored.select("line_no", F.col("prediction").cast("int").alias("cluster"),
                         distance_to("features", centres, "prediction").alias("distance"))


def _numbered_features(numbered: DataFrame, dim: int) -> DataFrame:
    """``(line_no, features)`` for every numbered line; a line without features (or
    empty) is the zero vector."""
    toks = F.split(F.trim(F.col("line")), r"\s+")
    feats = F.filter(F.slice(toks, 2, F.size(toks)), lambda t: t.contains(":"))
    entries = F.map_from_arrays(F.transform(feats, lambda t: F.split(t, ":").getItem(0).cast("int") - 1),
                                F.transform(feats, lambda t: F.split(t, ":").getItem(1).cast("double")))
    dense = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), lambda i: F.coalesce(F.element_at(entries, i), F.lit(0.0)))
    return numbered.select("line_no", array_to_vector(dense).alias("features"))


# --- PCA and statistics -----------------------------------------------------------------------

def pca_vectors(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` principal components of the sample covariance (computed distributed as a
    Gramian); each component's sign makes its largest-magnitude loading positive."""
    model = PCA(k=k, inputCol="features", outputCol="pc").fit(vectors(spark, data_dir))
    pc = model.pc.toArray()
    rows = []
    for j in range(k):
        col = pc[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            col = -col
        rows.append((j + 1, float(model.explainedVariance[j]), [float(x) for x in col]))
    return spark.createDataFrame(rows, "component int, explained_variance double, loadings array<double>")


def vector_statistics(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    """Per dimension 1..dim: mean, sample variance, non-zero count, min and max, absent
    entries counting as 0. Works on the sparse entries (one row per stored value), so
    the cost follows the stored values, not lines x dimensions."""
    ent = libsvm_entries(_lines(spark, data_dir))
    n = ent.count()
    vals = ent.select(F.explode(F.arrays_zip("indices", "values")).alias("e")).select(
        (F.col("e.indices") + 1).alias("dimension"), F.col("e.values").alias("v"))
    agg = vals.groupBy("dimension").agg(F.avg("v").alias("m"), F.var_pop("v").alias("var"),
                                        F.count_if(F.col("v") != 0).alias("nnz"), F.count(F.lit(1)).alias("cnt"),
                                        F.min("v").alias("mn"), F.max("v").alias("mx"))
    dims = spark.range(1, dim + 1).select(F.col("id").cast("int").alias("dimension"))
    j = dims.join(agg, "dimension", "left")
    m, stored, cnt = F.coalesce("m", F.lit(0.0)), F.coalesce("var", F.lit(0.0)), F.coalesce("cnt", F.lit(0))
    mean = m * cnt / F.lit(n)
    # Squared deviations within the stored values, and between them and the absent zeros.
    var = F.when(F.lit(n) > 1, (stored * cnt + m * m * cnt * (F.lit(n) - cnt) / F.lit(n)) / F.lit(n - 1))
    has_zero = cnt < F.lit(n)
    mn = F.when(has_zero, F.least(F.coalesce("mn", F.lit(0.0)), F.lit(0.0))).otherwise(F.col("mn"))
    mx = F.when(has_zero, F.greatest(F.coalesce("mx", F.lit(0.0)), F.lit(0.0))).otherwise(F.col("mx"))
    return j.select("dimension", mean.alias("mean"), var.alias("variance"),
                    F.coalesce("nnz", F.lit(0)).cast("long").alias("nonzeros"), mn.alias("min"), mx.alias("max"))


VECTOR_STATISTICS_SQL = r"""
WITH l AS (SELECT row_number() OVER () AS rid, string_split_regex(trim(line), '\s+') AS t FROM libsvm_lines WHERE trim(line) <> ''),
e AS (SELECT rid, CAST(split_part(x, ':', 1) AS INTEGER) AS dimension, CAST(split_part(x, ':', 2) AS DOUBLE) AS v
      FROM (SELECT rid, unnest(t[2:]) AS x FROM l) WHERE contains(x, ':')),
dense AS (
  SELECT l.rid, d.dimension, coalesce(e.v, 0.0) AS v
  FROM l CROSS JOIN range(1, 121) d(dimension) LEFT JOIN e ON e.rid = l.rid AND e.dimension = d.dimension
)
SELECT dimension::INTEGER AS dimension, avg(v) AS mean, var_samp(v) AS variance,
       count(*) FILTER (WHERE v <> 0)::BIGINT AS nonzeros, min(v) AS min, max(v) AS max
FROM dense GROUP BY dimension
"""


# --- streaming k-means --------------------------------------------------------------------------

def update_centres(batch: DataFrame, centres: np.ndarray | None, weights: np.ndarray | None, k: int,
                   decay: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """One streaming k-means step: assign the batch's points to the nearest centre,
    aggregate per centre (a grouped sum; k rows come back) and blend with the decayed
    old centres: c' = (c * w * decay + sum) / (w * decay + m), w' = w * decay + m."""
    dim = DIM
    if centres is None:
        rng = np.random.default_rng(seed)
        centres, weights = rng.normal(size=(k, dim)), np.zeros(k)
    arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    feats = vector_to_array("features")
    dists = F.transform(arr, lambda c: F.aggregate(F.zip_with(feats, c, lambda a, b: (a - b) * (a - b)),
                                                  F.lit(0.0), lambda acc, x: acc + x))
    nearest = F.array_position(dists, F.array_min(dists)) - 1
    sums = (batch.select(nearest.alias("cluster"), feats.alias("f"))
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("m"),
                                    F.array(*[F.sum(F.col("f")[i]) for i in range(dim)]).alias("s")).collect())
    new_c, new_w = centres.copy(), weights * decay
    for r in sums:
        c, m, s = int(r["cluster"]), float(r["m"]), np.array(r["s"], dtype=float)
        new_c[c] = (centres[c] * weights[c] * decay + s) / (weights[c] * decay + m)
        new_w[c] = weights[c] * decay + m
    return new_c, new_w


def run_stream_kmeans(lines: DataFrame, work: str, k: int = 2, decay: float = 0.9, seed: int = 1) -> DataFrame:
    """Two centres updated batch by batch with ``decay`` as vectors stream in. The
    centres after each batch are written under the batch id (k rows), so a replayed
    batch starts from the centres of the batch before it."""
    spark = lines.sparkSession
    store = os.path.join(work, "centres")

    def step(batch: DataFrame, batch_id: int) -> None:
        prev = None
        if kv.has_data(spark, store):
            prev = (kv.read_all(spark, store).where(F.col("batch_id") < batch_id)
                    .orderBy(F.col("batch_id").desc()).limit(k).collect())
        if prev:
            prev = sorted(prev, key=lambda r: r["cluster"])
            c = np.array([r["centre"] for r in prev], dtype=float)
            w = np.array([r["weight"] for r in prev], dtype=float)
        else:
            c = w = None
        data = _numbered_features(batch.withColumn("line_no", F.lit(0)), DIM)
        c, w = update_centres(data, c, w, k, decay, seed)
        rows = [(i, float(w[i]), [float(x) for x in c[i]], batch_id) for i in range(k)]
        kv.write_batch(spark.createDataFrame(rows, "cluster int, weight double, centre array<double>, batch long")
                       .drop("batch"), store, batch_id)

    common.run(lines, os.path.join(work, "checkpoint"), "append", step)
    return kv.read_all(spark, store).select(F.col("batch_id").cast("long"), "cluster", "weight", "centre")


def stream_kmeans_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = common.table_stream(spark, data_dir, "libsvm_lines")
    return run_stream_kmeans(lines, run_dir(spark, "stream_kmeans_vectors"))
