"""Learning on text: a hashed-term logistic classifier (fit, save, load, score), its
cross-validated tuning, multinomial naive Bayes, LDA topics and word vectors."""

from __future__ import annotations

import math
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import words
from ..operators.ranking import cumulative_before
from ..session import run_dir
from ..tables import read_table


def labelled_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct documents by id (repeated ids are identical copies)."""
    return read_table(spark, data_dir, "labelled_docs").dropDuplicates(["id"])


def training_rows(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("label").isin(0.0, 1.0) & F.col("text").isNotNull())


def scoring_rows(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("label").isNull() & F.col("text").isNotNull())


def classifier_pipeline(num_features: int = 1000, max_iter: int = 10, reg: float = 0.01) -> Pipeline:
    """Lower-case and split on white space, hash term counts, logistic regression."""
    tok = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\s+", gaps=True, toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    lr = LogisticRegression(maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[tok, tf, lr])


def positive_probability(scored: DataFrame) -> DataFrame:
    p1 = vector_to_array("probability")[1]
    return scored.select("id", p1.alias("probability"),
                         F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on labelled texts, save the fitted pipeline, load it back and
    score the unlabelled texts: probability of label 1 and the 0.5-threshold prediction."""
    docs = labelled_docs(spark, data_dir)
    model = classifier_pipeline().fit(training_rows(docs))
    path = os.path.join(run_dir(spark, "text_classifier"), "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    return positive_probability(loaded.transform(scoring_rows(docs)))


def text_classifier_tuned(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 42) -> DataFrame:
    """Three-fold cross-validation over term-space size (100, 1000) and regularisation
    (0.1, 0.01) by area under ROC; one row per grid point, the best one flagged."""
    pipe = classifier_pipeline()
    tf, lr = pipe.getStages()[1], pipe.getStages()[2]
    grid = ParamGridBuilder().addGrid(tf.numFeatures, [100, 1000]).addGrid(lr.regParam, [0.1, 0.01]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=folds, seed=seed, parallelism=4,
                        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"))
    model = cv.fit(training_rows(labelled_docs(spark, data_dir)))
    rows = [(int(pm[tf.numFeatures]), float(pm[lr.regParam]), float(m)) for pm, m in zip(grid, model.avgMetrics)]
    best = max(range(len(rows)), key=lambda i: rows[i][2])
    out = [(a, b, c, i == best) for i, (a, b, c) in enumerate(rows)]
    return spark.createDataFrame(out, "num_features int, reg_param double, avg_auc double, best boolean")


def best_threshold(model: PipelineModel, held_out: DataFrame) -> DataFrame:
    """The ROC curve and F1 of a fitted classifier on texts it never saw, one row per distinct
    probability. The model's own threshold is set to the one with the highest F1, marked ``best``.

    Rows are counted per probability, and the counts below each are a distributed prefix sum."""
    scored = model.transform(held_out).select(vector_to_array("probability")[1].alias("threshold"), "label")
    counts = scored.groupBy("threshold").agg(F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives"))
    below = cumulative_before(counts, "threshold", ["positives", "negatives"])
    total = counts.agg(F.sum("positives").alias("all_positives"), F.sum("negatives").alias("all_negatives"))
    hits, alarms = (F.col(f"all_{c}") - F.col(f"{c}_before") for c in ("positives", "negatives"))
    curve = below.join(F.broadcast(total)).select(  # one row of totals
        "threshold", "positives", "negatives", F.try_divide(hits, F.col("all_positives")).alias("true_positive_rate"),
        F.try_divide(alarms, F.col("all_negatives")).alias("false_positive_rate"), (2 * hits / (hits + alarms + F.col("all_positives"))).alias("f1"))
    best = curve.orderBy(F.col("f1").desc(), "threshold").first()
    if best:
        model.stages[-1].setThreshold(best["threshold"])
    return curve.withColumn("best", F.col("threshold") == F.lit(best["threshold"] if best else None))


def classifier_roc_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which probability the text classifier should say yes: about a fifth of the labelled texts, chosen
    by a hash of their id, is kept from learning and judges every threshold."""
    docs = training_rows(labelled_docs(spark, data_dir)).withColumn("_held_out", F.pmod(F.xxhash64("id"), F.lit(5)) == 0)
    model = classifier_pipeline().fit(docs.where("NOT _held_out"))
    return best_threshold(model, docs.where("_held_out"))


# --- naive Bayes ------------------------------------------------------------------------------

def naive_bayes_scores(train: DataFrame, score: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes as grouped counts and joins.

    Class prior = share of training documents; term probability per class with additive
    smoothing over the training vocabulary; tokens outside the vocabulary are ignored.
    A term never seen with a class has that class's smoothing-only probability, so each
    document's score is: prior + (known tokens) x default + sum of (logp - default) over
    the (class, term) pairs that were seen. Only seen pairs are stored."""
    toks = train.select("label", F.explode(words(F.col("text"), unicode_space=False)).alias("term"))
    vocab = toks.select("term").distinct()
    v = vocab.count()
    # one row per class label: bounded by the number of labels
    classes = (toks.groupBy("label").agg(F.count(F.lit(1)).alias("class_tokens"))
               .join(train.groupBy("label").agg(F.count(F.lit(1)).alias("docs")), "label", "right")
               .collect())
    n_docs = sum(r["docs"] for r in classes)
    default = {r["label"]: _log((smoothing) / ((r["class_tokens"] or 0) + smoothing * v)) for r in classes}
    denom = F.coalesce(*[F.when(F.col("label") == r["label"], F.lit((r["class_tokens"] or 0) + smoothing * v))
                         for r in classes])
    dflt = F.coalesce(*[F.when(F.col("label") == r["label"], F.lit(default[r["label"]])) for r in classes])
    seen = (toks.groupBy("label", "term").agg(F.count(F.lit(1)).alias("n"))
            .select("label", "term", (F.log((F.col("n") + smoothing) / denom) - dflt).alias("gain")))
    doc_toks = score.select("id", F.explode(words(F.col("text"), unicode_space=False)).alias("term"))
    known = doc_toks.join(vocab, "term", "left_semi")
    per_doc = known.groupBy("id").agg(F.count(F.lit(1)).alias("m"))
    gains = known.join(seen, "term").groupBy("id", "label").agg(F.sum("gain").alias("g"))
    cls = F.explode(F.array(*[F.struct(F.lit(r["label"]).alias("label"),
                                       F.lit(_log(r["docs"] / n_docs) if r["docs"] else float("-inf")).alias("prior"),
                                       F.lit(default[r["label"]]).alias("dflt")) for r in classes]))
    base = score.select("id").join(per_doc, "id", "left").select("id", F.coalesce("m", F.lit(0)).alias("m"), cls.alias("c"))
    lp = (base.select("id", "m", "c.*").join(gains, ["id", "label"], "left")
          .select("id", "label", (F.col("prior") + F.col("m") * F.col("dflt") + F.coalesce("g", F.lit(0.0))).alias("lp")))
    wide = lp.groupBy("id").pivot("label", [0.0, 1.0]).agg(F.first("lp"))
    l0, l1 = F.col("`0.0`"), F.col("`1.0`")
    p1 = F.when(l1.isNull(), F.lit(0.0)).when(l0.isNull(), F.lit(1.0)).otherwise(1.0 / (1.0 + F.exp(l0 - l1)))
    return wide.select("id", p1.alias("prob_1"), F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def _log(x: float) -> float:
    return math.log(x)


def naive_bayes_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = labelled_docs(spark, data_dir)
    return naive_bayes_scores(training_rows(docs), scoring_rows(docs))


NAIVE_BAYES_DOCS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (id) * FROM labelled_docs),
tr AS (SELECT * FROM d WHERE label IN (0.0, 1.0) AND text IS NOT NULL),
sc AS (SELECT * FROM d WHERE label IS NULL AND text IS NOT NULL),
tt AS (SELECT label, unnest(list_filter(regexp_split_to_array(lower(text), '\s+'), lambda x: x <> '')) AS term FROM tr),
vocab AS (SELECT DISTINCT term FROM tt),
v AS (SELECT count(*) AS v FROM vocab),
cls AS (SELECT label, count(*) AS docs FROM tr GROUP BY label),
ct AS (SELECT label, count(*) AS class_tokens FROM tt GROUP BY label),
tc AS (SELECT label, term, count(*) AS n FROM tt GROUP BY label, term),
grid AS (
  SELECT cls.label, vocab.term, ln((coalesce(tc.n, 0) + 1.0) / (coalesce(ct.class_tokens, 0) + (SELECT v FROM v))) AS logp
  FROM cls CROSS JOIN vocab LEFT JOIN tc ON tc.label = cls.label AND tc.term = vocab.term
  LEFT JOIN ct ON ct.label = cls.label
),
st AS (SELECT id, unnest(list_filter(regexp_split_to_array(lower(text), '\s+'), lambda x: x <> '')) AS term FROM sc),
ll AS (SELECT st.id, grid.label, sum(logp) AS ll FROM st JOIN grid USING (term) GROUP BY ALL),
lp AS (
  SELECT sc.id, cls.label, ln(cls.docs / (SELECT sum(docs) FROM cls)) + coalesce(ll.ll, 0) AS lp
  FROM sc CROSS JOIN cls LEFT JOIN ll ON ll.id = sc.id AND ll.label = cls.label
),
w AS (SELECT id, max(lp) FILTER (WHERE label = 0.0) AS l0, max(lp) FILTER (WHERE label = 1.0) AS l1 FROM lp GROUP BY id)
SELECT id, 1.0 / (1.0 + exp(l0 - l1)) AS prob_1, CASE WHEN 1.0 / (1.0 + exp(l0 - l1)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM w
"""


# --- topics and word vectors -------------------------------------------------------------------

def file_term_counts(spark: SparkSession, data_dir: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Every text file with a sparse vector of its counts of hashed terms, and ``index, term``: the
    most frequent term of each bucket in use. Vectors have no places for other buckets.

    Counts are summed by file and term first, so a file never gathers its tokens, only at
    most ``buckets`` pairs of numbers."""
    lines = read_table(spark, data_dir, "text_lines", spread=True)
    toks = lines.select("file", F.explode(words(F.col("line"), unicode_space=False)).alias("term"))
    per = toks.groupBy("file", "term").agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int"))
    path = os.path.join(run_dir(spark, "file_terms"), "counts")
    per.write.parquet(path)
    per = spark.read.parquet(path)
    names = (per.groupBy("bucket", "term").agg(F.sum("n").alias("n"))
             .groupBy("bucket").agg(F.max_by("term", F.struct("n", "term")).alias("term"))
             .withColumn("index", F.row_number().over(Window.orderBy("bucket")) - 1))  # at most `buckets` rows
    size = names.count()
    sparse = F.udf(lambda pairs: Vectors.sparse(size, [(p["index"], float(p["n"])) for p in pairs]), VectorUDT())
    counts = (per.groupBy("file", "bucket").agg(F.sum("n").alias("n")).join(names, "bucket")
              .groupBy("file").agg(F.sort_array(F.collect_list(F.struct("index", "n"))).alias("pairs")))
    return counts.select("file", sparse("pairs").alias("features")), names.select("index", "term")


def lda_topics(spark: SparkSession, data_dir: str, k: int = 10, iterations: int = 10, top: int = 3,
               seed: int = 1, buckets: int = 1 << 18) -> DataFrame:
    """Ten topics over the text files as documents. One row per (file, topic): the
    file's weight on the topic and the topic's three top terms. All terms take part, hashed
    to ``buckets``; a bucket is shown by its most frequent term."""
    counts, names = file_term_counts(spark, data_dir, buckets)
    model = LDA(k=k, maxIter=iterations, seed=seed, optimizer="online").fit(counts)
    topics = (model.describeTopics(top).select("topic", F.posexplode("termIndices").alias("pos", "index"))
              .join(names, "index")
              .groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("pos", "term"))).alias("_t"))
              .select("topic", F.col("_t.term").alias("top_terms")))
    mix = (model.transform(counts)
           .select("file", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "weight")))
    return mix.join(F.broadcast(topics), "topic").select("file", F.col("topic").cast("int"), "weight", "top_terms")


def word2vec_synonyms(spark: SparkSession, data_dir: str, word: str = "lorv", size: int = 100, n: int = 5,
                      seed: int = 42) -> DataFrame:
    """Word vectors of size 100 trained on the text lines (lower-cased white-space
    tokens, whole lines) and the ``n`` nearest words to ``word`` by cosine similarity."""
    lines = read_table(spark, data_dir, "text_lines", spread=True).select(words(F.col("line"), unicode_space=False).alias("tokens"))
    w2v = Word2Vec(vectorSize=size, minCount=1, seed=seed, inputCol="tokens", outputCol="vec",
                   numPartitions=spark.sparkContext.defaultParallelism, maxIter=1)
    model = w2v.fit(lines.where(F.size("tokens") > 0))
    syn = model.findSynonyms(word, n)
    return ranked_synonyms(syn, word)


def ranked_synonyms(syn: DataFrame, word: str) -> DataFrame:
    """Rank the (at most n) synonyms found; a window over n rows."""
    w = Window.orderBy(F.col("similarity").desc(), F.col("word"))
    return syn.select(F.lit(word).alias("query"), F.row_number().over(w).cast("int").alias("rank"), "word",
                      "similarity")
