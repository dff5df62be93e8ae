"""Feature engineering on the shared tables with pyspark.ml transformers: tokenising,
hashing and counting terms, indexing labels and categories, stop words, n-grams, IDF,
feature hashing, one-hot encoding, assembling and slicing vectors, imputing,
thresholds and buckets, quantile bins, scaling, normalising, polynomial and
interaction terms, cosine transforms, formulas and SQL stages, chi-square selection
and a truncated SVD."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (DCT, IDF, Binarizer, Bucketizer, ElementwiseProduct, FeatureHasher,
                                HashingTF, Imputer, IndexToString, Interaction, MaxAbsScaler, MinMaxScaler, NGram,
                                Normalizer, OneHotEncoder, PolynomialExpansion, QuantileDiscretizer, RegexTokenizer,
                                RFormula, SQLTransformer, StandardScaler, StopWordsRemover, StringIndexer, Tokenizer,
                                UnivariateFeatureSelector, VectorAssembler, VectorIndexer, VectorSlicer)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.relational import views

EMBEDDING_LENGTH = 64


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    views(spark, data_dir)
    return spark.table(name)


def _docs(spark, data_dir):
    return _t(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def tokenize(spark, data_dir):
    """Lower-case white-space tokens (Tokenizer) and word tokens (RegexTokenizer on
    non-word runs) of each document."""
    d = _docs(spark, data_dir)
    t = Tokenizer(inputCol="text", outputCol="ws").transform(d)
    t = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\W+", gaps=True).transform(t)
    return t.select("doc_id", "ws", "words")


def _sparse(vector: str) -> list:
    """A sparse vector column as ``indices`` and ``values``."""
    return [F.unwrap_udt(vector)[part].alias(part) for part in ("indices", "values")]


def hashing_tf(spark, data_dir, features: int = 1000):
    """Hashed term counts of each document: the buckets in use and how many terms each holds."""
    d = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", gaps=True).transform(_docs(spark, data_dir))
    return HashingTF(inputCol="words", outputCol="tf", numFeatures=features).transform(d).select("doc_id", *_sparse("tf"))


def label_index(spark, data_dir):
    """Languages indexed by frequency (ties alphabetical) and mapped back to labels."""
    d = _t(spark, data_dir, "documents").select("doc_id", "lang").where(F.col("lang").isNotNull())
    model = StringIndexer(inputCol="lang", outputCol="lang_index").fit(d)
    back = IndexToString(inputCol="lang_index", outputCol="lang_back", labels=model.labels).transform(model.transform(d))
    return back.select("doc_id", "lang", F.col("lang_index").cast("int").alias("lang_index"), "lang_back")


LABEL_INDEX_SQL = """
WITH f AS (SELECT lang, row_number() OVER (ORDER BY count(*) DESC, lang) - 1 AS idx FROM documents
           WHERE lang IS NOT NULL GROUP BY lang)
SELECT doc_id, lang, idx::INTEGER AS lang_index, lang AS lang_back FROM documents JOIN f USING (lang)
"""


def vector_index(spark, data_dir, max_categories: int = 4):
    """Which line-item features have at most four distinct values (treated as
    categories) and how many values each has."""
    li = _t(spark, data_dir, "lineitem")
    cols = ["l_quantity", "l_discount", "l_tax", "l_linenumber"]
    v = VectorAssembler(inputCols=cols, outputCol="f", handleInvalid="skip").transform(li)
    model = VectorIndexer(inputCol="f", outputCol="x", maxCategories=max_categories).fit(v)
    cats = model.categoryMaps
    rows = [(c, i in cats, len(cats.get(i, {}))) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "feature string, categorical boolean, categories int")


def remove_stop_words(spark, data_dir):
    """The tokens of each document without English stop words."""
    d = Tokenizer(inputCol="text", outputCol="words").transform(_docs(spark, data_dir))
    return StopWordsRemover(inputCol="words", outputCol="kept").transform(d).select("doc_id", "kept")


def ngrams(spark, data_dir, n: int = 2, k: int = 10):
    """The ten most frequent word pairs (NGram) over all documents."""
    d = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", gaps=True).transform(_docs(spark, data_dir))
    g = NGram(n=n, inputCol="words", outputCol="grams").transform(d)
    counts = g.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), "gram").limit(k)


NGRAMS_SQL = r"""
WITH t AS (SELECT list_filter(regexp_split_to_array(lower(coalesce(text, '')), '\s+'), lambda x: x <> '') AS w FROM documents),
g AS (SELECT w[i] || ' ' || w[i + 1] AS gram FROM t, range(1, len(w)) r(i))
SELECT gram, count(*) AS count FROM g GROUP BY gram ORDER BY count DESC, gram LIMIT 10
"""


TERM_PARTS = 8  # a power of two: groups of documents that a term's rows are dealt to, so that a common term is spread over tasks


def count_vectorize(spark, data_dir, min_df: int = 2):
    """How often each document has each term that at least two documents have. The counts stay
    in rows, so the vocabulary has no limit.

    Terms are counted within each text first. Their rows are then moved only once: they are dealt by
    term, and the vocabulary comes to them."""
    d = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", gaps=True).transform(_docs(spark, data_dir))
    d = d.select("doc_id", F.sort_array("words").alias("words"))
    first = F.transform("words", lambda word, i: F.when((i == 0) | (word != F.get("words", i - 1)), i))
    d = d.select("doc_id", "words", F.array_compact(first).alias("starts"))
    ends = F.concat(F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1))), F.array(F.size("words")))
    runs = F.transform(F.arrays_zip("starts", ends.alias("ends")), lambda r: F.struct(F.get("words", r["starts"]).alias("term"), (r["ends"] - r["starts"]).cast("long").alias("count")))
    found = d.where(F.size("words") > 0).select("doc_id", F.hash("doc_id").bitwiseAND(TERM_PARTS - 1).alias("part"), F.inline(runs)).where(F.col("term").isNotNull())
    counts = found.repartition("term", "part").groupBy("term", "part", "doc_id").agg(F.sum("count").alias("count"))
    # count_if reads the counts, so that both uses of the dealt rows are the same and Spark moves them once
    vocabulary = counts.groupBy("term").agg(F.count_if(F.col("count") > 0).alias("docs")).where(F.col("docs") >= min_df)
    known = vocabulary.select("term", F.explode(F.sequence(F.lit(0), F.lit(TERM_PARTS - 1))).alias("part"))
    return counts.join(known, ["term", "part"]).select("doc_id", "term", "count")


COUNT_VECTORIZE_SQL = r"""
WITH t AS (SELECT doc_id, unnest(regexp_split_to_array(lower(coalesce(text, '')), '\s+')) AS term FROM documents),
c AS (SELECT doc_id, term, count(*) AS count FROM t WHERE term <> '' GROUP BY doc_id, term)
SELECT * FROM c WHERE term IN (SELECT term FROM c GROUP BY term HAVING count(*) >= 2)
"""


def tf_idf(spark, data_dir, min_doc_freq: int = 2, features: int = 1 << 16):
    """TF-IDF weights of each document (hashed terms; buckets in fewer than ``min_doc_freq``
    documents weigh 0)."""
    d = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", gaps=True).transform(_docs(spark, data_dir))
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=features).transform(d)
    return IDF(inputCol="tf", outputCol="w", minDocFreq=min_doc_freq).fit(tf).transform(tf).select("doc_id", *_sparse("w"))


def feature_hash(spark, data_dir):
    """Customer columns of mixed types hashed into one 256-wide vector."""
    c = _t(spark, data_dir, "customer")
    h = FeatureHasher(inputCols=["c_nationkey", "c_acctbal", "c_mktsegment"], outputCol="h", numFeatures=256,
                      categoricalCols=["c_nationkey"]).transform(c)
    return h.select("c_custkey", *_sparse("h"))


def one_hot(spark, data_dir):
    """Nations one-hot encoded (fitted; the last category dropped; customers without a
    nation are left out)."""
    c = (_t(spark, data_dir, "customer").where(F.col("c_nationkey").isNotNull())
         .select("c_custkey", F.col("c_nationkey").cast("double").alias("nation")))
    model = OneHotEncoder(inputCols=["nation"], outputCols=["v"], dropLast=True).fit(c)
    arr = vector_to_array("v")
    return model.transform(c).select("c_custkey", "nation", F.size(arr).alias("width"),
                                     F.array_position(arr, F.lit(1.0)).alias("hot"))


def assemble_and_slice(spark, data_dir):
    """Line-item numbers assembled into a vector and sliced back to two of them."""
    li = _t(spark, data_dir, "lineitem")
    v = VectorAssembler(inputCols=["l_quantity", "l_extendedprice", "l_discount", "l_tax"], outputCol="f",
                        handleInvalid="keep").transform(li)
    s = VectorSlicer(inputCol="f", outputCol="s", indices=[0, 2]).transform(v)
    arr = vector_to_array("s")
    return s.select("l_orderkey", "l_linenumber", arr[0].alias("quantity"), arr[1].alias("discount"))


ASSEMBLE_AND_SLICE_SQL = """
SELECT l_orderkey, l_linenumber, coalesce(l_quantity, 'NaN'::DOUBLE) AS quantity,
       coalesce(l_discount, 'NaN'::DOUBLE) AS discount
FROM lineitem
"""


def impute(spark, data_dir):
    """Missing label scores of documents filled with the column mean."""
    d = _t(spark, data_dir, "documents").select("doc_id").join(_t(spark, data_dir, "labels"), "doc_id", "left")
    d = d.select("doc_id", F.col("quality").cast("double"), F.col("toxic").cast("double"))
    return Imputer(inputCols=["quality", "toxic"], outputCols=["quality_f", "toxic_f"], strategy="mean").fit(d) \
        .transform(d).select("doc_id", "quality_f", "toxic_f")


IMPUTE_SQL = """
WITH d AS (SELECT doc_id, CAST(quality AS DOUBLE) AS q, CAST(toxic AS DOUBLE) AS t FROM documents LEFT JOIN labels USING (doc_id))
SELECT doc_id, coalesce(q, (SELECT avg(q) FROM d)) AS quality_f, coalesce(t, (SELECT avg(t) FROM d)) AS toxic_f FROM d
"""


def binarize_and_bucketize(spark, data_dir):
    """Order totals thresholded at 100,000 and bucketed by fixed splits."""
    o = _t(spark, data_dir, "orders").select("o_orderkey", "o_totalprice").where(F.col("o_totalprice").isNotNull())
    b = Binarizer(threshold=100000.0, inputCol="o_totalprice", outputCol="big").transform(o)
    splits = [-float("inf"), 50000.0, 150000.0, 300000.0, float("inf")]
    return Bucketizer(splits=splits, inputCol="o_totalprice", outputCol="band").transform(b)


BINARIZE_AND_BUCKETIZE_SQL = """
SELECT o_orderkey, o_totalprice, CASE WHEN o_totalprice > 100000 THEN 1.0 ELSE 0.0 END AS big,
       CASE WHEN o_totalprice < 50000 THEN 0.0 WHEN o_totalprice < 150000 THEN 1.0 WHEN o_totalprice < 300000 THEN 2.0
            ELSE 3.0 END AS band
FROM orders WHERE o_totalprice IS NOT NULL
"""


def quantile_bins(spark, data_dir, buckets: int = 4):
    """Orders in four bins of about equal count by total price."""
    o = _t(spark, data_dir, "orders").select("o_orderkey", "o_totalprice").where(F.col("o_totalprice").isNotNull())
    q = QuantileDiscretizer(numBuckets=buckets, inputCol="o_totalprice", outputCol="bin", relativeError=0.001)
    return q.fit(o).transform(o)


def usable_embeddings(spark, data_dir, length: int = EMBEDDING_LENGTH) -> DataFrame:
    """Embeddings with a full vector: not null, ``length`` coordinates, none missing."""
    e = _t(spark, data_dir, "embeddings")
    return e.where((F.size("embedding") == length) & F.forall("embedding", lambda x: x.isNotNull()))


def _emb(spark, data_dir):
    return usable_embeddings(spark, data_dir).select(
        "vec_id", "label", array_to_vector(F.col("embedding").cast("array<double>")).alias("v"))


def scale_features(spark, data_dir):
    """Embeddings standardised, min-max scaled and max-abs scaled."""
    e = _emb(spark, data_dir)
    e = StandardScaler(inputCol="v", outputCol="std", withMean=True, withStd=True).fit(e).transform(e)
    e = MinMaxScaler(inputCol="v", outputCol="minmax").fit(e).transform(e)
    e = MaxAbsScaler(inputCol="v", outputCol="maxabs").fit(e).transform(e)
    return e.select("vec_id", *[vector_to_array(c).alias(c) for c in ("std", "minmax", "maxabs")])


def normalize_and_weight(spark, data_dir):
    """Embeddings scaled to unit length, then weighted coordinate-wise (2 and 0.5 in turn)."""
    n = Normalizer(inputCol="v", outputCol="unit", p=2.0).transform(_emb(spark, data_dir))
    weights = Vectors.dense([2.0 if i % 2 == 0 else 0.5 for i in range(EMBEDDING_LENGTH)])
    w = ElementwiseProduct(scalingVec=weights, inputCol="unit", outputCol="weighted").transform(n)
    return w.select("vec_id", vector_to_array("unit").alias("unit"), vector_to_array("weighted").alias("weighted"))


def feature_crosses(spark, data_dir):
    """Degree-2 polynomial terms of (quantity, discount) and their interaction with tax."""
    li = _t(spark, data_dir, "lineitem").where(F.col("l_quantity").isNotNull() & F.col("l_discount").isNotNull()
                                               & F.col("l_tax").isNotNull())
    v = VectorAssembler(inputCols=["l_quantity", "l_discount"], outputCol="qd").transform(li)
    v = VectorAssembler(inputCols=["l_tax"], outputCol="t").transform(v)
    p = PolynomialExpansion(degree=2, inputCol="qd", outputCol="poly").transform(v)
    i = Interaction(inputCols=["qd", "t"], outputCol="cross").transform(p)
    return i.select("l_orderkey", "l_linenumber", vector_to_array("poly").alias("poly"),
                    vector_to_array("cross").alias("cross"))


FEATURE_CROSSES_SQL = """
SELECT l_orderkey, l_linenumber,
       [l_quantity, l_quantity * l_quantity, l_discount, l_quantity * l_discount, l_discount * l_discount] AS poly,
       [l_quantity * l_tax, l_discount * l_tax] AS cross
FROM lineitem WHERE l_quantity IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL
"""


def dct_features(spark, data_dir):
    """Cosine transform (orthonormal DCT-II) of each embedding."""
    d = DCT(inverse=False, inputCol="v", outputCol="dct").transform(_emb(spark, data_dir))
    return d.select("vec_id", vector_to_array("dct").alias("dct"))


def formula_features(spark, data_dir):
    """Features from an R formula (price against quantity and return flag) and from a
    SQL pipeline stage."""
    li = _t(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_extendedprice", "l_quantity",
                                                "l_returnflag").dropna()
    sql = SQLTransformer(statement="SELECT *, l_extendedprice / l_quantity AS unit_price FROM __THIS__ WHERE l_quantity > 0")
    r = RFormula(formula="l_extendedprice ~ l_quantity + l_returnflag", featuresCol="f", labelCol="y")
    out = Pipeline(stages=[sql, r]).fit(li).transform(li)
    return out.select("l_orderkey", "l_linenumber", "unit_price", "y", vector_to_array("f").alias("features"))


def select_features(spark, data_dir, k: int = 2):
    """The two line-item category features most related (chi-square) to the return flag."""
    li = _t(spark, data_dir, "lineitem").dropna(subset=["l_linenumber", "l_tax", "l_discount", "l_returnflag"])
    v = VectorAssembler(inputCols=["l_linenumber", "l_tax", "l_discount"], outputCol="f").transform(li)
    v = StringIndexer(inputCol="l_returnflag", outputCol="y").fit(v).transform(v)
    sel = UnivariateFeatureSelector(featuresCol="f", labelCol="y", outputCol="sel", selectionMode="numTopFeatures")
    sel.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(k)
    model = sel.fit(v)
    names = ["l_linenumber", "l_tax", "l_discount"]
    return spark.createDataFrame([(names[i], j + 1) for j, i in enumerate(model.selectedFeatures)],
                                 "feature string, rank int")


def svd(spark, data_dir, k: int = 3):
    """The three largest singular values of the embedding matrix (distributed row matrix;
    only the small k x k and 64 x k factors come back)."""
    rows = _emb(spark, data_dir).select("v").rdd.map(lambda r: r[0].toArray().tolist())
    result = RowMatrix(rows).computeSVD(k, computeU=False)
    return spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(result.s.toArray())],
                                 "component int, singular_value double")
