"""Toxicity scores by weak supervision.

Labelled rows give lexicons of word beginnings that toxic texts use. Each lexicon is a voter
that fires on a text or keeps silent. A generative model estimates from the votes on all
documents how often each voter fires on toxic and on clean texts, and which voters repeat each
other. Its posterior labels then train a linear classifier on the single word beginnings, which
scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .words import prefix_hashes, small_batches

PREFIXES = (4, 5, 6, 8)  # bytes of a word
TERMS = 512
TIERS = 3  # strong, middling and weak terms of each prefix length form a voter each
LABELLED = 20_000  # most labelled texts to learn from
LEAST_TEXTS = 4  # a term that fewer toxic texts use is no evidence
BATCH = 2 << 20  # bytes of text that are searched at once


def _hits(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Which of the sorted ``terms`` each text uses, as one row of booleans per text."""
    hashes, at = prefix_hashes(texts, PREFIXES)
    found = np.zeros((len(texts), len(terms)), bool)
    for own in hashes:
        place = np.searchsorted(terms, own)
        place[place == len(terms)] = 0
        hit = np.flatnonzero(terms[place] == own) if len(terms) else place[:0]
        found[np.searchsorted(at, hit, "right") - 1, place[hit]] = True
    return found


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``term, kind, toxic, clean``: how many texts of each label use a term."""
    for batch in small_batches(batches, 0, BATCH):
        hashes, at = prefix_hashes(batch.column(0), PREFIXES)
        text = np.repeat(np.arange(batch.num_rows), np.diff(at))
        toxic = np.asarray(batch.column(1)) == 1
        for kind, own in enumerate(hashes):
            order = np.lexsort((text, own))
            own, of = own[order], text[order]
            new = np.concatenate([[True], (own[1:] != own[:-1]) | (of[1:] != of[:-1])])[:len(own)]
            own, of = own[new], of[new]
            terms, start = np.unique(own, return_index=True)
            if len(terms):
                bad = np.add.reduceat(toxic[of].astype(np.int64), start)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (terms.view(np.int64), np.full(len(terms), kind, np.int32), bad, np.diff(np.append(start, len(own))) - bad)],
                                                 ["term", "kind", "toxic", "clean"])


def label_model(votes: np.ndarray, counts: np.ndarray, fires: np.ndarray, prior: float) -> np.ndarray:
    """The probability that a text with each row of ``votes`` is toxic.

    ``counts`` says how many texts have these votes, ``fires`` how often each voter fires on clean
    (0) and toxic (1) texts as a first guess. Expectation maximisation refines it; a voter counts
    less the more it is correlated with others among texts of one class."""
    weight, fires = np.ones(votes.shape[1]), fires.copy()
    for _ in range(30):
        odds = np.log(fires[1] / fires[0]) * votes + np.log((1 - fires[1]) / (1 - fires[0])) * (1 - votes)
        toxic = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + odds @ weight, -30, 30)))
        repeated = np.zeros((votes.shape[1],) * 2)
        for side, share in enumerate((1 - toxic, toxic)):
            mass = counts * share
            fires[side] = (mass @ votes + 0.5) / (mass.sum() + 1)
            apart = votes - fires[side]
            together = (apart * mass[:, None]).T @ apart / (mass.sum() + 1)
            spread = np.sqrt(fires[side] * (1 - fires[side]))
            repeated += np.clip(together / np.outer(spread, spread), 0, 1) / 2
        np.fill_diagonal(repeated, 0)
        weight = 1 / (1 + repeated.sum(1))
    return toxic


def fit_linear(uses: np.ndarray, label: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression on soft labels by Newton's method; the last is the constant."""
    x = np.concatenate([uses, np.ones((len(uses), 1))], axis=1).astype(np.float64)
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - label) + ridge * weights
        weights -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), slope)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Learn the terms and their weights. ``labels`` has ``key`` and ``toxic`` (0 or 1; other rows are
    ignored); at most LABELLED of them are used, chosen by a hash of the key. Without a
    toxic label every text scores near 0."""
    chosen = labels.where("toxic in (0, 1)").select(F.col(key).alias("_key"), F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("_key"), "_key", "toxic").limit(LABELLED)
    sample = docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(F.col(text).alias("text"), "toxic")
    total = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    counts = sample.mapInArrow(_count_terms, "term long, kind int, toxic long, clean long")
    counts = counts.groupBy("term", "kind").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    best = (counts.where(F.col("toxic") >= LEAST_TEXTS).withColumn("odds", odds).where("odds > 2.5")
            .orderBy((-F.col("toxic") * F.col("odds")), "term", "kind").limit(TERMS).collect())
    rows = {r["term"]: r for r in reversed(best)}  # a short word is its own beginning of each length
    if not rows:
        return np.zeros(0, np.uint64), np.array([-10.0])
    terms = np.sort(np.array(list(rows), np.int64).view(np.uint64))
    ranked = [rows[t] for t in terms.view(np.int64).tolist()]
    strength = np.argsort(np.argsort([-r["odds"] for r in ranked])) * TIERS // len(ranked)
    voter = np.array([r["kind"] for r in ranked]) * TIERS + strength
    voters = np.arange(len(PREFIXES) * TIERS)
    member = voter[:, None] == voters

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, BATCH):
            pattern, count = np.unique((_hits(batch.column(0), terms) @ member) @ (1 << voters), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(count)], ["votes", "texts"])

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, BATCH):
            hits = np.packbits(_hits(batch.column(0), terms), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([h.tobytes() for h in hits], pa.binary()), batch.column(1)], ["uses", "toxic"])

    # At most 2 ** 12 patterns of votes, and LABELLED rows of TERMS bits.
    patterns = docs.select(F.col(text).alias("text")).mapInArrow(vote, "votes long, texts long").groupBy("votes").agg(F.sum("texts").alias("texts")).orderBy("votes").collect()
    known = sample.mapInArrow(use, "uses binary, toxic int").collect()
    uses = np.unpackbits(np.frombuffer(b"".join(bytes(r["uses"]) for r in known), np.uint8).reshape(len(known), -1), axis=1)[:, :len(terms)]
    label, own = np.array([r["toxic"] for r in known]), (uses @ member) > 0
    fires = np.stack([(own[label == side].sum(0) + 0.5) / ((label == side).sum() + 1) for side in (0, 1)])
    codes = np.array([r["votes"] for r in patterns])
    posterior = label_model((codes[:, None] >> voters & 1).astype(float), np.array([r["texts"] for r in patterns], float), fires, (toxic + 0.5) / (toxic + clean + 1))
    return terms, fit_linear(uses, posterior[np.searchsorted(codes, own @ (1 << voters))])


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` for every row: the probability that the text is toxic. Null and empty texts get
    the score of a text without any term."""
    terms, weights = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, BATCH):
            total = _hits(batch.column(1), terms) @ weights[:-1] + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["key", "score"])

    keyed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return keyed.mapInArrow(score, f"key {keyed.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def remove_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    terms, weights = model

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for part in small_batches([batch], at, BATCH):
                total = _hits(part.column(at), terms) @ weights[:-1] + weights[-1]
                yield part.filter(pa.array(total < np.log(threshold / (1 - threshold))))

    return docs.mapInArrow(keep, docs.schema)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document. One fold in five is held out from learning."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
