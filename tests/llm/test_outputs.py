"""Language model, packing, shards and token files: formulas, exact round trips and bounds."""

import io
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm.ngrams import Vocabulary, build_successors, build_vocabulary, score_texts
from tessera.llm.packing import pack_documents, pack_pieces, plan_sequences
from tessera.llm.shards import shard_rows
from tessera.llm.token_files import TokenFile, read_token_files, write_frames, write_token_files
from tessera.llm.token_ids import IdEncoder, default_tokenizer
from tessera.session import run_dir

ODD = [None, "", " ", "a  b", "a \n b", "x\n\ny ", "don't <|endoftext|> stop", "naïve, 中文 áb ½.", "Word." * 3000, "plain words, here.\nAnd there"]


def test_word_cache_changes_no_id():
    """Ids equal those of a tokenizer that was loaded apart."""
    encoder, plain = IdEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text in [*ODD, "<|endoftext|>", "a<|endoftext|>b c"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids
    assert encoder.encode("<|endoftext|>") == (50256).to_bytes(4, "little")


def test_token_files_round_trip(spark):
    docs = spark.createDataFrame([(i * 7 % 10, t) for i, t in enumerate(ODD)] + [(None, "no key"), (3, ODD[9])], "doc_id long, text string")
    folder = run_dir(spark, "test-files")
    files = write_token_files(docs, default_tokenizer(), folder, end_id=2)
    encoder, at = IdEncoder(default_tokenizer()), 0
    rows = read_token_files(files).orderBy("start").collect()
    assert [r["key"] for r in rows] == sorted([r["doc_id"] for r in docs.collect()], key=lambda k: (k is not None, k))
    by_key = {}
    for r in rows:
        assert r["start"] == at and r["n_tokens"] == len(r["ids"]) and r["ids"][-1] == 2
        at += r["n_tokens"]
        by_key.setdefault(r["key"], []).append(r["ids"][:-1])
    for i, text in enumerate(ODD):
        whole = encoder.words.whole(text or "")
        assert [int.from_bytes(whole[j:j + 4], "little") for j in range(0, len(whole), 4)] in by_key[i * 7 % 10]
    assert read_token_files(write_token_files(docs.limit(0), default_tokenizer(), run_dir(spark, "test-files"), 2)).count() == 0


def test_damage_is_noticed():
    out = io.BytesIO()
    write_frames(out, [(5, b"\1\0\0\0" * 9), (6, b"\2\0\0\0")])
    assert TokenFile(out).find(6) == [b"\2\0\0\0"]
    out.getbuffer()[TokenFile(out).at[1] - 2] ^= 1
    assert TokenFile(out).find(6) == [b"\2\0\0\0"]
    with pytest.raises(Exception):
        TokenFile(out).find(5)


def test_packing(spark):
    counts = {length: 1 + length * 7919 % 13 for length in range(1, 65)}
    runs = plan_sequences(counts, 64)
    assert sum((Counter({x: n * m for x, m in content}) for n, content in runs), Counter()) == counts
    assert sum(n for n, _ in runs) <= 1.02 * sum(x * n for x, n in counts.items()) / 64 + 1
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    packed = pack_documents(docs, capacity=64).cache()
    assert {r["doc_id"] for r in packed.collect()} == set(range(len(ODD)))
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"), F.countDistinct("offset").alias("a"), F.count("*").alias("b"))
    assert sequences.where("n > 64 or n <> end or a <> b").count() == 0
    assert pack_pieces(packed.limit(0), 64).count() == 0


def test_shards_with_a_crowded_group(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"), (F.col("id") % 50 + 1).alias("bytes"))
    placed = shard_rows(rows, "bytes", "text", shards=7).cache()
    sums = [r for r in placed.groupBy("shard").agg(F.sum("bytes").alias("s"), F.min("slot").alias("a"), F.max("slot").alias("b"), F.countDistinct("slot").alias("n")).collect()]
    share = sum(r["s"] for r in sums) / 7
    assert len(sums) == 7 and all(abs(r["s"] - share) <= 0.01 * share + 100 and r["a"] == 0 and r["b"] == r["n"] - 1 for r in sums)
    assert shard_rows(rows.limit(0), "bytes", "text").count() == 0
    assert shard_rows(rows.limit(2).withColumn("text", F.lit(None).cast("string")), "bytes", "text").count() == 2


def test_language_model(spark):
    texts = ["a b c a b", "a b d", "", "c a B", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "a b zz", "zz a"])], "doc_id long, text string")
    folder = run_dir(spark, "test-model")
    training = docs.where("doc_id < 5").select("text")
    vocabulary = build_vocabulary(training, folder)
    split = lambda t: [*(t or "").lower().split(), "."]
    words, pairs = Counter(w for t in texts for w in split(t)), Counter(p for t in texts for p in zip([".", *split(t)], split(t)))
    after, chance = Counter(a for a, _ in pairs), lambda w: (words[w] + 1) / (sum(words.values()) + len(words) + 1)
    for r in score_texts(docs, vocabulary, build_successors(training, vocabulary, folder)).collect():
        own = split([*texts, "a b zz", "zz a"][r["doc_id"]])
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(words[w] > 0 for w in own))
        assert math.isclose(r["base_score"], sum(math.log10(chance(w)) for w in own))
        model = sum(math.log10((max(pairs[a, w] - 0.75, 0) + 0.75 * after[a] * chance(w)) / words[a] if words[a] else chance(w)) for a, w in zip([".", *own], own))
        assert abs(r["score"] - model) <= len(own) / 64 + 1e-9


def test_probabilities_of_rare_words_fit_one_byte():
    """After a word seen a billion times, a word seen once with it needs less than 10 ** -8."""
    for tokens in (1, 10**9, 10**13):
        assert 10 ** (-255 * Vocabulary([], [], tokens).step) <= 0.25 / tokens


def test_pipeline(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    packed = corpus_pipeline.run(spark, sf0001)
    kept = packed.select("doc_id").distinct().count()
    assert 0.6 * docs.count() < kept < docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_stages_drop_rows_and_not_ids(spark, tmp_path):
    a, b, c, d, leak = (" ".join(f"{name}{chr(97 + i)}" for i in range(20)) for name in ("ant", "bee", "cat", "dog", "elk"))
    docs = spark.createDataFrame([(1, a), (1, a), (None, b), (None, b), (2, c), (2, a), (3, d), (3, leak), (None, leak + " end")], "doc_id long, text string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = lambda rows: sorted(r["text"] for r in rows.collect())
    single = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert [t[:3] for t in texts(single)] == ["ant", "bee", "cat", "dog", "elk"]
    assert texts(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == sorted([a, a, a, b, b, c, d])
