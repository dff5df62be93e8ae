"""Word counts of a watched folder."""

from tessera.streaming.words import run_folder_word_count, watch_text_folder


def test_small_batches_are_written_by_few_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    words = [f"w{i}" for i in range(300)]
    for name in "ab":
        (tmp_path / "in" / f"{name}.txt").write_text(" ".join(words) + "\nw0")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    try:
        counts = run_folder_word_count(watch_text_folder(spark, str(tmp_path / "in"), 1), str(tmp_path / "work"))
        assert {r["word"]: r["count"] for r in counts.collect()} == {w: 4 if w == "w0" else 2 for w in words}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    parts = [len(list((tmp_path / "work" / "word_counts" / "batches" / batch).glob("*.parquet"))) for batch in "01"]
    assert max(parts) <= 4
