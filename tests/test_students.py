import pytest
from pyspark.sql import functions as F
from tessera.sources import catalog


def test_only_written_partitions_are_replaced(spark, tmp_path):
    catalog.create_partitioned_table(spark, "by_sex", "id STRING, sex STRING", ["sex"], str(tmp_path / "by_sex"))
    for rows in ([("1", "F"), ("2", "M")], [("3", "M")]):
        catalog.overwrite_partitions(spark.createDataFrame(rows, "id string, sex string"), "by_sex")
    assert sorted(map(tuple, spark.table("by_sex").collect())) == [("1", "F"), ("3", "M")]
    spark.sql("DROP TABLE by_sex")
