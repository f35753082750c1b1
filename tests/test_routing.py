"""Routing operators: named outputs, partition placement and replication."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.operators.routing import connect, place_in_partitions, replicate, select_outputs, tag_outputs
from rillet.plans import numbers


def test_parity_rows_land_in_their_partitions(spark, odd):
    df = numbers.parity_partitioning(spark, odd)
    placed = df.withColumn("actual", F.spark_partition_id())
    assert placed.where(F.col("actual") != F.col("partition_id")).count() == 0
    assert df.rdd.getNumPartitions() == 2


def test_parity_placement_with_more_partitions(spark):
    df = spark.range(1, 5).select(F.col("id").alias("value"))
    out = place_in_partitions(df.withColumn("pid", F.pmod("value", F.lit(2)).cast("int")), F.col("pid"), 4)
    got = sorted((r["value"], r["p"]) for r in out.withColumn("p", F.spark_partition_id()).collect())
    assert got == [(1, 1), (2, 0), (3, 1), (4, 0)]


def test_named_outputs(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 4, 5, 6, None, -3, -4])], "seq long, value long")
    tagged = tag_outputs(df, [("even", F.pmod("value", F.lit(2)) == 0), ("odd", F.pmod("value", F.lit(2)) == 1)])
    assert sorted(r["value"] for r in select_outputs(tagged, ["even"]).collect()) == [-4, 2, 4, 6]
    assert sorted(r["value"] for r in select_outputs(tagged, ["odd"]).collect()) == [-3, 1, 3, 5]
    assert [r["tags"] for r in tagged.where("value is null").collect()] == [[]]


def test_replication_multiplies_the_window_sum(spark):
    df = spark.createDataFrame([(1,), (2,)], "value long")
    rep = replicate(df, 4)
    assert rep.agg(F.sum("value")).first()[0] == 12
    assert sorted(r["replica"] for r in rep.select("replica").distinct().collect()) == [0, 1, 2, 3]


def test_connect_maps_each_side(spark):
    left = spark.createDataFrame([(1,), (2,)], "value long").select((F.col("value") + 10).alias("out_long"))
    right = spark.createDataFrame([(1,), (2,)], "value long").select(F.concat(F.lit("string_"), F.col("value").cast("string")).alias("out_text"))
    rows = connect(left, right).collect()
    assert sorted(r["out_long"] for r in rows if r["side"] == "left") == [11, 12]
    assert sorted(r["out_text"] for r in rows if r["side"] == "right") == ["string_1", "string_2"]


def test_union_keeps_duplicates_across_inputs(spark):
    a = spark.createDataFrame([(1,), (2,)], "value long")
    assert a.unionByName(a).agg(F.sum("value")).first()[0] == 6


def test_parity_placement_is_written_per_file(spark, odd, tmp_path):
    import os

    import pyarrow.parquet as pq

    from rillet.streaming.entrypoints import write_placed

    write_placed(numbers.parity_partitioning(spark, odd), str(tmp_path / "out"))
    for name in os.listdir(tmp_path / "out"):
        if name.startswith("part-"):
            part = int(name.split("-")[1])
            ids = set(pq.read_table(str(tmp_path / "out" / name)).column("partition_id").to_pylist())
            assert ids <= {part}
