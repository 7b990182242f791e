"""File sources and sinks: numbered lines, round trips, layouts and write modes."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidepool.plans import auction
from tidepool.sources.files import read_numbered_lines
from tidepool.sources.tables import SCHEMAS, in_parts


def test_numbered_lines_across_many_splits(spark, scratch):
    root = os.path.join(scratch, "tree")
    os.makedirs(os.path.join(root, "late", "x"))
    big = [f"line {i}" + ("" if i % 7 else "\r") for i in range(1, 3001)] + ["", "tail"]
    with open(os.path.join(root, "a b+c.csv"), "w", newline="") as fh:
        fh.write("".join(x + "\n" for x in big))
    with open(os.path.join(root, "late", "x", "b.csv"), "w", newline="") as fh:
        fh.write("h\n\nz\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_numbered_lines(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    assert set(by_file) == {"a b+c.csv", "late/x/b.csv"}
    assert by_file["a b+c.csv"] == {i + 1: v for i, v in enumerate(big)}
    assert by_file["late/x/b.csv"] == {1: "h", 2: "", 3: "z"}


def made_bids(spark):
    # Invented bids with awkward values.
    import datetime as dt
    t = dt.datetime(2026, 3, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)
    rows = [(1, 10, "ann", "prd-1", 1.5, t), (2, 11, None, "PRD-1 ", None, t), (3, 12, "", "a,b", 9.99e8, t),
            (4, 13, 'q"uote', "prd-2", -0.25, t), (5, 14, "bo", "prd-1", 0.1 + 0.2, t)]
    return spark.createDataFrame(rows, SCHEMAS["bids"])


@pytest.mark.parametrize("stored, shuffled", [(12, False), (1, True)])
def test_layout_has_its_files_and_shuffles_only_uneven_tables(spark, scratch, capsys, stored, shuffled):
    out, n = os.path.join(scratch, "layout"), 600
    # Invented bids.
    b = spark.range(0, n, 1, stored).selectExpr(
        "id AS bid_seq", "id AS bid_time", "'ann' AS bidder", "'prd-1' AS product", "1.5D AS price",
        "timestamp_seconds(id) AS received_at")
    b.write.parquet(os.path.join(scratch, "bids.parquet"))
    with in_parts(auction.bids(spark, scratch), 3) as parts:
        parts.explain()
        sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert ("Exchange" in capsys.readouterr().out) == shuffled
    assert len(sizes) == 3 and sum(sizes) == n and max(sizes) <= n / 2
    back = auction.bids_export_layout(spark, scratch, files=3, path=out)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 3
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, b.collect()))


def test_many_key_folders_are_listed_by_few_tasks(spark, scratch):
    sc, out = spark.sparkContext, os.path.join(scratch, "many")
    few = 4 * sc.defaultParallelism
    bids = spark.range(few + 40).select(F.col("id").cast("string").alias("product"), F.col("id").alias("bid_seq"))
    bids.write.parquet(os.path.join(scratch, "bids.parquet"))
    sc.setJobGroup("listing", "listing")
    try:
        assert auction.bids_by_product_files(spark, scratch, path=out).count() == few + 40
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= few


def test_text_export_lines(spark, scratch):
    from tidepool.functions.format import tuple_line
    b = made_bids(spark)
    lines = sorted(r[0] for r in b.select(tuple_line("bid_seq", "bidder", "product", "price")).collect())
    assert "(3,,a,b,9.99E8)" in lines and "(2,null,PRD-1 ,null)" in lines and "(5,bo,prd-1,0.30000000000000004)" in lines


def test_exports_write_where_they_are_told(spark, scratch):
    from conftest import data_dir
    d, at = data_dir("odd"), lambda name: os.path.join(scratch, name)
    count = spark.read.parquet(f"{d}/bids.parquet").count()
    assert auction.bids_text_export(spark, d, path=at("text")).count() == count
    with pytest.raises(AnalysisException):
        auction.bids_text_export(spark, d, path=at("text"))
    assert auction.bids_text_export(spark, d, path=at("text"), mode="overwrite").count() == count
    for _ in range(2):  # earlier output is replaced
        assert auction.bids_by_product_files(spark, d, path=at("products")).count() == count
        assert auction.bids_partition_sorted_export(spark, d, path=at("sorted")).count() == count
