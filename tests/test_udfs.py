"""User functions give the same rows as the built-in columns that express them."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F

import compare as C
from tidepool.operators.udfs import flat_map, group_function, map_with_setup, pairwise_reduce, partition_function
from tidepool.plans import udfs


def bids(spark):
    rows = [(1, "prd-1", 10.0), (2, " PRD-1", 0.0), (3, "prd-2", None), (4, "prd-2", 2_000_000.0),
            (5, None, 3.5), (6, "prd-1", 500.0), (7, "prd-1", -1.0)]
    return spark.createDataFrame(rows, "bid_seq bigint, product string, price double")


def test_row_function_returns_records(spark):
    b = bids(spark)
    fn = udfs.row_function(udfs.bid_record, "code STRING, cents BIGINT")
    got = sorted(tuple(r) for r in b.select("bid_seq", fn("product", "price").alias("r")).select("bid_seq", "r.*").collect())
    want = sorted(tuple(r) for r in b.select("bid_seq", F.lower(F.trim("product")),
                                              F.round(F.col("price") * 100).cast("bigint")).collect())
    assert got == want


def test_filter_function(spark):
    b = bids(spark)
    got = sorted(r[0] for r in b.where(udfs.row_filter(udfs.plausible_price)("price")).collect())
    assert got == sorted(r[0] for r in b.where((F.col("price") > 0) & (F.col("price") < 1_000_000)).collect())


def test_flat_map_emits_zero_or_more_rows(spark):
    # Invented messages.
    m = spark.createDataFrame([(0, 1, "Hi. How are you?! ok"), (0, 2, "..."), (1, 3, None)],
                              "kafka_partition int, msg_offset bigint, msg_value string")
    out = flat_map(m, udfs.sentences, "kafka_partition INT, msg_offset BIGINT, sentence_no INT, sentence STRING")
    assert sorted(tuple(r) for r in out.collect()) == [(0, 1, 0, "Hi"), (0, 1, 1, "How are you"), (0, 1, 2, "ok")]


def test_partition_function_sees_whole_partitions(spark):
    s = spark.createDataFrame([(i, "" if i % 4 == 0 else "x") for i in range(1, 101)], "line_seq bigint, line string")
    out = partition_function(s.repartition(3), udfs.line_stats,
                             "lines BIGINT, blank_lines BIGINT, first_seq BIGINT, last_seq BIGINT").collect()
    assert len(out) == 3 and sum(r["lines"] for r in out) == 100 and sum(r["blank_lines"] for r in out) == 25


def test_pairwise_reduce_equals_aggregate(spark):
    b = bids(spark).where(F.col("price").isNotNull()).repartition(4)
    b = b.select("product", F.lit(1).cast("bigint").alias("bids"), F.col("price").alias("total"),
                 F.col("price").alias("highest"))
    got = pairwise_reduce(b, "product", ["bids", "total", "highest"], udfs.combine_bids,
                          "product STRING, bids BIGINT, total DOUBLE, highest DOUBLE")
    want = b.groupBy("product").agg(F.sum("bids"), F.sum("total"), F.max("highest"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_group_function(spark):
    def outlier_bids(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[pdf["price"] > 10 * pdf["price"].median()].assign(median_price=pdf["price"].median())

    b = bids(spark)
    got = group_function(b, ["product"], outlier_bids,
                         "product STRING, bid_seq BIGINT, price DOUBLE, median_price DOUBLE").collect()
    assert sorted(r["bid_seq"] for r in got) == [6]   # prd-1 median is 5; prd-2 has one priced bid


def test_map_with_setup_runs_setup_once_per_task(spark):
    df = spark.range(100).repartition(4)

    def setup():
        return {"factor": 3}

    def fn(pdf, ctx):
        return pd.DataFrame({"id": pdf["id"], "x": pdf["id"] * ctx["factor"]})

    out = map_with_setup(df, setup, fn, "id BIGINT, x BIGINT")
    assert sorted(map(tuple, out.collect())) == [(i, 3 * i) for i in range(100)]


def test_a_large_group_comes_in_batches(spark):
    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [len(pdf) for pdf in batches]
        yield pd.DataFrame({"rows": [sum(found)], "largest": [max(found)]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        df = spark.range(5000).select((F.col("id") >= 4990).alias("k"), "id")
        got = group_function(df, ["k"], sizes, "rows BIGINT, largest BIGINT").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == [(10, 10), (4990, 100)]


def test_price_steps_count_every_priced_bid(spark):
    got = group_function(bids(spark), ["product"], udfs.price_steps, "product STRING, from_price DOUBLE, bids BIGINT, highest DOUBLE")
    assert sorted(map(tuple, got.collect()), key=repr) == [
        ("prd-1", 10.0, 1, 10.0), ("prd-1", 100.0, 1, 500.0), ("prd-2", 1000000.0, 1, 2000000.0), (None, 1.0, 1, 3.5)]


def test_setup_loads_each_part_for_its_own_rows(spark):
    df = spark.range(100).select("id", (F.col("id") % 7).alias("part")).repartition(4)

    def fn(pdf, context):
        return pd.DataFrame({"id": pdf["id"], "x": [context] * len(pdf)})

    out = map_with_setup(df, lambda part: part * 10, fn, "id BIGINT, x BIGINT", part="part")
    assert sorted(map(tuple, out.collect())) == [(i, i % 7 * 10) for i in range(100)]


def test_pay_from_a_lookup_in_parts_equals_the_join(spark):
    from conftest import data_dir
    from tidepool.operators.joins import first_match_lookup
    for folder in ("sf0.001", "odd"):
        read = lambda t: spark.read.parquet(f"{data_dir(folder)}/{t}.parquet")
        first = first_match_lookup(read("worker_months"), F.lower("name"), "entry_seq", ["months"])
        want = read("workers").join(first, F.lower("name") == F.col("__key"), "left").select(
            "worker_id", "name", F.col("months").cast("bigint"), (F.col("monthly_salary") * F.col("months")).alias("pay"))
        got = udfs.custom_map_with_setup(spark, data_dir(folder))
        assert C.same(C.rows_of_spark(got), C.rows_of_spark(want))
