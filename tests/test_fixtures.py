"""Small hand-made inputs for rules the large tables cannot pin down."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidepool.plans import staff, traffic
from tidepool.sources.files import read_csv

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def workers(spark):
    return spark.createDataFrame([(1, "mona", 1000.5, "d"), (2, "piet", 2000.25, "d"), (3, " piet ", 10.0, "d")],
                                 "worker_id bigint, name string, monthly_salary double, dept string")


def test_lookup_takes_the_first_entry_ignoring_case(spark, workers):
    months = spark.createDataFrame([(7, "PIET", 4), (9, "piet", 6)], "entry_seq bigint, name string, months int")
    got = {r["worker_id"]: (r["name"], r["pay"]) for r in staff.lookup_pay(workers, months).collect()}
    assert got[1] == ("####", 0.0) and got[2] == ("piet", 8001.0)


def test_side_file_lookup_rules(spark, workers):
    lines = spark.createDataFrame(list(enumerate(["piet;0", "no pair", " PIET\t; 2", "piet;8", "mona;-3"], 1)),
                                  "line_no bigint, line string")
    got = {r["worker_id"]: (r["months"], r["pay"]) for r in staff.file_lookup_pay(workers, lines).collect()}
    # only the line's fields are trimmed, not the worker's name
    assert got == {1: (-3, -3001.5), 2: (2, 4000.5), 3: (0, 0.0)}


def test_side_file_lookup_separator_is_a_parameter(spark, workers):
    lines = spark.createDataFrame([(1, "nobody:4"), (2, "piet:2")], "line_no bigint, line string")
    pay = lambda *sep: {r["worker_id"]: r["pay"] for r in staff.file_lookup_pay(workers, lines, *sep).collect()}
    assert pay() == {1: 0.0, 2: 0.0, 3: 0.0} and pay(":") == {1: 0.0, 2: 4000.5, 3: 0.0}


def test_month_setting_is_validated_before_reading():
    assert staff.parse_month_setting({"month": " 4\t"}) == 4
    for bad in ("4.0", "four", "", "99999999999"):
        with pytest.raises(ValueError):
            staff.parse_month_setting({"month": bad})


def test_gapped_windows_keep_three_of_every_five_seconds(spark):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), f"1,{i}") for i in range(10)]
    r = traffic.parse_readings(spark.createDataFrame(rows, "line_seq bigint, received_at timestamp, line string"))
    got = sorted((x["window_start"].second, x["window_end"].second, x["readings"], x["car_count"])
                 for x in traffic.gapped_counts(r).collect())
    assert got == [(0, 3, 3, 3), (5, 8, 3, 18)]


def test_csv_strict_mode_fails_and_lenient_mode_drops(spark, scratch):
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w") as fh:
        fh.write("transaction_id,customer_id,item_id,amount_paid\nT1,1,2,3.5\nT2,x,2,1.0\nT3,4,5,6.25\n")
    schema = "transaction_id STRING, customer_id INT, item_id INT, amount_paid DOUBLE"
    with pytest.raises(Exception):
        read_csv(spark, path, schema, strict=True).collect()
    got = sorted(tuple(r) for r in read_csv(spark, path, schema, strict=False).collect())
    assert got == [("T1", 1, 2, 3.5), ("T3", 4, 5, 6.25)]


def test_literal_tables_and_ranges(spark):
    from tidepool.sources.inline import inline_table, range_table
    t = inline_table(spark, [("prd-1", "hot"), ("prd-1", "again"), (None, "none")], "product STRING, note STRING")
    assert t.count() == 3 and t.where("product IS NULL").count() == 1
    assert [r.id for r in range_table(spark, 1, 5, inclusive=True).collect()] == [1, 2, 3, 4, 5]
    assert [r.id for r in range_table(spark, 1, 5).collect()] == [1, 2, 3, 4]
    assert range_table(spark, 3, 3).count() == 0


def test_session_time_zone_does_not_move_buckets(spark):
    from tidepool.plans import auction
    rows = [(1, 1_772_323_199_999, "a", "p", 1.0, T0), (2, 1_772_323_200_000, "a", "p", 2.0, T0)]
    b = spark.createDataFrame(rows, "bid_seq bigint, bid_time bigint, bidder string, product string, price double, "
                                    "received_at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        starts = sorted(r["window_start"] for r in auction.window_highest(auction.with_lateness(b))
                        .select(F.unix_millis("window_start").alias("window_start")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert starts == [1_772_323_195_000, 1_772_323_200_000]


def test_partition_counts_cover_every_row(spark):
    from conftest import data_dir
    from tidepool.plans import auction
    d = data_dir("odd")
    rows = auction.bid_partition_counts(spark, d).collect()
    ids = [r["partition_id"] for r in rows]
    assert len(ids) == len(set(ids)) and all(r["rows"] > 0 for r in rows)
    assert sum(r["rows"] for r in rows) == spark.read.parquet(f"{d}/bids.parquet").count()
