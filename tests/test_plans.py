"""Physical plans: built-in jobs stay in the JVM, hot keys are combined before the
shuffle, small catalogue sides are broadcast, scans read only needed columns, and
ordered results do not depend on how the input is partitioned."""

import pytest

from conftest import data_dir
from tidepool.plans import auction, catalog, messages, staff, traffic, udfs
from tidepool.sources.tables import SCHEMAS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDTF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def builtin_jobs():
    out = []
    for mod in (auction, catalog, messages, staff, traffic):
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and name.isupper() and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(mod, job):
                    out.append(pytest.param(getattr(mod, job), id=job))
    return out


@pytest.mark.parametrize("job", builtin_jobs())
def test_builtin_jobs_run_no_python(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    assert not any(n in p for n in PYTHON_NODES), p


def test_user_function_jobs_use_arrow_batches(spark):
    d = data_dir("sf0.001")
    assert "ArrowEvalPython" in plan(udfs.custom_row_function(spark, d))
    assert "MapInPandas" in plan(udfs.custom_partition_function(spark, d))
    assert "BatchEvalPython" not in plan(udfs.custom_filter_function(spark, d))


def test_top_n_limits_each_partition_before_the_shuffle(spark):
    p = plan(auction.product_top_bids(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_grouped_totals_aggregate_before_the_shuffle(spark):
    p = plan(auction.product_bid_totals(spark, data_dir("sf0.001")))
    assert "partial_count" in p and "partial_sum" in p


def test_rounds_put_bidders_and_their_rounds_together_once(spark):
    # invented bids: minute, bidder, price
    bids = [(0, "ann", 5.0), (1, "bo", 5.0), (2, "bo", 5.0), (2, "bo", 4.0), (3, None, 9.0), (4, "cy", None), (5, "cy", float("nan")),
            (30, "ann", -1.0), (31, "ann", -2.0), (60, "bo", 3.0), (60, "ann", 3.0), (61, "cy", 1.0)]
    rows = [(i, m * 60_000, who, "p", price, None) for i, (m, who, price) in enumerate(bids)]
    rows += [(100, 0, "ann", None, 1.0, None), rows[0]]  # no product; a copy
    parts = auction.round_parts(spark.createDataFrame(rows, SCHEMAS["bids"]))
    found = auction.rounds(parts)
    assert [tuple(r)[3:] for r in found.orderBy("round_start").collect()] == [
        (2, "ann", 5.0, 5.0), (1, "ann", -1.0, None), (3, "bo", 3.0, 3.0)]
    joins = plan(found).partition("Initial Plan")[0].count("Join")
    assert joins == 1  # that of bidders and rounds


def test_catalogue_side_is_broadcast(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" in plan(auction.bid_product_pairs(spark, data_dir("sf0.001")))
        assert "BroadcastHashJoin" in plan(catalog.product_category_points(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scans_read_only_needed_columns_and_push_filters(spark):
    p = plan(auction.approx_price_quantiles(spark, data_dir("sf0.001")))
    read = p[p.index("ReadSchema"):].split("\n")[0]
    assert "price" in read and "bidder" not in read and "received_at" not in read
    assert "PushedFilters: [IsNotNull(price)]" in p
    p = plan(messages.message_word_count(spark, data_dir("sf0.001")))
    assert "EqualTo(topic,chat-lines)" in p


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_ordered_results_do_not_depend_on_partitioning(spark, parts):
    d = data_dir("sf0.001")
    b = spark.read.schema(SCHEMAS["bids"]).parquet(f"{d}/bids.parquet").repartition(parts)
    late = sorted(r[0] for r in auction.late_bids(auction.with_lateness(b)).select("bid_seq").collect())
    want = sorted(r[0] for r in auction.bid_late_bids(spark, d).select("bid_seq").collect())
    assert late == want
    r = traffic.parse_readings(spark.read.parquet(f"{d}/sensor_lines.parquet").repartition(parts))
    got = sorted(map(tuple, traffic.running_totals(r).collect()))
    assert got == sorted(map(tuple, traffic.sensor_running_sum(spark, d).collect()))
