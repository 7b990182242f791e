"""Stream forms over several micro-batches, stopped and restarted from their
checkpoints, equal the batch forms on the same rows."""

import datetime as dt
import glob
import os
import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import compare as C
from tidepool.plans import auction, messages, streams, traffic
from tidepool.sources.tables import SCHEMAS
from tidepool.streaming import event_time, tables
from tidepool.streaming.sources import table_stream

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def made_up_bids(n=240, seed=11):
    # Invented bids: in arrival order, some late, some redelivered, one hot product.
    rnd = random.Random(seed)
    rows, clock = [], 1_772_323_200_000
    for seq in range(1, n + 1):
        clock += rnd.randint(0, 2500)
        t = clock - (rnd.randint(5_000, 60_000) if rnd.random() < 0.1 else 0)
        product = "prd-1" if rnd.random() < 0.4 else rnd.choice(["prd-2", "prd-3", "PRD-2 "])
        price = None if rnd.random() < 0.1 else round(rnd.uniform(-5, 500), 2)
        bidder = None if rnd.random() < 0.05 else rnd.choice(["ann", "bo", "cy"])
        if rows and rnd.random() < 0.05:
            _, t, bidder, product, price, _ = rows[-1]
        rows.append((seq, t, bidder, product, price, T0 + dt.timedelta(milliseconds=clock - 1_772_323_200_000)))
    return rows


def write_parts(spark, rows, schema, folder, name, parts):
    """Write rows in arrival order as ``parts`` files that sort in that order."""
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        p = os.path.join(folder, f"stage-{i}")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def publish(paths, folder, name, upto):
    """Move the first ``upto`` staged files into the stream's source folder."""
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                src, dst = os.path.join(p, f), os.path.join(folder, f"{name}-{i:03d}.parquet")
                if not os.path.exists(dst):
                    os.link(src, dst)


@pytest.fixture()
def bid_feed(spark, scratch):
    rows = made_up_bids()
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    paths = write_parts(spark, rows, SCHEMAS["bids"], scratch, "bids", 4)
    return rows, src, paths


def test_archive_survives_a_restart_without_loss_or_duplicates(spark, scratch, bid_feed):
    rows, src, paths = bid_feed
    root = os.path.join(scratch, "arch")
    publish(paths, src, "bids", 2)
    first = streams.archive_stream(spark, table_stream(spark, src, "bids", glob="bids-*.parquet"), root, "test_archive")
    assert 0 < first.count() < len(rows)
    publish(paths, src, "bids", 4)
    streams.archive_stream(spark, table_stream(spark, src, "bids", glob="bids-*.parquet"), root, "test_archive")
    got = sorted(r["bid_seq"] for r in spark.table("test_archive").collect())
    assert got == [r[0] for r in rows]


def test_event_time_stream_equals_batch_across_batches_and_restart(spark, scratch, bid_feed):
    rows, src, paths = bid_feed
    root = os.path.join(scratch, "auction")
    publish(paths, src, "bids", 2)
    event_time.run_auction_windows(spark, table_stream(spark, src, "bids", glob="bids-*.parquet"), root,
                                   root + "/checkpoint")
    publish(paths, src, "bids", 4)
    event_time.run_auction_windows(spark, table_stream(spark, src, "bids", glob="bids-*.parquet"), root,
                                   root + "/checkpoint")
    event_time.flush(spark, root)
    w = event_time.read_windows(spark, root)
    batch = spark.createDataFrame(rows, SCHEMAS["bids"])
    marked = auction.with_lateness(batch)
    assert C.same(C.rows_of_spark(streams.highest_from_partials(w)), C.rows_of_spark(auction.window_highest(marked)))
    late = event_time.read_late(spark, root)
    assert C.same(C.rows_of_spark(late), C.rows_of_spark(auction.late_bids(marked)))
    assert event_time.late_count(spark, root) == late.count() > 0


def test_lateness_fixture(spark):
    # Seconds 1, 12 | 2 | 3, 11 | 100 in arrival order, 5-second windows: 3 is late.
    times = [1, 12, 2, 3, 11, 100]
    rows = [(i + 1, t * 1000, "a", "p", float(t), T0) for i, t in enumerate(times)]
    marked = auction.with_lateness(spark.createDataFrame(rows, SCHEMAS["bids"]))
    assert sorted(r["bid_time"] // 1000 for r in marked.where("late").collect()) == [2, 3]
    w = {r["window_start"].timestamp(): r["bids"] for r in auction.window_highest(marked).collect()}
    assert w == {0.0: 1, 10.0: 2, 100.0: 1}


def test_first_delivery_stream_equals_batch(spark, scratch, bid_feed):
    rows, src, paths = bid_feed
    publish(paths, src, "bids", 4)
    root = os.path.join(scratch, "dedup")
    got = streams.first_delivery_stream(spark, table_stream(spark, src, "bids", glob="bids-*.parquet"), root)
    want = auction.first_deliveries(spark.createDataFrame(rows, SCHEMAS["bids"]))
    assert C.same(C.rows_of_spark(got), C.rows_of_spark(want))


def test_first_deliveries_touch_only_the_times_of_new_bids(spark, scratch):
    src, root, day, hour = os.path.join(scratch, "src"), os.path.join(scratch, "d"), 86_400_000, 3_600_000

    def run(rows):
        # invented bids: number, time, bidder, price
        bids = [(seq, t, who, "p", price, None if seq % 2 else T0) for seq, t, who, price in rows]
        spark.createDataFrame(bids, SCHEMAS["bids"]).coalesce(1).write.mode("append").parquet(src)
        got = streams.first_delivery_stream(spark, table_stream(spark, src, "bids", glob="*.parquet"), root)
        return sorted((r["bid_seq"], r["received_at"] is None) for r in got.collect())

    nan = float("nan")
    assert run([(1, 0, "ann", 1.0), (2, 0, "ann", 1.0), (4, day, None, None), (5, None, "bo", nan), (8, 2 * day, "bo", 0.0)]) == [
        (1, True), (4, False), (5, True), (8, False)]
    before = table_files(root)
    # a copy with a smaller number, copies with nulls, and a new bid
    assert run([(3, day, None, None), (9, day + hour, "cy", 2.0)]) == [(1, True), (3, True), (5, True), (8, False), (9, True)]
    assert changed_parts(before, root) == {"4"}
    assert run([(6, None, "bo", nan), (7, 2 * day, "bo", -0.0)]) == [(1, True), (3, True), (5, True), (7, True), (9, True)]


def made_up_lines(n=300, seed=5):
    # Invented socket lines: valid readings mixed with junk.
    rnd = random.Random(seed)
    junk = ["", "12", "a,b", "1,2.5", " 9 , 99999999999", "x"]
    rows = []
    for seq in range(1, n + 1):
        line = rnd.choice(junk) if rnd.random() < 0.2 else f" {rnd.choice([7, 8, 9])} ,\t{rnd.randint(-2, 9)}\r"
        rows.append((seq, T0 + dt.timedelta(seconds=seq * 1.7), line))
    return rows


@pytest.mark.parametrize("job,batch", [
    ("running", lambda r: traffic.running_totals(r)),
    ("windows", lambda r: traffic.count_window_sums(r)),
    ("sliding", lambda r: traffic.count_sliding_sums(r)),
])
def test_keyed_state_streams_equal_batch_after_restart(spark, scratch, job, batch):
    fn = {"running": streams.running_sum_stream, "windows": streams.count_window_stream,
          "sliding": streams.count_sliding_stream}[job]
    rows = made_up_lines()
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    paths = write_parts(spark, rows, SCHEMAS["sensor_lines"], scratch, "lines", 3)
    for upto in (0, 1, 1, 3):
        publish(paths, src, "lines", upto)
        s = traffic.parse_readings(table_stream(spark, src, "sensor_lines", glob="lines-*.parquet", max_files=1))
        got = fn(spark, s, os.path.join(scratch, "out"))
        assert got.isEmpty() == (upto == 0)
    want = batch(traffic.parse_readings(spark.createDataFrame(rows, SCHEMAS["sensor_lines"])))
    got = got.select(*want.columns)
    assert C.same(C.rows_of_spark(got), C.rows_of_spark(want))


def test_readings_out_of_order_across_batches_are_an_error(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    run = lambda: streams.sensor_running_sum(spark, src, source=src, glob="lines-*.parquet", root=os.path.join(scratch, "out"))
    paths = write_parts(spark, [(2, T0, "1,5"), (1, T0, "1,4")], SCHEMAS["sensor_lines"], scratch, "lines", 2)
    publish(paths, src, "lines", 1)
    assert [r["running_total"] for r in run().collect()] == [5]
    publish(paths, src, "lines", 2)
    with pytest.raises(StreamingQueryException, match="larger line_seq"):
        run()


def test_a_busy_sensor_is_spread_over_many_tasks(spark):
    from tidepool.operators.scans import running
    one_sensor = spark.range(40_000).selectExpr("id AS line_seq", "1 AS sensor_id", "1 AS car_count")
    shares = running(one_sensor, ["sensor_id"], "line_seq", "car_count", "t").groupBy(F.spark_partition_id()).count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert max(r["count"] for r in shares.collect()) < 30_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_message_dedup_keeps_one_copy_across_restarts(spark, scratch):
    # Invented chat records; the second delivery repeats a part of the first.
    rows = [("chat-lines", 0, i, "r", f"text {i}", T0) for i in range(6)]
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    paths = write_parts(spark, rows[:4] + rows[2:], SCHEMAS["topic_messages"], scratch, "msgs", 2)
    for upto in (0, 1, 2, 2):
        publish(paths, src, "msgs", upto)
        got = streams.message_dedup(spark, src, source=src, glob="msgs-*.parquet", root=os.path.join(scratch, "d"))
        assert got.count() == [0, 4, 6][upto]


@pytest.mark.parametrize("job", [streams.sensor_line_parse, streams.sensor_global_totals, streams.sensor_session_counts,
                                 streams.sensor_tumbling_counts])
def test_streams_without_input_give_empty_tables(spark, scratch, job):
    assert job(spark, scratch, source=scratch, glob="none-*.parquet", root=os.path.join(scratch, "out")).isEmpty()


def test_count_windows_fixture(spark):
    rows = [(i, T0, f"1,{i}") for i in range(1, 13)]
    r = traffic.parse_readings(spark.createDataFrame(rows, SCHEMAS["sensor_lines"]))
    assert [x["car_count"] for x in traffic.count_window_sums(r).orderBy("run_no").collect()] == [15, 40]
    assert [x["car_count"] for x in traffic.count_sliding_sums(r).orderBy("reading_no").collect()] == [6, 20, 35, 50]


def test_parse_stream_splits_every_line_exactly_once(spark, scratch):
    rows = made_up_lines()
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    paths = write_parts(spark, rows, SCHEMAS["sensor_lines"], scratch, "lines", 3)
    publish(paths, src, "lines", 3)
    root = os.path.join(scratch, "parse")
    readings, rejected = streams.parse_stream(
        spark, table_stream(spark, src, "sensor_lines", glob="lines-*.parquet"), root)
    seqs = sorted([r[0] for r in readings.select("line_seq").collect()] + [r[0] for r in rejected.select("line_seq").collect()])
    assert seqs == list(range(1, len(rows) + 1))
    assert rejected.count() > 0


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
@pytest.mark.parametrize("windows", [traffic.tumbling_counts, traffic.sliding_counts, traffic.gapped_counts])
def test_window_stream_counts_late_rows_and_survives_restarts(spark, scratch, windows, order):
    rows = made_up_lines()
    # the last reading lies behind the 3-second window of its 5 seconds, after a window still open
    rows += [(len(rows) + 1, T0 + dt.timedelta(hours=2, seconds=1), "1,4"), (len(rows) + 2, T0 + dt.timedelta(hours=2, seconds=4), "1,5")]
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "w")
    os.makedirs(src)
    paths = write_parts(spark, rows, SCHEMAS["sensor_lines"], scratch, "lines", 3)

    def run():
        stream = traffic.parse_readings(table_stream(spark, src, "sensor_lines", glob="lines-*.parquet", max_files=1))
        return C.rows_of_spark(streams.window_stream(spark, stream, windows, ["sensor_id"], root))

    assert run() == []
    for i in order:  # part 2 first: the rows of the other parts are then hours late
        shutil.copy(glob.glob(os.path.join(paths[i], "part-*.parquet"))[0], os.path.join(src, f"lines-{i}.parquet"))
        run()
    want = C.rows_of_spark(windows(traffic.parse_readings(spark.createDataFrame(rows, SCHEMAS["sensor_lines"]))))
    assert C.same(run(), want)  # a run without new files changes nothing


def test_word_count_upserts_equal_batch(spark, scratch):
    # Invented chat lines.
    values = ["Hello world", "hello, HELLO", "", ",,,", ",a b", None, "Straße"]
    rows = [("chat-lines", 0, i, None, v, T0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    paths = write_parts(spark, rows, SCHEMAS["topic_messages"], scratch, "msgs", 3)
    publish(paths, src, "msgs", 3)
    s = table_stream(spark, src, "topic_messages", glob="msgs-*.parquet").where(F.col("msg_value").isNotNull())
    got = {r["word"]: r["count"] for r in streams.word_count_stream(spark, s, os.path.join(scratch, "wc")).collect()}
    assert got == {"hello": 3, "world": 1, "": 2, "a": 1, "b": 1, "stra": 1, "e": 1}
    want = messages.word_counts(spark.createDataFrame(rows, SCHEMAS["topic_messages"]).where(F.col("msg_value").isNotNull()))
    assert got == {r["word"]: r["count"] for r in want.collect()}


def table_files(root):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/table/part=*/*.parquet")}


def changed_parts(before, root):
    return {f.split("part=")[1].split("/")[0] for f, _ in set(before.items()) ^ set(table_files(root).items())}


def test_an_update_replaces_only_the_parts_it_changes(spark, scratch):
    latest = lambda old, new: old.join(new, "k", "left_anti").unionByName(new)
    update = lambda step, rows: tables.update_table(scratch, step, spark.createDataFrame(rows, "k bigint, n int"), latest, F.col("k") % 5)
    rows = lambda: {r["k"]: r["n"] for r in spark.read.parquet(f"{scratch}/table").collect()}
    update(0, [(k, 0) for k in range(50)])
    before = table_files(scratch)
    update(1, [(7, 1)])
    assert rows() == dict.fromkeys(range(50), 0) | {7: 1}
    assert changed_parts(before, scratch) == {"2"}
    update(1, [(7, 9), (8, 9)])  # a step that is done is not done again
    assert rows()[7] == 1 and rows()[8] == 0


@pytest.mark.parametrize("lost", ["new_parts", "ready", "table", "done"])
def test_an_interrupted_update_counts_once(spark, scratch, monkeypatch, lost):
    from pyspark.sql.readwriter import DataFrameWriter
    added = lambda old, new: old.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))
    update = lambda step: tables.update_table(scratch, step, spark.range(20).selectExpr("id AS k", "1L AS n"), added, F.col("k") % 3)
    update(0)
    real = DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        if path.endswith("/" + lost):
            raise RuntimeError("simulated loss in the middle of an update")
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    with pytest.raises(RuntimeError):
        update(1)
    monkeypatch.setattr(DataFrameWriter, "parquet", real)
    update(1)
    update(1)
    assert [r["n"] for r in tables.read_current(spark, scratch, spark.range(0).selectExpr("id AS k", "id AS n").schema).collect()] == [2] * 20


def test_windows_are_written_when_they_close_and_then_corrected(spark, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "w")
    os.makedirs(src)

    def run(seconds, available_now):
        rows = [(0, T0 + dt.timedelta(seconds=s), "1,4") for s in seconds]  # invented readings of one sensor
        spark.createDataFrame(rows, SCHEMAS["sensor_lines"]).coalesce(1).write.mode("append").parquet(src)
        stream = traffic.parse_readings(table_stream(spark, src, "sensor_lines", glob="*.parquet"))
        q = tables.window_stream(stream, traffic.tumbling_counts, ["sensor_id"], {}, root, available_now)
        if not available_now:
            q.processAllAvailable()
            q.stop()
        found = tables.read_current(spark, root, spark.read.parquet(f"{root}/table").schema).orderBy("window_start").collect()
        return [((r["window_start"] - T0.replace(tzinfo=None)).seconds, r["readings"], r["corrections"]) for r in found]

    assert run([1, 2, 6, 11], False) == [(0, 2, 0), (5, 1, 0)]  # the window from 10 on is open
    assert run([3, 12], True) == [(0, 3, 1), (5, 1, 0), (10, 2, 0)]  # one late row; the end of the input closes the rest
    assert run([13, 21], False) == [(0, 3, 1), (5, 1, 0), (10, 3, 1)]
    assert run([4], True) == [(0, 4, 2), (5, 1, 0), (10, 3, 1), (20, 1, 0)]


def test_a_micro_batch_merges_its_windows_only_with_the_stored_ones(spark, scratch, monkeypatch):
    # Invented bids: two files, of which the second changes the window the first has left open.
    times = [[0, 1, 6, 11], [12, 2, 21]]
    merged, real = [], tables._merge_windows
    monkeypatch.setattr(tables, "_merge_windows", lambda rows, by, merge: merged.append(rows.count()) or real(rows, by, merge))
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "w")
    for i, seconds in enumerate(times):
        rows = [(10 * i + k, None, "ann", "p", None if k else 5.0 - i, T0 + dt.timedelta(seconds=s)) for k, s in enumerate(seconds)]
        spark.createDataFrame(rows, SCHEMAS["bids"]).coalesce(1).write.mode("append").parquet(src)
    stream = table_stream(spark, src, "bids", glob="*.parquet")
    w = streams.window_stream(spark, stream, streams._processing_highest, ["product"], root, {"max_price": F.max("max_price"), "first": F.min("first")})
    found = [(r["bids"], r["max_price"], r["first"]["bid_seq"]) for r in w.orderBy("window_start").collect()]
    assert found == [(3, 5.0, 0), (1, None, 2), (2, 4.0, 3), (1, None, 12)]
    assert [r[0] for r in spark.read.parquet(f"{root}/table").orderBy("window_start").select("corrections").collect()] == [1, 0, 0, 0]
    # the open windows, then the closed ones with those stored: no other rows are merged
    assert merged == [1, 2, 1, 5, 4]


def test_sessions_change_only_where_rows_arrive(spark, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "s")
    os.makedirs(src)

    def run(rows):
        spark.createDataFrame(rows, "k string, t bigint").coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema("k string, t bigint").parquet(src)
        got = streams.gap_sessions_stream(spark, stream, ["k"], F.col("t"), 10, {"total": F.lit(1)}, root)
        return sorted((r["k"], r["first_t"], r["last_t"], r["events"]) for r in got.collect())

    others = [(f"k{i}", 0) for i in range(40)]
    assert run([("a", 0), ("a", 15), ("a", 30), *others])[:3] == [("a", 0, 0, 1), ("a", 15, 15, 1), ("a", 30, 30, 1)]
    before = table_files(root)
    assert run([("a", 7)])[:2] == [("a", 0, 15, 3), ("a", 30, 30, 1)]  # a late row joins two sessions
    assert len(changed_parts(before, root)) == 1


def test_seen_offsets_are_kept_as_intervals(spark, scratch):
    # Invented chat records: delivered out of order, some twice, one missing.
    offsets = [[0, 1, 2, 2, 70_000], [1, 3, 5, 4, 70_001], [7, 0, 5, 70_000]]
    for i, some in enumerate(offsets):
        rows = [("chat-lines", 0, o, "r", f"text {o}", T0) for o in some]
        spark.createDataFrame(rows, SCHEMAS["topic_messages"]).coalesce(1).write.mode("append").parquet(os.path.join(scratch, "src"))
        got = streams.message_dedup(spark, scratch, source=os.path.join(scratch, "src"), glob="*.parquet", root=os.path.join(scratch, "d"))
        assert sorted(r["msg_offset"] for r in got.collect()) == sorted({o for done in offsets[:i + 1] for o in done})
    seen = spark.read.parquet(os.path.join(scratch, "d", "seen", "table")).collect()
    assert sorted((r["first"], r["last"]) for r in seen) == [(0, 5), (7, 7), (70_000, 70_001)]


def test_event_time_stream_recovers_from_a_failed_micro_batch(spark, scratch, bid_feed, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter
    rows, src, paths = bid_feed
    publish(paths, src, "bids", 4)
    root = os.path.join(scratch, "auction")
    real_parquet = DataFrameWriter.parquet
    state = {"failed": False}

    def failing_parquet(self, path, *args, **kwargs):
        # fail once, after batch 2 has written its closed windows but not its state
        if "state_open/batch=2" in str(path) and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("simulated loss in the middle of a micro-batch")
        return real_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing_parquet)
    with pytest.raises(Exception):
        event_time.run_auction_windows(spark, table_stream(spark, src, "bids", glob="bids-*.parquet"), root,
                                       root + "/checkpoint")
    assert state["failed"]
    monkeypatch.setattr(DataFrameWriter, "parquet", real_parquet)
    event_time.run_auction_windows(spark, table_stream(spark, src, "bids", glob="bids-*.parquet"), root,
                                   root + "/checkpoint")
    event_time.flush(spark, root)
    marked = auction.with_lateness(spark.createDataFrame(rows, SCHEMAS["bids"]))
    got = streams.highest_from_partials(event_time.read_windows(spark, root))
    assert C.same(C.rows_of_spark(got), C.rows_of_spark(auction.window_highest(marked)))
    assert C.same(C.rows_of_spark(event_time.read_late(spark, root)), C.rows_of_spark(auction.late_bids(marked)))


def test_message_windows_count_records_from_a_lagging_partition(spark, scratch):
    # Invented chat records: the second file's partition lags the first by minutes.
    first = [("chat-lines", 0, i, "r1", f"alpha beta {i}", T0 + dt.timedelta(minutes=5, seconds=i)) for i in range(20)]
    second = [("chat-lines", 1, i, "r2", "beta gamma", T0 + dt.timedelta(minutes=1, seconds=i)) for i in range(20)]
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    paths = write_parts(spark, first, SCHEMAS["topic_messages"], os.path.join(scratch, "a"), "a", 1)
    paths += write_parts(spark, second, SCHEMAS["topic_messages"], os.path.join(scratch, "b"), "b", 1)
    publish(paths, src, "msgs", 2)
    got = streams.windowed_word_count(spark, src, glob="msgs-*.parquet", root=os.path.join(scratch, "w"))
    expect = streams._word_windows(spark.createDataFrame(first + second, SCHEMAS["topic_messages"]))
    assert C.same(C.rows_of_spark(got), C.rows_of_spark(expect))
    assert got.where("word = 'gamma'").groupBy().sum("count").first()[0] == 20


def test_rounds_stay_current_while_bids_keep_coming(spark, scratch):
    minute, start = 60_000, 1_772_323_200_000
    # invented bids: (minute, bidder, price); the late one at minute 10 joins the first two rounds
    deliveries = [[(0, "ann", 5.0), (20, "bo", 7.0), (20, None, 99.0)], [(10, "cy", 7.0)], [(31, "ann", 1.0), (31, "ann", 2.0)]]
    expected = [[("ann", 5.0, None, 1), ("bo", 7.0, None, 1)], [("cy", 7.0, 7.0, 3)],
                [("cy", 7.0, 7.0, 3), ("ann", 2.0, None, 1)]]
    src, root, seq = os.path.join(scratch, "src"), os.path.join(scratch, "rounds"), 0
    os.makedirs(src)
    running = lambda: streams.start_rounds(table_stream(spark, src, "bids", glob="*.parquet"), root, available_now=False)
    query = running()
    try:
        for i, (bids, rounds) in enumerate(zip(deliveries, expected)):
            rows = [(seq + k, start + m * minute, who, "p", price, T0) for k, (m, who, price) in enumerate(bids)]
            seq += len(rows)
            spark.createDataFrame(rows, SCHEMAS["bids"]).coalesce(1).write.mode("append").parquet(src)
            query.processAllAvailable()
            found = streams.current_rounds(spark, root).orderBy("round_start").collect()
            assert [(r["winner"], r["winning_price"], r["runner_up_price"], r["bidders"]) for r in found] == rounds
            if i == 1:
                query.stop()
                query = running()
    finally:
        query.stop()
