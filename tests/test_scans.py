"""Blocked scans and bucketed sessions equal their one-task definitions."""

import random

import pandas as pd
from pyspark.sql import functions as F

from tidepool.operators.scans import even_blocks, row_numbers, running
from tidepool.operators.sessions import gap_sessions
from tidepool.operators.topn import first_n, top_n


def make_rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None])
        rows.append((seq * 3, key, rnd.randint(-5, 20), rnd.randint(0, 10_000)))
    return rows


def test_running_sum_count_and_max_match_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "seq bigint, k string, v int, t bigint")
    out = running(df, ["k"], "seq", "v", "s", how="sum", block_size=50)
    out = running(out, ["k"], "seq", None, "n", how="count", block_size=37)
    out = running(out, [], "seq", "t", "m", how="max", inclusive=False, block_size=64)
    got = {r["seq"]: (r["s"], r["n"], r["m"]) for r in out.collect()}

    pdf = pd.DataFrame(rows, columns=["seq", "k", "v", "t"]).sort_values("seq")
    sums, counts, best = {}, {}, None
    for seq, k, v, t in pdf.itertuples(index=False):
        sums[k] = sums.get(k, 0) + v
        counts[k] = counts.get(k, 0) + 1
        assert got[seq] == (sums[k], counts[k], best), seq
        best = t if best is None else max(best, t)


def test_row_numbers_with_multi_column_order(spark):
    rows = [(1, "x", 10, 0), (1, "x", 10, 1), (2, "x", 5, 0), (1, "y", 3, 0), (1, "x", 4, 2)]
    df = spark.createDataFrame(rows, "t int, w string, o int, p int")
    out = running(df, ["w"], ["t", "o", "p"], None, "n", how="count", block=F.col("t"))
    got = sorted((r["w"], r["t"], r["o"], r["p"], r["n"]) for r in out.collect())
    assert got == [("x", 1, 4, 2, 1), ("x", 1, 10, 0, 2), ("x", 1, 10, 1, 3), ("x", 2, 5, 0, 4), ("y", 1, 3, 0, 1)]


def test_row_numbers_empty_input(spark):
    df = spark.createDataFrame([], "seq bigint, k string")
    assert row_numbers(df, ["k"], "seq", "n").count() == 0


def test_gap_sessions_match_sequential_definition(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b"]), rnd.randint(0, 5000), rnd.choice([1.0, None, 2.5])) for _ in range(300)]
    rows += [("e", 0, 1.0), ("e", 600, 1.0), ("e", 1201, None)]   # exactly one gap apart joins
    df = spark.createDataFrame(rows, "k string, t bigint, p double")
    got = sorted((tuple(r) for r in gap_sessions(df, ["k"], "t", 600, sums={"p": "p"})
                  .select("k", "first_t", "last_t", "events", "p").collect()), key=repr)

    want = []
    for k in sorted({r[0] for r in rows}):
        ev = sorted(((t, p) for kk, t, p in rows if kk == k), key=lambda e: e[0])
        cur = None
        for t, p in ev:
            if cur is None or t - cur[2] > 600:
                if cur:
                    want.append(tuple(cur))
                cur = [k, t, t, 0, None]
            cur[2] = t
            cur[3] += 1
            if p is not None:
                cur[4] = (cur[4] or 0) + p
        want.append(tuple(cur))
    assert got == sorted(want, key=repr)
    assert ("e", 0, 600, 2, 2.0) in got and ("e", 1201, 1201, 1, None) in got


def test_top_n_and_first_n(spark):
    df = spark.createDataFrame([("a", 3, 1), ("a", 5, 2), ("a", 5, 3), ("b", 1, 4), ("a", None, 5)],
                               "k string, v int, s int")
    t = top_n(df, ["k"], [F.col("v").desc_nulls_last(), F.col("s")], 2)
    assert sorted((r["k"], r["rank"], r["s"]) for r in t.collect()) == [("a", 1, 2), ("a", 2, 3), ("b", 1, 4)]
    f = first_n(df, [F.col("s").desc()], 2)
    assert [(r["position"], r["s"]) for r in f.orderBy("position").collect()] == [(1, 5), (2, 4)]


def test_ordered_fold_by_blocks_equals_sequential_fold(spark):
    from tidepool.plans.traffic import ordered_fold
    rnd = random.Random(9)
    rows = []
    for seq in range(1, 400):
        g = rnd.choice(["a", "b"])
        v = rnd.choice([0, 1, 2, 3, -3, 7, 2 ** 31 - 1, -(2 ** 31), 6])
        rows.append((seq, g, v))
    df = spark.createDataFrame(rows, "line_seq bigint, g string, car_count int")

    def wrap(x):
        x &= (1 << 64) - 1
        return x - (1 << 64) if x >= 1 << 63 else x

    want = {}
    for seq, g, v in rows:
        if g not in want:
            want[g] = v
        else:
            want[g] = wrap(want[g] + v) if want[g] % 2 == 0 else wrap(want[g] * v)
    for size in (1, 5, 64, 1 << 16):
        got = {r["g"]: r["folded"] for r in ordered_fold(df, ["g"], block_size=size).collect()}
        assert got == want, size


def test_running_with_date_and_timestamp_keys(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1, t0, dt.date(2026, 3, 1), 2), (2, t0, dt.date(2026, 3, 1), 3), (3, None, None, 4), (4, None, None, 5)]
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp, d date, v int")
    got = {r["seq"]: r["s"] for r in running(df, ["ts", "d"], "seq", "v", "s", block_size=1).collect()}
    assert got == {1: 2, 2: 5, 3: 4, 4: 9}


def test_blocks_hold_equal_shares_of_a_busy_moment(spark):
    # 9 of 10 rows fall into one minute of a day
    df = spark.range(20_000).select(F.timestamp_millis(F.when(F.col("id") % 10 == 0, F.col("id") * 4320).otherwise(F.col("id") * 3)).alias("t"))
    shares = df.groupBy(even_blocks(df, "t", 20).alias("b")).count().collect()
    assert len(shares) == 20 and max(r["count"] for r in shares) < 1500
    assert df.limit(0).groupBy(even_blocks(df.limit(0), "t")).count().collect() == []
