"""Ordered scans (running totals, row numbers, running maxima) that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one
task; when one key holds a third of the data that task is the whole job.  These
scans cut the order column into fixed-width blocks instead:

1. aggregate each ``(key, block)`` - a partial aggregate, so hot keys are combined
   map-side before the shuffle;
2. scan the (small) per-block table per key to get the total of all earlier blocks;
3. scan inside each ``(key, block)`` - at most ``block_size`` rows per group when the
   order column is unique - and add the earlier-block total.

The block table is joined back on ``(key, block)``, the same keys the in-block
window is partitioned by, so the large side is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BLOCK = 1 << 20
MIN_BLOCK = 1 << 10

_COMBINE = {"sum": F.sum, "max": F.max, "count": F.count}
_MERGE = {"sum": F.sum, "max": F.max, "count": F.sum}


def auto_block_size(df: DataFrame, order: str, target_blocks: int | None = None) -> int:
    """A block width giving about ``target_blocks`` blocks over the range of ``order``,
    between ``MIN_BLOCK`` and ``MAX_BLOCK`` (so a block never holds more than
    ``MAX_BLOCK`` rows of a key when the order column is unique)."""
    if target_blocks is None:
        target_blocks = 4 * df.sparkSession.sparkContext.defaultParallelism
    lo_hi = df.agg(F.min(order), F.max(order)).first()
    if lo_hi is None or lo_hi[0] is None:
        return MIN_BLOCK
    span = int(lo_hi[1]) - int(lo_hi[0]) + 1
    return max(MIN_BLOCK, min(MAX_BLOCK, -(-span // target_blocks)))


def even_blocks(df: DataFrame, time: str, target_blocks: int | None = None) -> Column:
    """Blocks of a timestamp column that hold about the same number of rows, however uneven they
    are in time, so no block of any key has many more rows than ``1 / target_blocks`` of them all."""
    n = target_blocks or 4 * df.sparkSession.sparkContext.defaultParallelism
    cuts = df.agg(F.percentile_approx(F.unix_micros(time), [i / n for i in range(1, n)], 100 * n)).first()[0] or []
    points = F.array(*[F.lit(c).cast("bigint") for c in sorted(set(cuts))]).cast("array<bigint>")
    return F.size(F.filter(points, lambda c: c < F.unix_micros(time)))


def _default(dtype):
    """A non-null stand-in of the key's type (only paired with a null flag)."""
    from pyspark.sql import types as T
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(F.lit(0))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_seconds(F.lit(0)).cast(dtype)
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    raise ValueError(f"unsupported key type {dtype.simpleString()}")


def running(df: DataFrame, keys: list[str], order: str | list, value: str | Column | None, out: str,
            how: str = "sum", inclusive: bool = True, block_size: int | None = None,
            block: Column | None = None) -> DataFrame:
    """Add ``out``: the running ``how`` ("sum", "max" or "count") of ``value`` per ``keys``
    in ``order``, including the current row when ``inclusive``.  A running max over
    no rows is null; sums and counts start at 0.

    ``order`` is one integral column cut into ``block_size``-wide blocks (sized from
    the column's range when not given), or a list of order columns together with
    ``block``, an expression that never decreases along that order (for example a
    time bucket of its leading column).

    The input is shuffled once, by (keys, block), for the in-block scan; block
    totals are a partial aggregate, and the earlier-block totals are joined back
    on (keys, block).
    """
    return running_many(df, keys, order, [(value, out, how)], inclusive, block_size, block)


def running_many(df: DataFrame, keys: list[str], order: str | list, specs: list[tuple],
                 inclusive: bool = True, block_size: int | None = None, block: Column | None = None) -> DataFrame:
    """Several running aggregates in one pass: ``specs`` holds ``(value, out, how)``
    triples as in ``running``; all share one shuffle and one join."""
    for _, _, how in specs:
        if how not in _COMBINE:
            raise ValueError(f"unsupported running aggregate {how!r}")
    blk = "__blk"
    if block is None:
        if not isinstance(order, str):
            raise ValueError("a multi-column order needs a block expression")
        size = block_size or auto_block_size(df, order)
        block = F.col(order) - F.pmod(F.col(order), F.lit(size))
    order_cols = [order] if isinstance(order, str) else list(order)
    d = df.withColumn(blk, block)
    for j, (value, _, how) in enumerate(specs):
        val = F.lit(1) if how == "count" else (F.col(value) if isinstance(value, str) else value)
        d = d.withColumn(f"__v{j}", val)
    # Keys as plain non-null columns (value or type default, plus a null flag), so the
    # in-block window and the join back share one partitioning and null keys match.
    nk = []
    for i, k in enumerate(keys):
        d = d.withColumn(f"__k{i}", F.coalesce(F.col(k), _default(d.schema[k].dataType)))
        d = d.withColumn(f"__z{i}", F.col(k).isNull())
        nk += [f"__k{i}", f"__z{i}"]

    end = 0 if inclusive else -1
    inside = Window.partitionBy(*nk, blk).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    before = Window.partitionBy(*nk).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    # Block totals come from a partial aggregate of the input: only one row per
    # (key, block) per task is shuffled for them.
    per_block = d.groupBy(*nk, blk).agg(*[_COMBINE[how](f"__v{j}").alias(f"__bt{j}")
                                          for j, (_, _, how) in enumerate(specs)])
    earlier = per_block.select(*nk, blk, *[_MERGE[how](f"__bt{j}").over(before).alias(f"__prev{j}")
                                           for j, (_, _, how) in enumerate(specs)])
    for j, (_, _, how) in enumerate(specs):
        d = d.withColumn(f"__in{j}", _MERGE[how](f"__v{j}").over(inside))
    joined = d.join(earlier, on=[*nk, blk], how="left").drop(*nk)
    temp = [blk]
    for j, (_, out, how) in enumerate(specs):
        prev, inn = F.col(f"__prev{j}"), F.col(f"__in{j}")
        if how == "max":
            total = F.greatest(prev, inn)
        else:
            total = F.coalesce(prev, F.lit(0)) + F.coalesce(inn, F.lit(0))
            if how == "count":
                total = total.cast("bigint")
        joined = joined.withColumn(out, total)
        temp += [f"__v{j}", f"__in{j}", f"__prev{j}"]
    return joined.drop(*temp)


def row_numbers(df: DataFrame, keys: list[str], order: str, out: str,
                block_size: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``keys`` in ``order`` (unique per key)."""
    return running(df, keys, order, None, out, how="count", inclusive=True, block_size=block_size)
