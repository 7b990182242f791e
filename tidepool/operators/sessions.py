"""Gap-based sessions (activity bursts) without one task per key.

Events in the same ``gap``-wide epoch bucket are less than ``gap`` apart, so a
bucket always lies inside one session.  The events are therefore first reduced
to one row per ``(key, bucket)`` with a partial aggregate, and only those bucket
summaries - at most ``span / gap`` per key, however many events a key has - are
ordered per key to find where sessions break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def session_buckets(df: DataFrame, keys: list[str], time_units: str | Column, gap: int,
                    sums: dict[str, str | Column] | None = None) -> DataFrame:
    """One row per key and ``gap``-wide bucket: first and last time, events, and sums."""
    sums = sums or {}
    t = F.col(time_units) if isinstance(time_units, str) else time_units
    d = df.withColumn("__t", t)
    bucket = F.col("__t") - F.pmod(F.col("__t"), F.lit(gap))
    aggs = [F.min("__t").alias("__first"), F.max("__t").alias("__last"), F.count(F.lit(1)).alias("__n")]
    aggs += [F.sum(v if not isinstance(v, str) else F.col(v)).alias(f"__s_{name}") for name, v in sums.items()]
    return d.groupBy(*keys, bucket.alias("__b")).agg(*aggs)


def sessions_from_buckets(buckets: DataFrame, keys: list[str], gap: int, sums: list[str]) -> DataFrame:
    """Merge bucket summaries into sessions: a new session starts where the distance
    from the previous bucket's last event exceeds ``gap``."""
    w = Window.partitionBy(*keys).orderBy("__first")
    starts = F.coalesce((F.col("__first") - F.lag("__last").over(w)) > gap, F.lit(True))
    flagged = buckets.withColumn("__new", starts.cast("int"))
    flagged = flagged.withColumn(
        "__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = flagged.groupBy(*keys, "__sid").agg(
        F.min("__first").alias("first_t"), F.max("__last").alias("last_t"),
        F.sum("__n").alias("events"),
        *[F.sum(f"__s_{name}").alias(name) for name in sums])
    return out.drop("__sid")


def gap_sessions(df: DataFrame, keys: list[str], time_units: str | Column, gap: int,
                 sums: dict[str, str | Column] | None = None) -> DataFrame:
    """One row per key and session.

    ``time_units`` is an integral time column (any unit) and ``gap`` the largest
    allowed distance in the same unit; a larger distance starts a new session.
    Output columns: ``keys``, ``first_t``, ``last_t``, ``events`` and one column per
    entry of ``sums`` (sum of non-null values, null when all are null).
    """
    sums = sums or {}
    return sessions_from_buckets(session_buckets(df, keys, time_units, gap, sums), keys, gap, list(sums))
