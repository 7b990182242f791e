"""Event-time windows with per-record watermarks.

Records are taken in arrival order (``seq``); the watermark a record meets is the
largest event time among records that arrived before it, so a record is late
when its window has already ended at that watermark.  The watermark is a
blocked running max (``tidepool.operators.scans``) and can start from the
watermark reached by earlier input, which is how a micro-batch continues the
previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.time import epoch_ms_bucket
from tidepool.operators.scans import running


def mark_late(df: DataFrame, seq: str, time_ms: str, window_ms: int,
              initial_watermark: int | None = None) -> DataFrame:
    """Add ``window_start_ms``, ``window_end_ms``, ``watermark_ms`` and ``late``."""
    d = df.withColumn("window_start_ms", epoch_ms_bucket(time_ms, window_ms))
    d = d.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(window_ms))
    d = running(d, [], seq, time_ms, "watermark_ms", how="max", inclusive=False)
    if initial_watermark is not None:
        d = d.withColumn("watermark_ms", F.greatest(F.col("watermark_ms"), F.lit(initial_watermark).cast("bigint")))
    return d.withColumn("late", F.coalesce(F.col("window_end_ms") <= F.col("watermark_ms"), F.lit(False)))


# Partial window state kept for open windows: count, highest price, the first kept
# record and the highest priced record (smallest seq on ties).
def row_partials(kept: DataFrame, key: str, seq: str, time_ms: str, value: str, who: str) -> DataFrame:
    """Each record as a one-row partial, to be merged with other partials in one
    aggregation (the merge aggregates partially before its shuffle)."""
    top = F.when(F.col(value).isNotNull(),
                 F.struct(F.col(value).alias("price"), (-F.col(seq)).alias("neg_seq"),
                          F.col(who).alias("who"), F.col(time_ms).alias("t")))
    first = F.struct(F.col(seq).alias("seq"), F.col(who).alias("who"), F.col(time_ms).alias("t"))
    return kept.select(key, "window_start_ms", F.lit(1).cast("bigint").alias("n"), F.col(value).alias("max_value"),
                       first.alias("first"), top.alias("top"))


def merge_partials(parts: DataFrame, key: str) -> DataFrame:
    return parts.groupBy(key, "window_start_ms").agg(
        F.sum("n").alias("n"), F.max("max_value").alias("max_value"),
        F.min("first").alias("first"), F.max("top").alias("top"))
