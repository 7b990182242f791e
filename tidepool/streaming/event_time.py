"""The event-time auction job as a stream with exact per-record lateness.

Spark's own watermark advances between micro-batches.  This job keeps the
semantics of a per-record watermark instead: every micro-batch continues from the
watermark and the open windows left by the previous one, both kept in a
versioned state table (one version per batch id).  Each micro-batch

1. marks its late bids against the carried watermark plus the bids before them,
2. folds the kept bids into the open windows' partial aggregates,
3. emits the windows the new watermark has closed and keeps the rest open.

Every output of batch ``b`` goes to folders named ``batch=b``, so a replayed batch
overwrites its own output.  At the end of input the still-open windows are
flushed; a flush is valid only while no later batch exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.event_time import mark_late, merge_partials, row_partials
from tidepool.streaming.sinks import batch_folders, last_batch, read_folders

PARTIAL_SCHEMA = ("product STRING, window_start_ms BIGINT, n BIGINT, max_value DOUBLE, "
                  "first STRUCT<seq: BIGINT, who: STRING, t: BIGINT>, "
                  "top STRUCT<price: DOUBLE, neg_seq: BIGINT, who: STRING, t: BIGINT>")
WATERMARK_SCHEMA = "watermark_ms BIGINT, late_bids BIGINT"
LATE_SCHEMA = "bid_seq BIGINT, product STRING, bid_time BIGINT, window_end BIGINT, watermark_ms BIGINT"


def _previous(spark: SparkSession, root: str, batch_id: int):
    """Watermark, number of late bids and open windows left by micro-batch ``batch_id - 1``
    (ids are consecutive, and every batch writes them), or ``(None, 0, None)`` before the first.
    Reading fails if that state is gone: starting afresh would repeat windows."""
    if batch_id == 0:
        return None, 0, None
    wm = spark.read.schema(WATERMARK_SCHEMA).parquet(f"{root}/state_watermark/batch={batch_id - 1}").first()
    open_windows = spark.read.schema(PARTIAL_SCHEMA).parquet(f"{root}/state_open/batch={batch_id - 1}")
    return wm["watermark_ms"], wm["late_bids"], open_windows


def run_auction_windows(spark: SparkSession, bids_stream: DataFrame, root: str, checkpoint: str,
                        window_ms: int = 5_000, available_now: bool = True):
    """Start (and for a bounded replay, finish) the event-time auction stream."""
    def one_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        s = batch.sparkSession
        prev_wm, late_bids, open_windows = _previous(s, root, batch_id)
        marked = mark_late(batch, "bid_seq", "bid_time", window_ms, prev_wm).cache()
        newest, late_now = marked.agg(F.max("bid_time"), F.count_if("late")).first()
        wm = prev_wm if newest is None else (newest if prev_wm is None else max(prev_wm, newest))
        parts = row_partials(marked.where(~F.col("late")), "product", "bid_seq", "bid_time", "price", "bidder")
        if open_windows is not None:
            parts = parts.unionByName(open_windows)
        merged = merge_partials(parts, "product").cache()
        closes = (F.col("window_start_ms") + window_ms <= F.lit(wm)) if wm is not None else F.lit(False)
        late = marked.where("late").select("bid_seq", "product", "bid_time",
                                           F.col("window_end_ms").alias("window_end"), "watermark_ms")
        outputs = {
            "windows": merged.where(closes),
            "state_open": merged.where(~closes),
            "state_watermark": s.createDataFrame([(wm, late_bids + late_now)], WATERMARK_SCHEMA),
            "late": late,
        }
        return outputs, [marked, merged]

    return batch_folders(bids_stream, one_batch, root, checkpoint, name=None, available_now=available_now)


def flush(spark: SparkSession, root: str) -> None:
    """End of input: emit every window still open after the last batch."""
    last = last_batch(spark, f"{root}/state_watermark")
    if last is not None:
        spark.read.schema(PARTIAL_SCHEMA).parquet(f"{root}/state_open/batch={last}") \
            .write.mode("overwrite").parquet(f"{root}/flushed/batch={last}")


def read_windows(spark: SparkSession, root: str) -> DataFrame:
    """Closed windows plus the flush of the last batch (partial-aggregate form)."""
    closed = read_folders(spark, f"{root}/windows", PARTIAL_SCHEMA)
    last = last_batch(spark, f"{root}/state_watermark")
    if last is None or last_batch(spark, f"{root}/flushed") != last:
        return closed
    return closed.unionByName(spark.read.schema(PARTIAL_SCHEMA).parquet(f"{root}/flushed/batch={last}"))


def late_count(spark: SparkSession, root: str) -> int:
    """How many late bids the stream has dropped so far."""
    return read_folders(spark, f"{root}/state_watermark", WATERMARK_SCHEMA).agg(F.max("late_bids")).first()[0] or 0


def read_late(spark: SparkSession, root: str) -> DataFrame:
    return read_folders(spark, f"{root}/late", LATE_SCHEMA)
