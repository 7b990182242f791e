"""Tables that streams keep current in place.

A table lies in folders ``part=<n>``.  A micro-batch reads only the parts its changes fall in,
combines old rows and changes, and replaces these parts; the others stay untouched, and anyone
who reads ``<root>/table`` finds the current rows.

The new parts are first written beside the table.  A step that fails before they are complete
starts again from the untouched table; one that fails later only repeats the replacing.  Steps
are numbered, and one that has been done is not done again, so each change counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidepool.streaming.sinks import last_batch, start_stream

#: Parts of a table whose rows are spread by a hash of their keys.  Fixed once a table exists.
PARTS = 32
#: Windows that start, or rows whose time lies, within so many seconds share a part.  Also fixed once a table exists.
WINDOW_SPAN = 6 * 3600


def read_current(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current rows of the table below ``root``, none before its first update."""
    finish_update(spark, root)
    return _read(spark, f"{root}/table", schema).select(schema.names)


def _read(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _noted(spark: SparkSession, path: str) -> int:
    return max((r["step"] for r in _read(spark, path, "step BIGINT").collect()), default=-1)


def _note(spark: SparkSession, path: str, step: int) -> None:
    spark.range(step, step + 1, numPartitions=1).toDF("step").write.mode("overwrite").parquet(path)


def finish_update(spark: SparkSession, root: str) -> int:
    """Replace the parts that an interrupted step had ready; returns the last step done, or -1."""
    ready = _noted(spark, f"{root}/ready")
    if ready != _noted(spark, f"{root}/done"):
        _replace_parts(spark, root, ready)
    return ready


def _replace_parts(spark: SparkSession, root: str, step: int) -> None:
    new = spark.read.parquet(f"{root}/new_parts")
    (new.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(f"{root}/table"))
    _note(spark, f"{root}/done", step)


def update_table(root: str, step: int, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], part: Column,
                 cached: bool = False) -> None:
    """Step number ``step`` of the table below ``root``: ``combine(old, changes)`` becomes the content of
    the parts that ``changes`` fall in.  ``part`` gives each row's part; all rows that are combined must share it.
    ``changes`` are read twice and cached for that, unless the caller has them ``cached``.
    """
    spark = changes.sparkSession
    if step <= finish_update(spark, root):
        return
    changes = changes.withColumn("part", part.cast("bigint"))
    if not cached:
        changes.cache()
    try:
        touched = [r[0] for r in changes.select("part").distinct().collect()]
        if touched:
            old = _read(spark, f"{root}/table", changes.schema).where(F.col("part").isin(touched))
            new = combine(old.drop("part"), changes.drop("part")).withColumn("part", part.cast("bigint"))
            new.write.mode("overwrite").parquet(f"{root}/new_parts")
            _note(spark, f"{root}/ready", step)
            _replace_parts(spark, root, step)
    finally:
        if not cached:
            changes.unpersist()


def key_part(keys: list[str]) -> Column:
    """A part for each key, by its hash."""
    return F.pmod(F.xxhash64(*keys), F.lit(PARTS))


def time_part(seconds: Column) -> Column:
    """A part for each ``WINDOW_SPAN`` of a time, given in seconds since 1970; rows without a time share one."""
    return F.coalesce(F.floor(seconds / WINDOW_SPAN), F.lit(-1))


def merge_stream(stream: DataFrame, merge: Callable[[DataFrame], DataFrame], part: Column, root: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep ``<root>/table`` current with ``merge`` of all rows so far.  ``merge`` keeps the columns, gets stored rows
    together with new ones, and puts only rows of the same ``part`` together."""
    def write(batch: DataFrame, batch_id: int) -> None:
        update_table(root, batch_id, batch, lambda old, new: merge(old.unionByName(new)), part)

    return start_stream(stream.writeStream.foreachBatch(write), f"{root}/checkpoint", available_now)


def upsert_stream(stream: DataFrame, keys: list[str], root: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``<root>/table`` current with a stream of changed rows: the latest row of each of ``keys`` counts."""
    values = [c for c in stream.columns if c not in keys]

    def latest(old: DataFrame, changes: DataFrame) -> DataFrame:
        rows = old.withColumn("new", F.lit(0)).unionByName(changes.withColumn("new", F.lit(1)))
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "new").alias("v")).select(*keys, "v.*").select(*stream.columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        update_table(root, batch_id, batch, latest, key_part(keys))

    return start_stream(stream.writeStream.outputMode("update").foreachBatch(write), f"{root}/checkpoint", available_now)


def merge_intervals(rows: DataFrame, keys: list[str], gap: int, first: str, last: str, sums: list[str]) -> DataFrame:
    """Join intervals of a key that overlap or lie at most ``gap`` apart; ``sums`` are added up."""
    order = Window.partitionBy(*keys).orderBy(first, last)
    reach = F.max(last).over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col(first) - reach > gap, F.lit(True)).cast("int")
    numbered = rows.withColumn("__apart", apart).withColumn("__n", F.sum("__apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*keys, "__n").agg(F.min(first).alias(first), F.max(last).alias(last), *[F.sum(c).alias(c) for c in sums])
    return merged.select(*rows.columns)


def interval_stream(stream: DataFrame, intervals: Callable[[DataFrame], DataFrame], keys: list[str], gap: int, first: str, last: str,
                    sums: list[str], root: str, available_now: bool = True) -> StreamingQuery:
    """Keep a table of the intervals of each key.  ``intervals`` makes them from a micro-batch; those at most
    ``gap`` apart from stored ones are joined with them, also when they arrive late and close a gap."""
    def write(batch: DataFrame, batch_id: int) -> None:
        update_table(root, batch_id, intervals(batch), lambda old, new: merge_intervals(old.unionByName(new), keys, gap, first, last, sums),
                     key_part(keys))

    return start_stream(stream.writeStream.foreachBatch(write), f"{root}/checkpoint", available_now)


# ------------------------------------------------------------------ windows

def _merge_windows(rows: DataFrame, by: list[str], merge: dict[str, Column]) -> DataFrame:
    """One row for each window."""
    merged = rows.groupBy(*by).agg(*[merge.get(c, F.sum(c)).alias(c) for c in rows.columns if c not in by])
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in rows.schema])


def _publish(root: str, step: int, windows: DataFrame, by: list[str], merge: dict[str, Column], cached: bool = False) -> None:
    """Add closed windows to the table, by the time they start.  Its column ``corrections`` counts how often
    late rows changed a window after it was written; new rows have none yet."""
    late = (F.count(F.lit(1)) > F.count("corrections")).cast("bigint")
    merge = merge | {"corrections": F.coalesce(F.max("corrections") + late, F.lit(0))}
    update_table(root, step, windows.withColumn("corrections", F.lit(None).cast("bigint")),
                 lambda old, new: _merge_windows(old.unionByName(new), by, merge), time_part(F.unix_seconds("window_start")), cached)


def window_stream(stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], keys: list[str], merge: dict[str, Column],
                  root: str, available_now: bool = True) -> StreamingQuery:
    """Write each window of a stream to ``<root>/table`` once, when it closes.

    ``aggregate`` maps rows to ``keys``, ``window_start``, ``window_end`` and values; ``merge`` says how values of
    one window combine, the others are summed.  A window closes when a row of a window that starts at or after
    its end has arrived, and at the end of a run that stops with its input.  Until then its values wait in
    ``<root>/open``.  Rows that come later correct the written window and count in ``corrections``.
    """
    by = [*keys, "window_start", "window_end"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = finish_update(spark, root)
        if done >= 2 * batch_id:  # finished before a stop
            return
        waiting = aggregate(batch)
        # steps are even for micro-batches and odd for the end of a run, which leaves no window open
        if batch_id and done != 2 * batch_id - 1:
            waiting = waiting.unionByName(_read(spark, f"{root}/open/batch={batch_id - 1}", waiting.schema))
        waiting = waiting.cache()
        try:
            newest = waiting.agg(F.max("window_start")).first()[0]
            closed = F.coalesce(F.col("window_end") <= F.lit(newest), F.lit(False))
            _merge_windows(waiting.where(~closed), by, merge).write.mode("overwrite").parquet(f"{root}/open/batch={batch_id}")
            _publish(root, 2 * batch_id, waiting.where(closed), by, merge, cached=True)
        finally:
            waiting.unpersist()

    query = start_stream(stream.writeStream.foreachBatch(write), f"{root}/checkpoint", available_now)
    if available_now:
        spark, last = stream.sparkSession, last_batch(stream.sparkSession, f"{root}/open")
        if last is not None:
            _publish(root, 2 * last + 1, spark.read.parquet(f"{root}/open/batch={last}").drop("corrections"), by, merge)
    return query
