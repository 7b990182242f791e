"""Stream sinks with checkpoints.

* ``append_parquet`` - the file sink: rows are committed through the sink's own
  log, so a replayed micro-batch is never written twice.
* ``batch_folders`` - any per-batch function writing several tables, each batch to
  its own folder, idempotently.

Tables that are kept current in place are in ``streaming.tables``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def _start(writer, name: str | None, available_now: bool, wait: bool) -> StreamingQuery:
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    q = writer.start()
    if wait and available_now:
        q.awaitTermination()
    return q


def start_stream(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that reads what has arrived and stops, or one that runs on until it is stopped."""
    return _start(writer.option("checkpointLocation", checkpoint), None, available_now, True)


def append_parquet(df: DataFrame, table: str, checkpoint: str, name: str | None = None,
                   available_now: bool = True, wait: bool = True) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("path", table) \
        .option("checkpointLocation", checkpoint)
    return _start(w, name, available_now, wait)


def append_table(df: DataFrame, name: str, path: str, checkpoint: str, available_now: bool = True,
                 wait: bool = True) -> StreamingQuery:
    """Append to the catalogue table ``name`` stored at ``path`` (created on first use),
    through the file sink's commit log."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint) \
        .option("path", path)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    q = w.toTable(name)
    if wait and available_now:
        q.awaitTermination()
    return q


def batch_folders(df: DataFrame, fn: Callable[[DataFrame, int], dict[str, DataFrame]], root: str,
                  checkpoint: str, name: str | None = None, available_now: bool = True,
                  wait: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Run ``fn`` on every micro-batch; each returned DataFrame is written to
    ``<root>/<table>/batch=<id>``, replacing that folder if the batch is replayed.
    ``fn`` may also return ``(outputs, cached)``: the cached DataFrames are released
    once the outputs are written.  A third element is called before that."""
    def write(batch: DataFrame, batch_id: int) -> None:
        result = fn(batch, batch_id)
        outputs, cached, *after = result if isinstance(result, tuple) else (result, [])
        try:
            for table, out in outputs.items():
                out.write.mode("overwrite").parquet(f"{root}/{table}/batch={batch_id}")
            for step in after:
                step()
        finally:
            for df in cached:
                df.unpersist()

    w = df.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(w, name, available_now, wait)


def read_folders(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a table written as ``batch=<id>`` folders (without the batch column); it is
    empty when nothing has been written yet."""
    if last_batch(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The largest batch id with rows in a table of ``batch=<id>`` folders, or ``None``."""
    try:
        return spark.read.parquet(path).agg(F.max("batch")).first()[0]
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
