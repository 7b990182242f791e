"""Results for every record of a stream that continue across micro-batches.

Spark's streaming aggregates emit once per micro-batch; the jobs here number and sum the
records of each key one by one.  A micro-batch does so for its own rows with the blocked
scans of ``operators.scans``, which spread a hot key over many tasks, and adds what the
micro-batches before it left: the last few records of each key, with their numbers and
totals.  They are stored as one table per batch id, so a replayed batch starts from the
same state, and a lost state is an error, not a fresh start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.scans import running_many
from tidepool.streaming.sinks import batch_folders


def numbered_stream(stream: DataFrame, key: str, order: str | list[str], value: str | None,
                    emit: Callable[[DataFrame, DataFrame], DataFrame], root: str, keep: int = 1,
                    block: Callable[[DataFrame], Column] | None = None) -> StreamingQuery:
    """Number the records of each ``key`` in ``order`` (``n`` = 1, 2, ...) and sum ``value``
    up to each (``total``; the number itself without ``value``).

    ``emit`` gets the new records and the last ``keep`` earlier ones of each key, both with
    ``n`` and ``total``; what it returns is added to the table ``<root>/table``.  ``order`` is that
    of ``running``, and ``block`` gives its block for a micro-batch.  With a single order column, a record that comes in a
    later micro-batch than its key's next one is an error, as its totals would be wrong;
    with several, the order across micro-batches is that of arrival.
    """
    def one_batch(batch: DataFrame, batch_id: int):
        specs = [(None, "n", "count")] + ([(value, "total", "sum")] if value else [])
        new = running_many(batch, [key], order, specs, block=block and block(batch))
        if not value:
            new = new.withColumn("total", F.col("n"))
        if batch_id == 0:
            past = batch.sparkSession.createDataFrame([], new.schema)
        else:
            past = batch.sparkSession.read.schema(new.schema).parquet(f"{root}/state/batch={batch_id - 1}")
            new = _continued(new, past, key, order)
        new = new.cache()
        known = past.unionByName(new)
        newest = known.groupBy(key).agg(F.max("n").alias("__n"))
        state = known.join(newest, key).where(F.col("n") > F.col("__n") - keep).select(*known.columns)
        return {"table": emit(new, past), "state": state}, [new]

    return batch_folders(stream, one_batch, root, f"{root}/checkpoint")


def _continued(new: DataFrame, past: DataFrame, key: str, order: str | list[str]) -> DataFrame:
    """``new`` with numbers and totals that go on from the last record of each key in ``past``."""
    at = F.col(order) if isinstance(order, str) else F.lit(None)
    last = past.groupBy(key).agg(F.max("n").alias("__n"), F.max_by("total", "n").alias("__total"), F.max(at).alias("__at"))
    n = F.col("n") + F.coalesce("__n", F.lit(0))
    if isinstance(order, str):
        n = F.when(at < F.col("__at"), F.raise_error(F.lit(f"a record arrived after one with a larger {order}"))).otherwise(n)
    total = F.col("total") + F.coalesce("__total", F.lit(0))
    return new.join(last, key, "left").withColumns({"n": n, "total": total}).select(*new.columns)
