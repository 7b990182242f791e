"""Running a user's own Python logic over a table, Arrow-batched.

* ``row_function`` / ``row_filter`` - vectorised pandas UDFs in ``select`` / ``where``;
* ``flat_map`` - a function emitting zero or more rows per input row;
* ``partition_function`` - a function over each whole partition;
* ``pairwise_reduce`` - an associative, commutative combiner per key, run in two
  phases: each partition reduces its own rows per key, then the partial results
  of a key (at most one per partition) are shuffled together and combined - a
  hot key never sends its rows to one task;
* ``group_function`` - a function over each whole key group, which it gets in one piece or,
  if it is written for an iterator, in batches, so that the group need not fit in memory;
* ``map_with_setup`` - a setup step run once per task, or once for each part of the
  rows (load side data or settings), then a mapping over the batches.

The user's functions are plain Python on pandas objects; the helpers wrap them in
closures so the workers need nothing but pandas.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_function(fn: Callable[..., pd.Series | pd.DataFrame], return_type: str) -> Callable[..., Column]:
    """A column function from ``fn`` (pandas Series in, Series or DataFrame out);
    a struct ``return_type`` makes it return a record."""
    return F.pandas_udf(fn, return_type)


def row_filter(fn: Callable[..., pd.Series]) -> Callable[..., Column]:
    """A boolean column function for ``where``; a null result drops the row."""
    return F.pandas_udf(fn, "boolean")


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); each yielded tuple becomes an output row."""
    cols = [c.strip().split(" ")[0] for c in _top_level_fields(schema)]

    def run(batches):
        for pdf in batches:
            out = [t for rec in pdf.to_dict("records") for t in fn(rec)]
            yield pd.DataFrame(out, columns=cols)

    return df.mapInPandas(run, schema)


def partition_function(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each whole partition (its batches concatenated)."""
    def run(batches):
        parts = list(batches)
        if parts:
            yield fn(pd.concat(parts, ignore_index=True))

    return df.mapInPandas(run, schema)


def pairwise_reduce(df: DataFrame, key: str, value_cols: list[str], combine: Callable[[tuple, tuple], tuple],
                    schema: str) -> DataFrame:
    """Reduce the ``value_cols`` tuples of each key with ``combine`` (associative and
    commutative), partially per partition and then across partitions."""
    def reduce_frame(pdf: pd.DataFrame) -> pd.DataFrame:
        acc: dict = {}
        for k, *vals in pdf[[key, *value_cols]].itertuples(index=False, name=None):
            k = None if k is None or k != k else k   # one group for missing keys
            acc[k] = tuple(vals) if k not in acc else combine(acc[k], tuple(vals))
        return pd.DataFrame([(k, *v) for k, v in acc.items()], columns=[key, *value_cols])

    def partial(batches):
        done = None
        for pdf in batches:  # what is held is one row for each key, not the partition
            done = reduce_frame(pdf if done is None else pd.concat([done, pdf], ignore_index=True))
        if done is not None:
            yield done

    partials = df.select(key, *value_cols).mapInPandas(partial, schema)
    # Each key now has at most one partial row per input partition; co-locate a key's
    # partials and finish them with the same per-partition reduction.
    return partials.repartition(key).mapInPandas(partial, schema)


def group_function(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame]
                   | Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Apply ``fn`` to each whole key group; it may return any number of rows.

    A function annotated ``(Iterator[DataFrame]) -> Iterator[DataFrame]`` gets the group in batches."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def map_with_setup(df: DataFrame, setup: Callable[..., object], fn: Callable[[pd.DataFrame, object], pd.DataFrame],
                   schema: str, part: str | None = None) -> DataFrame:
    """Run ``setup`` once per task, then map every batch with ``fn(batch, context)``.

    With a column ``part``, ``setup`` gets a value of it and prepares for the rows with that value only.
    Rows are sorted by it, so a task holds one context at a time, and a part with very many rows is
    shared by several tasks."""
    def run(batches):
        context = None
        for pdf in batches:
            if context is None:
                context = setup()
            yield fn(pdf, context)

    def run_parts(batches):
        current, context = None, None
        for pdf in batches:
            for value, rows in pdf.groupby(part, sort=False):
                if context is None or value != current:
                    current, context = value, setup(value)
                yield fn(rows.drop(columns=part).reset_index(drop=True), context)

    if part is None:
        return df.mapInPandas(run, schema)
    return df.hint("rebalance", part).sortWithinPartitions(part).mapInPandas(run_parts, schema)


def _top_level_fields(schema: str) -> list[str]:
    fields, depth, cur = [], 0, ""
    for ch in schema:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            fields.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        fields.append(cur.strip())
    return fields
