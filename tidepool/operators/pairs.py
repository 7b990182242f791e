"""Counting how often two items are in one list, with work in proportion to the lists' lengths.

A list of n items has about n²/2 pairs.  Lists of up to ``SHORT`` items are turned into their
pairs.  Longer ones become rows of a 0/1 matrix, whose product with itself has all counts at
once: its cost for a list depends on the number of different items and not on the list's pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORT = 100
#: Items in the long lists that are counted together, and the rows and columns of the matrices in memory.
ITEMS_AT_ONCE, ROWS, COLUMNS = 4 << 20, 1024, 1024


def counted(lists: list[np.ndarray], columns: int = COLUMNS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(a, b, n)`` with a < b for the pairs in lists of distinct items, a block of columns against another at a time."""
    items, at = np.unique(np.concatenate(lists), return_inverse=True)
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    block = at // columns
    parts = [(row[block == k], at[block == k] - k * columns) for k in range(-(-len(items) // columns))]

    def matrix(part: tuple[np.ndarray, np.ndarray], first: int) -> np.ndarray:
        a, b = np.searchsorted(part[0], [first, first + ROWS])
        out = np.zeros((ROWS, columns), np.float32)
        out[part[0][a:b] - first, part[1][a:b]] = 1
        return out

    for i, left in enumerate(parts):
        for j in range(i, len(parts)):
            total = np.zeros((columns, columns), np.float32)  # exact, as there are far fewer than 2**24 lists
            for first in range(0, len(lists), ROWS):
                x = matrix(left, first)
                total += x.T @ (x if i == j else matrix(parts[j], first))
            a, b = np.nonzero(np.triu(total, 1) if i == j else total)
            if len(a):
                yield items[a + i * columns], items[b + j * columns], total[a, b].astype(np.int64)


def pair_counts(lists: DataFrame) -> DataFrame:
    """``(a, b, n)``: in how many of the ``lists`` both items are, for all pairs a < b that are in any.
    ``lists`` has one column ``own``, a sorted array of distinct numbers."""
    first = lists.where(F.size("own") <= SHORT).select("own", F.posexplode("own").alias("i", "a"))
    short = (first.select("a", F.explode(F.slice("own", F.col("i") + 2, F.size("own"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    schema = pa.schema([(c, pa.int64()) for c in "abn"])

    def count(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for columns in counted(held):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for own in batch.column(0):
                held.append(own.values.to_numpy())
                size += len(held[-1])
                if size >= ITEMS_AT_ONCE:
                    yield from count(held)
                    held, size = [], 0
        if held:
            yield from count(held)

    long = lists.where(F.size("own") > SHORT)
    items = long.agg(F.sum(F.size("own"))).first()[0] or 0
    long = long.repartition(items // ITEMS_AT_ONCE + 1).mapInArrow(run, "a bigint, b bigint, n bigint")
    # a part has each pair once, so there is nothing to add up before the shuffle
    return short.union(long).repartition("a", "b").groupBy("a", "b").agg(F.sum("n").alias("n"))
