"""Top-n and first-n per group.

``row_number() <= n`` over ``partitionBy(keys)`` is planned with a partial
``WindowGroupLimit`` before the shuffle, so each task ships at most ``n`` rows per
key and a hot key does not move all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, keys: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per ``keys`` in ``order`` and number them 1..n."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def first_n(df: DataFrame, order: list, n: int, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` overall, numbered 1..n (a distributed top-k)."""
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(position_col, F.row_number().over(w))
