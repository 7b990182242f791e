"""Small literal tables: parameters and lookup lists given as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def inline_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table made from literal rows; its size is the length of ``rows``."""
    return spark.createDataFrame(rows, schema)


def range_table(spark: SparkSession, start: int, end: int, inclusive: bool = False) -> DataFrame:
    """Integers ``start..end`` (``end`` included when ``inclusive``) in column ``id``."""
    return spark.range(start, end + 1 if inclusive else end)
