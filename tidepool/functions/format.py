"""Text renderings of values, as written by the export jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_double_text(c) -> Column:
    """A double in the JVM's ``Double.toString`` form (100.0, 414.56, 9.99E8).

    Spark's cast of a double to string produces exactly that form.
    """
    return _col(c).cast("string")


def tuple_line(*cols) -> Column:
    """``(a,b,c)``: the fields' text joined by commas, nulls written as ``null``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
