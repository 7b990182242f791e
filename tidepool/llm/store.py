"""Intermediate tables in the shared folder.

Writing a step's result and reading it back cuts the lineage, so a lost executor
costs a re-read and not a re-computation, and gives later joins the true size of
each side: Spark then broadcasts only what is below its own byte threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidepool.session import job_dir


def saved(df: DataFrame, what: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read again."""
    path = job_dir(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
