"""The stored input tables and their schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers select
only the columns a job needs, so the scan prunes the rest and pushes filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import session_setting

SCHEMAS = {
    "bids": "bid_seq BIGINT, bid_time BIGINT, bidder STRING, product STRING, price DOUBLE, received_at TIMESTAMP",
    "sensor_lines": "line_seq BIGINT, received_at TIMESTAMP, line STRING",
    "topic_messages": ("topic STRING, kafka_partition INT, msg_offset BIGINT, msg_key STRING, "
                       "msg_value STRING, msg_time TIMESTAMP"),
    "payment_csv_lines": "file_name STRING, line_no BIGINT, line STRING",
    "students": "stuid BIGINT, stuname STRING, stuaddr STRING, stusex STRING",
    "workers": "worker_id BIGINT, name STRING, monthly_salary DOUBLE, dept STRING",
    "worker_months": "entry_seq BIGINT, name STRING, months INT",
    "month_lines": "line_no BIGINT, line STRING",
    "products": ("product STRING, category STRING, points INT, weight DOUBLE, title STRING, "
                 "listed_at TIMESTAMP"),
    "categories": "category STRING, weight DOUBLE, label STRING",
    "sensors": "sensor_id BIGINT, x DOUBLE, y DOUBLE, site STRUCT<road: STRING, km: DOUBLE>",
}

BID_COLUMNS = ["bid_seq", "bid_time", "bidder", "product", "price", "received_at"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``, optionally only ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


@contextmanager
def in_parts(table: DataFrame, parts: int) -> Iterator[DataFrame]:
    """A stored table in exactly ``parts`` partitions, none without rows if there are enough, for use
    within the ``with`` block.

    Each partition reads its share of the table's files itself, so no rows are shuffled.  Only when the
    files cannot be shared out evenly, such as a single small one, are rows dealt out by a shuffle.
    """
    # Which split size shares the rows out evenly depends on the files and their row groups.
    # Counting rows reads only the files' footers, under the same setting as the later use.
    for splits in (parts, 4 * parts, 16 * parts):
        with session_setting(table.sparkSession, "spark.sql.files.minPartitionNum", splits):
            shares = table.coalesce(parts)
            rows = [r["count"] for r in shares.groupBy(F.spark_partition_id()).count().collect()]
            if len(rows) == parts and max(rows) * parts <= 1.5 * sum(rows):
                yield shares
                return
    yield table.repartition(parts)
