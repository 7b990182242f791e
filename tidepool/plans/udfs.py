"""Jobs that run a user's own Python functions over the tables (see
``tidepool.operators.udfs``).  Each job shows one kind of function with a small,
typical piece of user logic; the same results can be written with built-in
columns, which is how the tests check them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.joins import first_match_lookup
from tidepool.operators.udfs import (flat_map, group_function, map_with_setup, pairwise_reduce,
                                     partition_function, row_filter, row_function)
from tidepool.session import arrow_path, job_dir
from tidepool.sources.tables import read_table


# --------------------------------------------------------------------------- row function

def bid_record(product: pd.Series, price: pd.Series) -> pd.DataFrame:
    """User logic: a clean product code (trimmed, lower case) and the price in whole cents."""
    code = product.str.strip().str.lower()
    cents = (price * 100).round().astype("Int64")
    return pd.DataFrame({"code": code, "cents": cents})


def custom_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bid mapped by a user's function returning a record (code, cents)."""
    fn = row_function(bid_record, "code STRING, cents BIGINT")
    b = read_table(spark, data_dir, "bids", ["bid_seq", "product", "price"])
    r = b.select("bid_seq", fn("product", "price").alias("r"))
    return r.select("bid_seq", "r.code", "r.cents")


# --------------------------------------------------------------------------- predicate

def plausible_price(price: pd.Series) -> pd.Series:
    """User predicate: a price is plausible when it is positive and below one million."""
    return (price > 0) & (price < 1_000_000)


def custom_filter_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids kept by a user's predicate (plausible prices)."""
    keep = row_filter(plausible_price)
    return read_table(spark, data_dir, "bids").where(keep("price"))


# --------------------------------------------------------------------------- flat map

_SENTENCE_END = re.compile(r"[.!?]+")


def sentences(rec: dict):
    """User logic: the non-blank sentences of a message, numbered from 0."""
    text = rec["msg_value"]
    if text is None:
        return
    n = 0
    for part in _SENTENCE_END.split(text):
        s = part.strip()
        if s:
            yield (rec["kafka_partition"], rec["msg_offset"], n, s)
            n += 1


def custom_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages split into sentences by a user's function (zero or more rows per message)."""
    m = read_table(spark, data_dir, "topic_messages", ["kafka_partition", "msg_offset", "msg_value"])
    return flat_map(m, sentences, "kafka_partition INT, msg_offset BIGINT, sentence_no INT, sentence STRING")


# --------------------------------------------------------------------------- per partition

def line_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """User logic over a whole partition: lines, blank lines, and the line_seq range."""
    blank = pdf["line"].fillna("").str.strip().eq("")
    return pd.DataFrame({"lines": [len(pdf)], "blank_lines": [int(blank.sum())],
                         "first_seq": [int(pdf["line_seq"].min())], "last_seq": [int(pdf["line_seq"].max())]})


def custom_partition_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition of the sensor lines: a user's summary of the whole partition."""
    s = read_table(spark, data_dir, "sensor_lines", ["line_seq", "line"])
    return partition_function(s, line_stats, "lines BIGINT, blank_lines BIGINT, first_seq BIGINT, last_seq BIGINT")


# --------------------------------------------------------------------------- pairwise reduce

def combine_bids(a: tuple, b: tuple) -> tuple:
    """User combiner over (bids, total, highest): associative and commutative."""
    return (a[0] + b[0], a[1] + b[1], max(a[2], b[2]))


def custom_pairwise_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, bids combined pairwise by a user's function into (bids, total, highest)."""
    b = read_table(spark, data_dir, "bids", ["product", "price"]).where(F.col("price").isNotNull())
    b = b.select("product", F.lit(1).cast("bigint").alias("bids"), F.col("price").alias("total"),
                 F.col("price").alias("highest"))
    return pairwise_reduce(b, "product", ["bids", "total", "highest"], combine_bids,
                           "product STRING, bids BIGINT, total DOUBLE, highest DOUBLE")


# --------------------------------------------------------------------------- per group

def price_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """User logic over a product's bids: how many there are from each power of ten to the next, and the
    highest of them.  It keeps one row for each power, however many bids come."""
    steps: dict[float, tuple[int, float]] = {}
    product = None
    for pdf in batches:
        product = pdf["product"].iloc[0]
        prices = pdf["price"].to_numpy("float64")
        prices = prices[np.isfinite(prices) & (prices > 0)]
        for power, found in pd.Series(prices).groupby(np.floor(np.log10(prices))):
            n, highest = steps.get(power, (0, 0.0))
            steps[power] = n + len(found), max(highest, found.max())
    yield pd.DataFrame([(product, 10.0 ** p, n, highest) for p, (n, highest) in sorted(steps.items())],
                       columns=["product", "from_price", "bids", "highest"])


def custom_group_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user's function over all bids on a product: its bids by order of magnitude of the price.
    The function reads a group in batches, so a popular product needs no more memory than others."""
    b = read_table(spark, data_dir, "bids", ["product", "price"])
    return group_function(b, ["product"], price_steps, "product STRING, from_price DOUBLE, bids BIGINT, highest DOUBLE")


# --------------------------------------------------------------------------- map with setup

def custom_map_with_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workers' pay from a month lookup that is loaded part by part.

    Spark reduces the lookup list to its first entry per lower-cased name and writes it to the
    shared folder, cut into parts by a hash of the name.  Workers are dealt to tasks by the same
    hash; the setup for a part reads that part's names, and the user's function maps its workers with them."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = lambda name: F.pmod(F.xxhash64(name), F.lit(parts)).alias("part")
    months = read_table(spark, data_dir, "worker_months")
    first = first_match_lookup(months, F.lower("name"), "entry_seq", ["months"])
    path = job_dir(spark, "custom_map_with_setup") + "/lookup"
    first.select("*", part("__key")).hint("rebalance", "part").write.partitionBy("part").parquet(path)
    location = arrow_path(path)

    def setup(part: int) -> dict:
        import pyarrow.parquet as pq
        try:
            t = pq.read_table(f"{location}/part={part}", partitioning=None).to_pandas()
        except FileNotFoundError:  # no names in this part
            return {}
        return dict(zip(t["__key"], t["months"]))

    def pay(pdf: pd.DataFrame, lookup: dict) -> pd.DataFrame:
        m = pdf["name"].str.lower().map(lookup).astype("float64")
        return pd.DataFrame({"worker_id": pdf["worker_id"], "name": pdf["name"],
                             "months": m.astype("Int64"), "pay": pdf["monthly_salary"] * m})

    w = read_table(spark, data_dir, "workers", ["worker_id", "name", "monthly_salary"]).select("*", part(F.lower("name")))
    return map_with_setup(w, setup, pay, "worker_id BIGINT, name STRING, months BIGINT, pay DOUBLE", part="part")
