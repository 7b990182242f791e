"""Auction jobs over the bid feed (``bids``) and the product catalogue.

The feed is large and skewed: one product draws about a tenth of all bids,
some bids arrive hours late, and about 2% are redeliveries.  Grouped results
use partial aggregation (hot keys are combined before the shuffle), per-group
top-n uses a partial group limit, and order-dependent logic (late-bid
detection) uses the blocked scans of ``tidepool.operators.scans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.format import tuple_line
from tidepool.functions.time import epoch_ms_bucket
from tidepool.llm.store import saved
from tidepool.operators.joins import hinted_join
from tidepool.operators.event_time import mark_late
from tidepool.operators.pairs import pair_counts
from tidepool.operators.scans import running
from tidepool.operators.sessions import gap_sessions
from tidepool.operators.topn import first_n, top_n
from tidepool.session import job_dir
from tidepool.sinks.files import (read_by_key, read_delimited, write_by_key, write_delimited, write_lines,
                                  write_sorted_within)
from tidepool.sources.inline import inline_table, range_table
from tidepool.sources.tables import BID_COLUMNS, SCHEMAS, in_parts, read_table

WINDOW_MS = 5_000
SESSION_GAP_MS = 600_000
MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 86_400_000


def bids(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "bids", columns)


# --------------------------------------------------------------------------- summaries

def bid_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-feed row count and min / max / sum of non-null prices (one row, also on empty input)."""
    return price_summary(bids(spark, data_dir, ["price"]))


def price_summary(b: DataFrame) -> DataFrame:
    return b.agg(F.count(F.lit(1)).alias("bids"), F.count("price").alias("priced_bids"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.sum("price").alias("sum_price"))


BID_PRICE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS bids, count(price)::BIGINT AS priced_bids,
       min(price) AS min_price, max(price) AS max_price, sum(price) AS sum_price
FROM bids
"""


def product_bid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids and summed price per product code exactly as stored (redeliveries count)."""
    b = bids(spark, data_dir, ["product", "price"])
    return b.groupBy("product").agg(F.count(F.lit(1)).alias("bids"), F.sum("price").alias("total_price"))


PRODUCT_BID_TOTALS_SQL = """
SELECT product, count(*)::BIGINT AS bids, sum(price) AS total_price FROM bids GROUP BY product
"""


def bidder_product_concat_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (bidder, product): each grouping string repeated once per bid and joined
    with '-', the bid count and the summed price.  The joined strings are built from
    the count, so no group is ever collected."""
    b = bids(spark, data_dir, ["bidder", "product", "price"]).where(F.col("bidder").isNotNull())
    g = b.groupBy("bidder", "product").agg(F.count(F.lit(1)).alias("bids"), F.sum("price").alias("total_price"))
    n = F.col("bids").cast("int")
    return g.select("bidder", "product",
                    F.array_join(F.array_repeat("bidder", n), "-").alias("bidder_joined"),
                    F.array_join(F.array_repeat("product", n), "-").alias("product_joined"),
                    "bids", "total_price")


BIDDER_PRODUCT_CONCAT_SUM_SQL = """
SELECT bidder, product,
       string_agg(bidder, '-') AS bidder_joined, string_agg(product, '-') AS product_joined,
       count(*)::BIGINT AS bids, sum(price) AS total_price
FROM bids WHERE bidder IS NOT NULL GROUP BY bidder, product
"""


def product_cheapest_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the whole bid with the lowest price (then earliest bid_time, then bid_seq)."""
    b = bids(spark, data_dir).where(F.col("price").isNotNull())
    best = F.min(F.struct("price", "bid_time", "bid_seq", "bidder", "received_at")).alias("b")
    g = b.groupBy("product").agg(best)
    return g.select(*[F.col("b." + c).alias(c) if c != "product" else F.col("product") for c in BID_COLUMNS])


PRODUCT_CHEAPEST_BID_SQL = """
SELECT bid_seq, bid_time, bidder, product, price, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY price, bid_time, bid_seq) AS rn
  FROM bids WHERE price IS NOT NULL) WHERE rn = 1
"""


def product_highest_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the whole bid with the highest price (smallest bid_seq on a tie)."""
    b = bids(spark, data_dir).where(F.col("price").isNotNull())
    best = F.max(F.struct("price", (-F.col("bid_seq")).alias("neg_seq"), "bid_time", "bidder",
                          "received_at")).alias("b")
    g = b.groupBy("product").agg(best)
    return g.select((-F.col("b.neg_seq")).alias("bid_seq"), F.col("b.bid_time").alias("bid_time"),
                    F.col("b.bidder").alias("bidder"), "product", F.col("b.price").alias("price"),
                    F.col("b.received_at").alias("received_at"))


PRODUCT_HIGHEST_BID_SQL = """
SELECT bid_seq, bid_time, bidder, product, price, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY price DESC, bid_seq) AS rn
  FROM bids WHERE price IS NOT NULL) WHERE rn = 1
"""


def bid_distinct_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (bid_time, bidder, product, price), nulls equal to nulls."""
    return bids(spark, data_dir, ["bid_time", "bidder", "product", "price"]).distinct()


BID_DISTINCT_CONTENT_SQL = "SELECT DISTINCT bid_time, bidder, product, price FROM bids"


def bid_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct bid content: the first delivery (smallest bid_seq)."""
    return first_deliveries(bids(spark, data_dir))


def first_deliveries(b: DataFrame) -> DataFrame:
    first = F.min(F.struct("bid_seq", "received_at")).alias("f")
    g = b.groupBy("bid_time", "bidder", "product", "price").agg(first)
    return g.select(F.col("f.bid_seq").alias("bid_seq"), "bid_time", "bidder", "product", "price",
                    F.col("f.received_at").alias("received_at"))


BID_REDELIVERY_DEDUP_SQL = """
SELECT bid_seq, bid_time, bidder, product, price, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY bid_time, bidder, product, price ORDER BY bid_seq) AS rn
  FROM bids) WHERE rn = 1
"""


# --------------------------------------------------------------------------- first / top n

def first_bids(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` earliest-arriving bids with their position (a distributed top-k)."""
    h = first_n(bids(spark, data_dir), [F.col("bid_seq")], n)
    return h.select(F.col("position").cast("int").alias("position"), *BID_COLUMNS)


FIRST_BIDS_SQL = """
SELECT row_number() OVER (ORDER BY bid_seq)::INTEGER AS position, *
FROM (SELECT * FROM bids ORDER BY bid_seq LIMIT 100)
"""


def product_first_bids(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` bids per product in arrival order."""
    t = top_n(bids(spark, data_dir), ["product"], [F.col("bid_seq")], n)
    return t.select(F.col("rank").cast("int").alias("rank"), *BID_COLUMNS)


PRODUCT_FIRST_BIDS_SQL = """
SELECT rn::INTEGER AS rank, bid_seq, bid_time, bidder, product, price, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY bid_seq) AS rn FROM bids) WHERE rn <= 3
"""


def product_top_bids(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` highest bids per product (null prices last, earliest bid_seq on ties)."""
    t = top_n(bids(spark, data_dir), ["product"], [F.col("price").desc_nulls_last(), F.col("bid_seq")], n)
    return t.select(F.col("rank").cast("int").alias("rank"), *BID_COLUMNS)


PRODUCT_TOP_BIDS_SQL = """
SELECT rn::INTEGER AS rank, bid_seq, bid_time, bidder, product, price, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY price DESC NULLS LAST, bid_seq) AS rn
  FROM bids) WHERE rn <= 3
"""


def bidder_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bidder, the sorted distinct product codes and the number of bids.

    Bids are first reduced to one row per (bidder, product), so the list a bidder
    collects is bounded by the catalogue, not by how often they bid."""
    b = bids(spark, data_dir, ["bidder", "product"]).where(F.col("bidder").isNotNull())
    pairs = b.groupBy("bidder", "product").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("bidder").agg(F.sort_array(F.collect_list("product")).alias("products"),
                                       F.sum("n").alias("bids"))


BIDDER_PRODUCT_LISTS_SQL = """
SELECT bidder, list_sort(list(DISTINCT product)) AS products, count(*)::BIGINT AS bids
FROM bids WHERE bidder IS NOT NULL GROUP BY bidder
"""


def bid_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each non-empty partition of the bids as read."""
    b = bids(spark, data_dir, ["bid_seq"])
    return b.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------------- exports

def bids_by_product_files(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write ``product TAB bid_seq`` lines into one folder per product below ``path``, in
    place of earlier output there, then read the folders back (product from the folder name)."""
    out = path or job_dir(spark, "bids_by_product_files")
    b = bids(spark, data_dir, ["bid_seq", "product"])
    write_by_key(b, "product", "bid_seq", out, include_key=True, mode="overwrite")
    return read_by_key(spark, out, "product").select("product", F.col("value").alias("line"))


def bids_text_export(spark: SparkSession, data_dir: str, mode: str = "error", path: str | None = None) -> DataFrame:
    """Write each bid as ``(bid_seq,bidder,product,price)`` to the folder ``path`` and read the
    lines back.  An existing folder is an error unless ``mode`` is "overwrite"."""
    out = path or job_dir(spark, "bids_text_export")
    b = bids(spark, data_dir, ["bid_seq", "bidder", "product", "price"])
    write_lines(b.select(tuple_line("bid_seq", "bidder", "product", "price").alias("value")), out, mode=mode)
    return spark.read.text(out).select(F.col("value").alias("line"))


def bids_export_layout(spark: SparkSession, data_dir: str, files: int = 4, mode: str = "overwrite",
                       path: str | None = None) -> DataFrame:
    """Write bids as comma-separated text in exactly ``files`` files, then read them
    back with the bid schema.  ``mode="error"`` fails on an existing folder."""
    out = path or job_dir(spark, "bids_export_layout")
    with in_parts(bids(spark, data_dir), files) as b:
        write_delimited(b, out, mode=mode)
    return read_bid_csv(spark, out)


def read_bid_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, SCHEMAS["bids"])


def bids_partition_sorted_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write bids with every file sorted by product, then price descending (nulls last)."""
    out = path or job_dir(spark, "bids_partition_sorted_export")
    write_sorted_within(bids(spark, data_dir), out,
                        [F.col("product").asc(), F.col("price").desc_nulls_last()], mode="overwrite")
    return spark.read.parquet(out)


# --------------------------------------------------------------------------- event time

def with_lateness(b: DataFrame, window_ms: int = WINDOW_MS, initial_watermark: int | None = None) -> DataFrame:
    """Mark late bids of the event-time job.

    The watermark a bid meets is the largest bid_time among bids that arrived
    before it (smaller bid_seq); the bid is late when its window ends at or before
    that watermark.  The watermark is a running max in bid_seq order, computed
    block-wise so no single task sees the whole feed.
    """
    return mark_late(b, "bid_seq", "bid_time", window_ms, initial_watermark)


def window_highest(marked: DataFrame) -> DataFrame:
    kept = marked.where(~F.col("late"))
    g = kept.groupBy("product", "window_start_ms").agg(
        F.count(F.lit(1)).alias("bids"), F.max("price").alias("max_price"),
        F.min(F.struct("bid_seq", "bidder", "bid_time")).alias("c"))
    return g.select("product", F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.timestamp_millis(F.col("window_start_ms") + WINDOW_MS).alias("window_end"),
                    "bids", "max_price", F.col("c.bid_seq").alias("carry_bid_seq"),
                    F.col("c.bidder").alias("carry_bidder"), F.col("c.bid_time").alias("carry_bid_time"))


def bid_window_highest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest price per product per 5-second event-time window, late bids dropped;
    the other fields come from the window's first kept bid."""
    return window_highest(with_lateness(bids(spark, data_dir)))


_LATENESS_SQL = """
WITH marked AS (
  SELECT *, bid_time - (bid_time % 5000 + 5000) % 5000 AS ws,
         max(bid_time) OVER (ORDER BY bid_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM bids),
flagged AS (SELECT *, coalesce(ws + 5000 <= wm, false) AS late FROM marked)
"""

BID_WINDOW_HIGHEST_SQL = _LATENESS_SQL + """
SELECT product, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       count(*)::BIGINT AS bids, max(price) AS max_price,
       arg_min(bid_seq, bid_seq) AS carry_bid_seq, arg_min(bidder, bid_seq) AS carry_bidder,
       arg_min(bid_time, bid_seq) AS carry_bid_time
FROM flagged WHERE NOT late GROUP BY product, ws
"""


def bid_window_top_bidder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest kept priced bid per product per 5-second event-time window, with its
    own bidder and time (smallest bid_seq on a tie)."""
    kept = with_lateness(bids(spark, data_dir)).where(~F.col("late") & F.col("price").isNotNull())
    top = F.max(F.struct("price", (-F.col("bid_seq")).alias("neg_seq"), "bidder", "bid_time")).alias("t")
    g = kept.groupBy("product", "window_start_ms").agg(top)
    return g.select("product", F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.timestamp_millis(F.col("window_start_ms") + WINDOW_MS).alias("window_end"),
                    F.col("t.price").alias("max_price"), (-F.col("t.neg_seq")).alias("top_bid_seq"),
                    F.col("t.bidder").alias("top_bidder"), F.col("t.bid_time").alias("top_bid_time"))


BID_WINDOW_TOP_BIDDER_SQL = _LATENESS_SQL + """
SELECT product, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       max(price) AS max_price, arg_min(bid_seq, (-price, bid_seq)) AS top_bid_seq,
       arg_min(bidder, (-price, bid_seq)) AS top_bidder, arg_min(bid_time, (-price, bid_seq)) AS top_bid_time
FROM flagged WHERE NOT late AND price IS NOT NULL GROUP BY product, ws
"""


def late_bids(marked: DataFrame) -> DataFrame:
    return marked.where(F.col("late")).select(
        "bid_seq", "product", "bid_time", F.col("window_end_ms").alias("window_end"), "watermark_ms")


def bid_late_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-time job's side output: every bid dropped as late, with the watermark
    it missed, written to a quarantine table and read back."""
    out = job_dir(spark, "bid_late_bids")
    late_bids(with_lateness(bids(spark, data_dir))).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


BID_LATE_BIDS_SQL = _LATENESS_SQL + """
SELECT bid_seq, product, bid_time, ws + 5000 AS window_end, wm AS watermark_ms FROM flagged WHERE late
"""


def product_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: all bids, bids the event-time job drops as late, and their share."""
    m = with_lateness(bids(spark, data_dir, ["bid_seq", "bid_time", "product"]))
    g = m.groupBy("product").agg(F.count(F.lit(1)).alias("bids"),
                                 F.sum(F.col("late").cast("bigint")).alias("late_bids"))
    return g.withColumn("late_share", F.col("late_bids") / F.col("bids"))


PRODUCT_LATE_SHARE_SQL = _LATENESS_SQL + """
SELECT product, count(*)::BIGINT AS bids, count(*) FILTER (WHERE late)::BIGINT AS late_bids,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM flagged GROUP BY product
"""


def bid_window_highest_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest price per product per 5-second window of received_at (processing time)."""
    b = bids(spark, data_dir)
    g = b.groupBy("product", F.window("received_at", "5 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("bids"), F.max("price").alias("max_price"),
        F.min(F.struct("bid_seq", "bidder", "bid_time")).alias("c"))
    return g.select("product", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "bids", "max_price", F.col("c.bid_seq").alias("carry_bid_seq"),
                    F.col("c.bidder").alias("carry_bidder"), F.col("c.bid_time").alias("carry_bid_time"))


BID_WINDOW_HIGHEST_PROCESSING_SQL = """
SELECT product, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       count(*)::BIGINT AS bids, max(price) AS max_price,
       arg_min(bid_seq, bid_seq) AS carry_bid_seq, arg_min(bidder, bid_seq) AS carry_bidder,
       arg_min(bid_time, bid_seq) AS carry_bid_time
FROM (SELECT *, epoch_us(received_at) - epoch_us(received_at) % 5000000 AS ws FROM bids)
GROUP BY product, ws
"""


def bidder_sessions(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per bidder, bursts of bidding in event time split by gaps longer than ``gap_ms``."""
    b = bids(spark, data_dir, ["bidder", "bid_time", "price"]).where(F.col("bidder").isNotNull())
    s = gap_sessions(b, ["bidder"], "bid_time", gap_ms, sums={"total_price": "price"})
    return s.select("bidder", F.timestamp_millis("first_t").alias("session_start"),
                    F.timestamp_millis(F.col("last_t") + gap_ms).alias("session_end"),
                    F.col("events").alias("bids"), "total_price")


BIDDER_SESSIONS_SQL = """
WITH o AS (
  SELECT bidder, bid_time, price,
         CASE WHEN bid_time - lag(bid_time) OVER (PARTITION BY bidder ORDER BY bid_time) <= 600000
              THEN 0 ELSE 1 END AS new_session
  FROM bids WHERE bidder IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY bidder ORDER BY bid_time
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT bidder, make_timestamp(min(bid_time) * 1000) AS session_start,
       make_timestamp((max(bid_time) + 600000) * 1000) AS session_end,
       count(*)::BIGINT AS bids, sum(price) AS total_price
FROM s GROUP BY bidder, sid
"""


def bidder_outbid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, every priced bid that beats the highest earlier bid (event-time
    order: bid_time, then bid_seq) placed by a different bidder, with the bid it beat.

    The highest earlier bid is a running maximum of (price, earliest first) per
    product, computed as a blocked scan over minutes of bid time, so a hot product's
    bids are spread over many tasks."""
    b = bids(spark, data_dir, ["bid_seq", "bid_time", "bidder", "product", "price"]).where(F.col("price").isNotNull())
    lead = F.struct(F.col("price").alias("price"), (-F.col("bid_time")).alias("neg_time"),
                    (-F.col("bid_seq")).alias("neg_seq"), F.col("bidder").alias("bidder"))
    r = running(b, ["product"], ["bid_time", "bid_seq"], lead, "prev", how="max", inclusive=False,
                block=epoch_ms_bucket("bid_time", MINUTE_MS))
    beaten = r.where((F.col("price") > F.col("prev.price")) & ~F.col("bidder").eqNullSafe(F.col("prev.bidder")))
    return beaten.select("product", "bid_seq", "bid_time", "bidder", "price",
                         (-F.col("prev.neg_seq")).alias("beaten_bid_seq"), F.col("prev.bidder").alias("beaten_bidder"),
                         F.col("prev.price").alias("beaten_price"))


BIDDER_OUTBID_EVENTS_SQL = """
WITH o AS (
  SELECT *, max({'price': price, 'neg_time': -bid_time, 'neg_seq': -bid_seq, 'bidder': bidder})
              OVER (PARTITION BY product ORDER BY bid_time, bid_seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM bids WHERE price IS NOT NULL)
SELECT product, bid_seq, bid_time, bidder, price, -prev.neg_seq AS beaten_bid_seq, prev.bidder AS beaten_bidder,
       prev.price AS beaten_price
FROM o WHERE price > prev.price AND bidder IS DISTINCT FROM prev.bidder
"""


# --------------------------------------------------------------------------- estimates

def approx_bidders_per_product_hour(spark: SparkSession, data_dir: str, lg_buckets: int = 14) -> DataFrame:
    """Per product and hour of bid time: exact bid count and an estimate of distinct non-null
    bidders.  It comes from a HyperLogLog sketch of ``2 ** lg_buckets`` buckets at most (14: an
    error of about 0.8%), which stays as small as its group while that has few bidders."""
    b = bids(spark, data_dir, ["product", "bid_time", "bidder"])
    g = b.groupBy("product", epoch_ms_bucket("bid_time", HOUR_MS).alias("h")).agg(
        F.count(F.lit(1)).alias("bids"), F.count("bidder").alias("named"),
        F.hll_sketch_estimate(F.hll_sketch_agg("bidder", lg_buckets)).alias("bidders"))
    return g.where(F.col("named") > 0).select(
        "product", F.timestamp_millis("h").alias("hour_start"), "bids", "bidders")


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Per product: count of priced bids and approximate median and 90th percentile.

    Each quantile is an observed price whose rank is within ``1/accuracy`` of the
    group's size from the target rank; the per-group summaries are merged partially
    before the shuffle, so a hot product is summarised in every task."""
    b = bids(spark, data_dir, ["product", "price"]).where(F.col("price").isNotNull())
    g = b.groupBy("product").agg(F.count("price").alias("priced_bids"),
                                 F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"))
    return g.select("product", "priced_bids", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def category_price_bands(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Per category and UTC day of bid time: priced bids on catalogued products and the
    approximate quartiles of their prices.  Bids are matched to the catalogue (shipped
    to every task after a size check) and summarised with mergeable quantile sketches."""
    b = bids(spark, data_dir, ["bid_time", "product", "price"]).where(F.col("price").isNotNull())
    p = products(spark, data_dir, ["product", "category"])
    day = F.date_from_unix_date(((F.col("bid_time") - F.pmod("bid_time", F.lit(DAY_MS))) / DAY_MS).cast("int"))
    g = b.join(p, "product").groupBy("category", day.alias("day")).agg(
        F.count(F.lit(1)).alias("priced_bids"), F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return g.select("category", "day", "priced_bids", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"))


# --------------------------------------------------------------------------- activity

def hourly_bid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids and priced bids per UTC hour of bid time, from the first hour with a bid to the
    last; hours without bids are listed with 0, so that gaps in the feed stand out."""
    b = bids(spark, data_dir, ["bid_time", "price"]).where("bid_time IS NOT NULL")
    hour = F.floor(F.col("bid_time") / HOUR_MS).alias("id")
    counts = b.groupBy(hour).agg(F.count(F.lit(1)).alias("bids"), F.count("price").alias("priced_bids"))
    first, last = b.agg(F.min(hour), F.max(hour)).first()
    hours = range_table(spark, 0, 0) if first is None else range_table(spark, first, last, inclusive=True)
    return hours.join(counts, "id", "left").select(
        F.timestamp_millis(F.col("id") * HOUR_MS).alias("hour_start"),
        F.coalesce("bids", F.lit(0)).alias("bids"), F.coalesce("priced_bids", F.lit(0)).alias("priced_bids"))


HOURLY_BID_COUNTS_SQL = """
WITH b AS (SELECT floor(bid_time / 3600000.0)::BIGINT AS h, price FROM bids WHERE bid_time IS NOT NULL),
hours AS (SELECT unnest(range(min(h), max(h) + 1)) AS h FROM b)
SELECT make_timestamp(hours.h * 3600000000) AS hour_start, count(b.h)::BIGINT AS bids, count(b.price)::BIGINT AS priced_bids
FROM hours LEFT JOIN b ON hours.h = b.h GROUP BY hours.h
"""


# --------------------------------------------------------------------------- catalogue joins

def products(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "products", columns)


def _pair(b: DataFrame, p: DataFrame, strategy: str = "automatic") -> DataFrame:
    bid_rec = b.select(F.col("product").alias("__k"), "bid_seq", F.struct(*BID_COLUMNS).alias("bid"))
    cat_cols = ["product", "category", "points", "weight", "title", "listed_at"]
    cat_rec = p.select(F.col("product").alias("__k"), F.struct(*cat_cols).alias("catalog"))
    return hinted_join(bid_rec, cat_rec, "__k", "inner", strategy).select("bid_seq", "bid", "catalog")


def bid_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bid paired with its catalogue record (exact product code; unknown codes drop out)."""
    return _pair(bids(spark, data_dir), products(spark, data_dir))


BID_PRODUCT_PAIRS_SQL = """
SELECT b.bid_seq,
       {'bid_seq': b.bid_seq, 'bid_time': b.bid_time, 'bidder': b.bidder, 'product': b.product,
        'price': b.price, 'received_at': b.received_at} AS bid,
       {'product': p.product, 'category': p.category, 'points': p.points, 'weight': p.weight,
        'title': p.title, 'listed_at': p.listed_at} AS catalog
FROM bids b JOIN products p ON b.product = p.product
"""


def bid_product_join_hinted(spark: SparkSession, data_dir: str, strategy: str = "broadcast second") -> DataFrame:
    """The bid-product pairing under a chosen join strategy (see ``hinted_join``)."""
    return _pair(bids(spark, data_dir), products(spark, data_dir), strategy)


BID_PRODUCT_JOIN_HINTED_SQL = BID_PRODUCT_PAIRS_SQL

# Example watch list: (product code, note) rows given as literals.
DEFAULT_WATCHLIST = [("prd-000417", "hot"), ("prd-000439", "new"), ("prd-001690", "clearance"),
                     ("prd-000417", "featured")]


def bid_watchlist_matches(spark: SparkSession, data_dir: str,
                          watchlist: list[tuple[str, str]] | None = None) -> DataFrame:
    """Bids on products of a small literal watch list; a code listed twice matches twice.
    The list is a literal, so shipping it to every task is bounded by its length."""
    wl = inline_table(spark, watchlist or DEFAULT_WATCHLIST, "product STRING, note STRING")
    b = bids(spark, data_dir, ["bid_seq", "product", "price"])
    return b.join(F.broadcast(wl), "product").select("bid_seq", "product", "price", "note")


BID_WATCHLIST_MATCHES_SQL = """
SELECT b.bid_seq, b.product, b.price, w.note
FROM bids b JOIN (VALUES ('prd-000417', 'hot'), ('prd-000439', 'new'), ('prd-001690', 'clearance'),
                         ('prd-000417', 'featured')) w(product, note) ON b.product = w.product
"""


def category_top_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per category, the ``n`` products with the highest total bid value.

    Bids are reduced to one row per product before the join, so the join and the
    ranking only see catalogue-sized data."""
    b = bids(spark, data_dir, ["product", "price"])
    per_product = b.groupBy("product").agg(F.count(F.lit(1)).alias("bids"), F.count("price").alias("priced"),
                                           F.sum("price").alias("total_price"))
    p = products(spark, data_dir, ["product", "category"])
    j = per_product.where(F.col("priced") > 0).join(p, "product")
    t = top_n(j, ["category"], [F.col("total_price").desc(), F.col("product")], n)
    return t.select("category", F.col("rank").cast("int").alias("rank"), "product", "bids", "total_price")


CATEGORY_TOP_PRODUCTS_SQL = """
SELECT category, rn::INTEGER AS rank, product, bids, total_price FROM (
  SELECT p.category, t.product, t.bids, t.total_price,
         row_number() OVER (PARTITION BY p.category ORDER BY t.total_price DESC, t.product) AS rn
  FROM (SELECT product, count(*)::BIGINT AS bids, sum(price) AS total_price, count(price) AS priced
        FROM bids GROUP BY product) t JOIN products p ON t.product = p.product
  WHERE t.priced > 0) WHERE rn <= 5
"""


def daily_top_bidders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per UTC day of bid time, the ``n`` bidders with the highest spend after removing
    redelivered bids."""
    b = bids(spark, data_dir, ["bid_time", "bidder", "product", "price"]).distinct()
    b = b.where(F.col("bidder").isNotNull() & F.col("price").isNotNull())
    day = F.date_from_unix_date(((F.col("bid_time") - F.pmod("bid_time", F.lit(DAY_MS))) / DAY_MS).cast("int"))
    g = b.groupBy(day.alias("day"), "bidder").agg(F.sum("price").alias("spend"), F.count(F.lit(1)).alias("bids"))
    t = top_n(g, ["day"], [F.col("spend").desc(), F.col("bidder")], n)
    return t.select("day", F.col("rank").cast("int").alias("rank"), "bidder", "bids", "spend")


DAILY_TOP_BIDDERS_SQL = """
SELECT day, rn::INTEGER AS rank, bidder, bids, spend FROM (
  SELECT day, bidder, bids, spend, row_number() OVER (PARTITION BY day ORDER BY spend DESC, bidder) AS rn
  FROM (SELECT (DATE '1970-01-01' + CAST(floor(bid_time / 86400000) AS INTEGER)) AS day, bidder,
               count(*)::BIGINT AS bids, sum(price) AS spend
        FROM (SELECT DISTINCT bid_time, bidder, product, price FROM bids)
        WHERE bidder IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2)) WHERE rn <= 10
"""


def category_demand_curve(spark: SparkSession, data_dir: str, first: int = 0, last: int = 1_000) -> DataFrame:
    """Per category and whole price level from ``first`` to ``last``: how many bidders would pay
    at least that, by their highest bid on any catalogued product of the category.

    Bidders are counted at the highest level they reach; a level's number is the sum of the
    counts from there up, so the ranking sees one row per category and level only."""
    b = bids(spark, data_dir, ["bidder", "product", "price"])
    b = b.where(F.col("bidder").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
    p = products(spark, data_dir, ["product", "category"])
    limits = b.join(p, "product").groupBy("category", "bidder").agg(F.max("price").alias("top"))
    reached = (limits.where(F.col("top") >= first)
               .groupBy("category", F.floor(F.least("top", F.lit(float(last)))).alias("level"))
               .agg(F.count(F.lit(1)).alias("n")))
    levels = p.select("category").distinct().select("category", F.explode(F.sequence(
        F.lit(first).cast("bigint"), F.lit(last).cast("bigint"))).alias("level"))
    above = Window.partitionBy("category").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    return levels.join(reached, ["category", "level"], "left").select(
        "category", "level", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("bidders"))


CATEGORY_DEMAND_CURVE_SQL = """
WITH limits AS (
  SELECT p.category, b.bidder, max(b.price) AS top FROM bids b JOIN products p ON b.product = p.product
  WHERE b.bidder IS NOT NULL AND b.price IS NOT NULL AND NOT isnan(b.price) GROUP BY 1, 2),
levels AS (SELECT category, level FROM (SELECT DISTINCT category FROM products), range(0, 1001) r(level))
SELECT l.category, l.level, count(m.bidder)::BIGINT AS bidders
FROM levels l LEFT JOIN limits m ON l.category = m.category AND m.top >= l.level GROUP BY 1, 2
"""


def product_also_bid(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per catalogued product, the ``n`` others whose bidders overlap most with its own: bidders
    in common over bidders of either.

    Products are numbered in the order of their codes, so pairs are counted and ranked by number."""
    codes = products(spark, data_dir, ["product"]).distinct().orderBy("product")
    codes = saved(codes.select("product", F.monotonically_increasing_id().alias("id")), "product-numbers")
    b = bids(spark, data_dir, ["bidder", "product"]).where(F.col("bidder").isNotNull())
    lists = b.join(codes, "product").groupBy("bidder").agg(F.array_sort(F.collect_set("id")).alias("own")).select("own")
    lists = saved(lists, "bidder-products")
    bidders = lists.select(F.explode("own").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    sized = (pair_counts(lists).withColumnRenamed("n", "common_bidders")
             .join(bidders.select(F.col("id").alias("a"), F.col("n").alias("n_a")), "a")
             .join(bidders.select(F.col("id").alias("b"), F.col("n").alias("n_b")), "b"))
    similarity = F.col("common_bidders") / (F.col("n_a") + F.col("n_b") - F.col("common_bidders"))
    either = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                               F.struct(F.col("b").alias("id"), F.col("a").alias("other"))))
    both = sized.select(either.alias("p"), "common_bidders", similarity.alias("similarity")).select(
        "p.id", "p.other", "common_bidders", "similarity")
    t = top_n(both, ["id"], [F.col("similarity").desc(), F.col("other")], n)
    return (t.join(codes, "id").join(codes.select(F.col("id").alias("other"), F.col("product").alias("other_product")), "other")
            .select("product", F.col("rank").cast("int").alias("rank"), "other_product", "common_bidders", "similarity"))


PRODUCT_ALSO_BID_SQL = """
WITH b AS (SELECT DISTINCT bidder, product FROM bids WHERE bidder IS NOT NULL AND product IN (SELECT product FROM products)),
n AS (SELECT product, count(*) AS n FROM b GROUP BY 1),
c AS (SELECT x.product, y.product AS other, count(*) AS common FROM b x JOIN b y ON x.bidder = y.bidder AND x.product <> y.product
      GROUP BY 1, 2),
s AS (SELECT c.*, common / (n.n + m.n - common)::DOUBLE AS similarity FROM c JOIN n ON n.product = c.product JOIN n m ON m.product = other)
SELECT product, rn::INTEGER AS rank, other AS other_product, common::BIGINT AS common_bidders, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY similarity DESC, other) AS rn FROM s) WHERE rn <= 5
"""


# --------------------------------------------------------------------------- rounds

#: The bidders of a round are compared in so many shares first, which spreads a round with very many.
BIDDER_SHARES = 32


def round_parts(b: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Bids with a bidder and a price, reduced to one row per product, ``gap_ms``-wide bucket of
    bid time and bidder: first and last time and the best bid.  Parts of several sets of bids
    can be put together."""
    b = b.where(F.col("bidder").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
    best = F.struct("price", (-F.col("bid_time")).alias("neg_time"), (-F.col("bid_seq")).alias("neg_seq"))
    return b.groupBy("product", epoch_ms_bucket("bid_time", gap_ms).alias("bucket"), "bidder").agg(
        F.min("bid_time").alias("first"), F.max("bid_time").alias("last"), F.max(best).alias("best"))


def rounds(parts: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Rounds of bidding from ``round_parts``: a product's next round starts with a bid more than
    ``gap_ms`` after the one before.  The bids of a bucket are closer than that, so only buckets
    are put in order, whose number per product depends on the time span and not on its bids."""
    in_order = Window.partitionBy("product").orderBy("bucket")
    buckets = parts.groupBy("product", "bucket").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_ms, F.lit(True))
    start = F.last(F.when(F.col("opens"), F.col("first")), ignorenulls=True).over(in_order)
    buckets = buckets.withColumn("opens", opens).select("product", "bucket", start.alias("round"))
    shared = (parts.join(buckets, ["product", "bucket"]).withColumn("share", F.pmod(F.xxhash64("bidder"), F.lit(BIDDER_SHARES)))
              .repartition("product", "round", "share"))
    per_bidder = shared.groupBy("product", "round", "share", "bidder").agg(F.max("last").alias("last"), F.max("best").alias("best"))
    single = per_bidder.select("product", "round", "share", "last", F.lit(1).cast("bigint").alias("bidders"),
                               F.struct("best.*", "bidder").alias("top"), F.lit(None).cast("double").alias("runner_up_price"))
    found = _leaders(_leaders(single, ["product", "round", "share"]), ["product", "round"])
    return found.select(
        "product", F.timestamp_millis("round").alias("round_start"),
        F.timestamp_millis(F.col("last") + gap_ms).alias("round_end"), "bidders", F.col("top.bidder").alias("winner"),
        F.col("top.price").alias("winning_price"), "runner_up_price")


def _leaders(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Put groups of bidders together, one for each of ``keys``: their number, last time and best bid,
    and the best price of anyone else."""
    next_price = F.lead("top.price").over(Window.partitionBy(*keys).orderBy(F.desc("top")))
    ranked = groups.withColumn("runner_up_price", F.greatest("runner_up_price", next_price))
    found = ranked.groupBy(*keys).agg(F.max("last").alias("last"), F.sum("bidders").alias("bidders"),
                                      F.max(F.struct("top", "runner_up_price")).alias("leader"))
    return found.select(*keys, "last", "bidders", "leader.*")


AUCTION_ROUND_WINNERS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN bid_time - lag(bid_time) OVER (PARTITION BY product ORDER BY bid_time) <= 600000 THEN 0 ELSE 1 END AS opens
  FROM bids WHERE bidder IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY product ORDER BY bid_time ROWS UNBOUNDED PRECEDING) AS r FROM o),
w AS (SELECT product, r, min(bid_time) AS a, max(bid_time) AS z, count(DISTINCT bidder) AS bidders,
             first(bidder ORDER BY price DESC, bid_time, bid_seq) AS winner, max(price) AS winning_price
      FROM s GROUP BY 1, 2)
SELECT w.product, make_timestamp(a * 1000) AS round_start, make_timestamp((z + 600000) * 1000) AS round_end,
       bidders::BIGINT AS bidders, winner, winning_price, max(s.price) AS runner_up_price
FROM w LEFT JOIN s ON s.product = w.product AND s.r = w.r AND s.bidder <> winner GROUP BY ALL
"""


# --------------------------------------------------------------------------- feed quality

LATE_ARRIVAL_MS = 3_600_000


def bid_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: bids, redelivered copies, bids arriving over an hour
    after their event time, bids whose product code is not in the catalogue, and
    bids without a positive price."""
    b = bids(spark, data_dir)
    w_first = F.min("bid_seq").over(Window.partitionBy("bid_time", "bidder", "product", "price"))
    known = products(spark, data_dir, ["product"]).withColumn("known", F.lit(True))
    d = b.join(known, "product", "left").withColumn("first_seq", w_first)
    lag_ms = F.unix_millis("received_at") - F.col("bid_time")
    us = F.unix_micros("received_at")
    day = F.date_from_unix_date(((us - F.pmod(us, F.lit(DAY_MS * 1000))) / (DAY_MS * 1000)).cast("int"))
    return d.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("bids"),
        F.sum((F.col("bid_seq") != F.col("first_seq")).cast("bigint")).alias("redelivered"),
        F.sum((lag_ms > LATE_ARRIVAL_MS).cast("bigint")).alias("arrived_late"),
        F.sum(F.col("known").isNull().cast("bigint")).alias("unknown_product"),
        F.sum(F.coalesce(F.col("price") <= 0, F.lit(True)).cast("bigint")).alias("no_positive_price"))


BID_FEED_QUALITY_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_us(received_at) // 86400000000 AS INTEGER) AS day, count(*)::BIGINT AS bids,
       count(*) FILTER (WHERE bid_seq <> first_seq)::BIGINT AS redelivered,
       count(*) FILTER (WHERE epoch_ms(received_at) - bid_time > 3600000)::BIGINT AS arrived_late,
       count(*) FILTER (WHERE p.product IS NULL)::BIGINT AS unknown_product,
       count(*) FILTER (WHERE coalesce(price <= 0, true))::BIGINT AS no_positive_price
FROM (SELECT b.*, min(bid_seq) OVER (PARTITION BY bid_time, bidder, product, price) AS first_seq FROM bids b) b
LEFT JOIN products p ON b.product = p.product
GROUP BY 1
"""
