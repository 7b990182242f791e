"""Stream forms of the jobs, run as bounded replays of the stored tables.

Each job reads its input table as an arriving-file stream, keeps its state in a
checkpoint under the shared folder, writes its results to a table there, and
returns that table read back.  Run again on the same checkpoint, a job resumes
where it stopped; a replayed micro-batch never writes its rows twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.text import ascii_words, jvm_tokens
from tidepool.operators.scans import even_blocks
from tidepool.operators.sessions import session_buckets
from tidepool.plans import auction, messages, traffic
from tidepool.session import job_dir
from tidepool.sources.files import number_lines
from tidepool.sources.tables import BID_COLUMNS, SCHEMAS
from tidepool.streaming import event_time, tables
from tidepool.streaming.sinks import append_table, batch_folders, read_folders
from tidepool.streaming.sources import KAFKA_RECORD_SCHEMA, decode_kafka, table_stream, text_stream
from tidepool.streaming.stateful import numbered_stream


#: Log offsets that are compared with those seen before in one group.
OFFSETS_TOGETHER = 1 << 16


def _feed(spark: SparkSession, data_dir: str, table: str, max_files: int | None, source: str | None,
          glob: str | None) -> tuple[DataFrame, DataFrame]:
    """The stream of ``table`` and the same rows as a static table.

    By default the stored table file in ``data_dir`` is the stream's only file;
    ``source`` and ``glob`` name a folder of arriving files instead."""
    folder = source or data_dir
    pattern = glob or f"{table}.parquet"
    stream = table_stream(spark, folder, table, glob=pattern, max_files=max_files)
    static = spark.read.schema(SCHEMAS[table]).option("pathGlobFilter", pattern).parquet(folder)
    return stream, static


def upserted_table(spark: SparkSession, stream: DataFrame, root: str, keys: list[str]) -> DataFrame:
    """Run an update-mode stream that keeps one current row for each of ``keys`` in ``<root>/table``."""
    tables.upsert_stream(stream, keys, root)
    return tables.read_current(spark, root, stream.schema)


# --------------------------------------------------------------------------- bids

def archive_stream(spark: SparkSession, source: DataFrame, root: str, table: str | None = None) -> DataFrame:
    """Append every record of ``source`` to the table ``table`` stored at
    ``<root>/archive`` (exactly once; a restart on the same checkpoint resumes)."""
    name = table or "bid_archive_" + hashlib.sha1(root.encode()).hexdigest()[:16]
    append_table(source, name, f"{root}/archive", f"{root}/checkpoint")
    return spark.table(name)


def bid_stream_archive(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                       glob: str | None = None, root: str | None = None) -> DataFrame:
    """Replay the bids into an archive table, unchanged, redeliveries included."""
    src, _ = _feed(spark, data_dir, "bids", max_files, source, glob)
    return archive_stream(spark, src, root or job_dir(spark, "bid_stream_archive"))


BID_STREAM_ARCHIVE_SQL = "SELECT * FROM bids"


def auction_windows(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Run the event-time auction stream over ``source`` to its end and return the
    window partials (closed windows plus the end-of-input flush)."""
    event_time.run_auction_windows(spark, source, root, f"{root}/checkpoint")
    event_time.flush(spark, root)
    return event_time.read_windows(spark, root)


def _window_bounds(w: DataFrame) -> list:
    return [F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis(F.col("window_start_ms") + auction.WINDOW_MS).alias("window_end")]


def highest_from_partials(w: DataFrame) -> DataFrame:
    return w.select("product", *_window_bounds(w), F.col("n").alias("bids"), F.col("max_value").alias("max_price"),
                    F.col("first.seq").alias("carry_bid_seq"), F.col("first.who").alias("carry_bidder"),
                    F.col("first.t").alias("carry_bid_time"))


def top_bidder_from_partials(w: DataFrame) -> DataFrame:
    return w.where(F.col("top").isNotNull()).select(
        "product", *_window_bounds(w), F.col("top.price").alias("max_price"),
        (-F.col("top.neg_seq")).alias("top_bid_seq"), F.col("top.who").alias("top_bidder"),
        F.col("top.t").alias("top_bid_time"))


def bid_window_highest(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                       glob: str | None = None, root: str | None = None) -> DataFrame:
    """The event-time auction job as a stream: highest price per product per 5-second
    window of bid time, late bids dropped, open windows flushed at end of input."""
    src, _ = _feed(spark, data_dir, "bids", max_files, source, glob)
    return highest_from_partials(auction_windows(spark, src, root or job_dir(spark, "bid_window_highest")))


def bid_window_top_bidder(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                          glob: str | None = None, root: str | None = None) -> DataFrame:
    """The same stream, reporting each window's highest priced bid with its own details."""
    src, _ = _feed(spark, data_dir, "bids", max_files, source, glob)
    return top_bidder_from_partials(auction_windows(spark, src, root or job_dir(spark, "bid_window_top_bidder")))


def window_stream(spark: SparkSession, stream: DataFrame, aggregate, keys: list[str], root: str,
                  merge: dict[str, Column] | None = None) -> DataFrame:
    """Windowed aggregate of a stream, each window written to ``<root>/table`` when it closes
    (see ``streaming.tables.window_stream``, which can also run on)."""
    tables.window_stream(stream, aggregate, keys, merge or {}, root)
    return tables.read_current(spark, root, aggregate(spark.createDataFrame([], stream.schema)).schema)


def _processing_highest(b: DataFrame) -> DataFrame:
    g = b.groupBy("product", F.window("received_at", "5 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("bids"), F.max("price").alias("max_price"),
        F.min(F.struct("bid_seq", "bidder", "bid_time")).alias("first"))
    return g.select("product", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "bids", "max_price", "first")


def bid_window_highest_processing(spark: SparkSession, data_dir: str, max_files: int = 1,
                                  source: str | None = None, glob: str | None = None,
                                  root: str | None = None) -> DataFrame:
    """Highest price per product per 5-second window of received_at, as a stream."""
    src, _ = _feed(spark, data_dir, "bids", max_files, source, glob)
    w = window_stream(spark, src, _processing_highest, ["product"], root or job_dir(spark, "bid_window_highest_processing"),
                      {"max_price": F.max("max_price"), "first": F.min("first")})
    return w.select("product", "window_start", "window_end", "bids", "max_price",
                    F.col("first.bid_seq").alias("carry_bid_seq"), F.col("first.bidder").alias("carry_bidder"),
                    F.col("first.bid_time").alias("carry_bid_time"))


def first_delivery_stream(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """First delivery per bid content, the one with the smallest bid_seq, kept current in ``<root>/table``.

    The table is also what the stream knows of earlier bids.  It lies in parts by bid_time, so a
    micro-batch reads and replaces only those of the times its bids are from."""
    keys = ["bid_time", "bidder", "product", "price"]
    first = F.min(F.struct("bid_seq", "received_at")).alias("first")
    tables.merge_stream(source.select(*BID_COLUMNS), lambda bids: bids.groupBy(*keys).agg(first).select("first.*", *keys),
                        tables.time_part(F.col("bid_time") / 1000), root)
    return tables.read_current(spark, root, source.select(*BID_COLUMNS).schema)


def bid_redelivery_dedup(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                         glob: str | None = None, root: str | None = None) -> DataFrame:
    """Redelivered bids removed from the stream, keeping the first delivery."""
    src, _ = _feed(spark, data_dir, "bids", max_files, source, glob)
    return first_delivery_stream(spark, src, root or job_dir(spark, "bid_redelivery_dedup"))


def gap_sessions_stream(spark: SparkSession, stream: DataFrame, keys: list[str], time_units, gap: int,
                        sums: dict, root: str) -> DataFrame:
    """Sessions of a stream, kept current in ``<root>/table``.

    A micro-batch is reduced to short sessions, which are joined with the stored ones of the same keys
    where they lie at most ``gap`` apart; a late row can still join two sessions."""
    def short_sessions(batch: DataFrame) -> DataFrame:
        b = session_buckets(batch, keys, time_units, gap, sums)
        return b.select(*keys, F.col("__first").alias("first_t"), F.col("__last").alias("last_t"), F.col("__n").alias("events"),
                        *[F.col(f"__s_{name}").alias(name) for name in sums])

    tables.interval_stream(stream, short_sessions, keys, gap, "first_t", "last_t", ["events", *sums], root)
    return tables.read_current(spark, root, short_sessions(spark.createDataFrame([], stream.schema)).schema)


def bidder_sessions(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                    glob: str | None = None, root: str | None = None) -> DataFrame:
    """Per bidder, sessions of bidding in event time (gaps over 10 minutes split them)."""
    src, _ = _feed(spark, data_dir, "bids", max_files, source, glob)
    src = src.where(F.col("bidder").isNotNull())
    gap = auction.SESSION_GAP_MS
    s = gap_sessions_stream(spark, src, ["bidder"], F.col("bid_time"), gap, {"total_price": F.col("price")},
                            root or job_dir(spark, "bidder_sessions"))
    return s.select("bidder", F.timestamp_millis("first_t").alias("session_start"),
                    F.timestamp_millis(F.col("last_t") + gap).alias("session_end"),
                    F.col("events").alias("bids"), "total_price")


def start_rounds(source: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Collect rounds of bidding from a stream of bids below ``root``: until the bids that have
    arrived are read, or with ``available_now=False`` until the returned query is stopped.  A
    later start with the same ``root`` goes on from there."""
    return batch_folders(source, lambda batch, _: {"parts": auction.round_parts(batch)}, root, f"{root}/checkpoint",
                         available_now=available_now)


def current_rounds(spark: SparkSession, root: str) -> DataFrame:
    """The rounds of all bids read so far, also while the stream runs: each micro-batch adds its
    part of them, and a late bid may still join two rounds."""
    bids = spark.createDataFrame([], SCHEMAS["bids"])
    return auction.rounds(read_folders(spark, f"{root}/parts", auction.round_parts(bids).schema))


def auction_round_winners(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                          glob: str | None = None, root: str | None = None) -> DataFrame:
    """Per product, rounds of bidding that end after 10 quiet minutes, with the number of bidders,
    the winner, the winning price and the best price of anyone else."""
    src, _ = _feed(spark, data_dir, "bids", max_files, source, glob)
    root = root or job_dir(spark, "auction_round_winners")
    start_rounds(src, root)
    return current_rounds(spark, root)


# --------------------------------------------------------------------------- sensors

def _sensor_feed(spark, data_dir, max_files, source, glob):
    return _feed(spark, data_dir, "sensor_lines", max_files, source, glob)


def parse_stream(spark: SparkSession, lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Parse arriving lines; readings and rejected lines go to two tables."""
    def split(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        c = traffic.classify_lines(batch)
        return {"readings": c.where("ok").select("line_seq", "received_at", "sensor_id", "car_count"),
                "quarantine": c.where(~F.col("ok")).select("line_seq", "received_at", "line")}

    batch_folders(lines, split, root, f"{root}/checkpoint")
    readings = read_folders(spark, f"{root}/readings", "line_seq BIGINT, received_at TIMESTAMP, sensor_id INT, car_count INT")
    rejected = read_folders(spark, f"{root}/quarantine", "line_seq BIGINT, received_at TIMESTAMP, line STRING")
    return readings, rejected


def sensor_line_parse(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                      glob: str | None = None, root: str | None = None) -> DataFrame:
    """Stream the socket lines, parse them, quarantine the rest; returns the readings table."""
    lines, _ = _sensor_feed(spark, data_dir, max_files, source, glob)
    readings, _ = parse_stream(spark, lines, root or job_dir(spark, "sensor_line_parse"))
    return readings


def _sensor_windows(spark, data_dir, name, aggregate, max_files, source, glob, root):
    lines, _ = _sensor_feed(spark, data_dir, max_files, source, glob)
    return window_stream(spark, traffic.parse_readings(lines), aggregate, ["sensor_id"], root or job_dir(spark, name))


def sensor_tumbling_counts(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                           glob: str | None = None, root: str | None = None) -> DataFrame:
    """Cars per sensor per 5-second window of arrival time, from the raw line stream."""
    return _sensor_windows(spark, data_dir, "sensor_tumbling_counts", traffic.tumbling_counts,
                           max_files, source, glob, root)


def sensor_sliding_counts(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                          glob: str | None = None, root: str | None = None) -> DataFrame:
    """Cars per sensor in 10-second windows every 5 seconds, from the raw line stream."""
    return _sensor_windows(spark, data_dir, "sensor_sliding_counts", traffic.sliding_counts,
                           max_files, source, glob, root)


def sensor_gapped_counts(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                         glob: str | None = None, root: str | None = None) -> DataFrame:
    """Cars per sensor in 3-second windows every 5 seconds (gaps dropped), as a stream."""
    return _sensor_windows(spark, data_dir, "sensor_gapped_counts", traffic.gapped_counts,
                           max_files, source, glob, root)


def sensor_session_counts(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                          glob: str | None = None, root: str | None = None) -> DataFrame:
    """Cars per sensor per burst of activity (10 minutes of silence end a burst), as a stream."""
    lines, _ = _sensor_feed(spark, data_dir, max_files, source, glob)
    gap = traffic.SESSION_GAP_US
    s = gap_sessions_stream(spark, traffic.parse_readings(lines), ["sensor_id"], F.unix_micros("received_at"), gap,
                            {"car_count": F.col("car_count")}, root or job_dir(spark, "sensor_session_counts"))
    return s.select("sensor_id", F.timestamp_micros("first_t").alias("session_start"),
                    F.timestamp_micros(F.col("last_t") + gap).alias("session_end"),
                    F.col("events").alias("readings"), "car_count")


def sensor_global_totals(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                         glob: str | None = None, root: str | None = None) -> DataFrame:
    """Endless per-sensor totals upserted every micro-batch; the final table."""
    root = root or job_dir(spark, "sensor_global_totals")
    stream = traffic.parse_readings(_sensor_feed(spark, data_dir, max_files, source, glob)[0])
    agg = stream.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"), F.sum("car_count").alias("car_count"))
    return upserted_table(spark, agg, root, ["sensor_id"])


def running_sum_stream(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """The running car total of its sensor after every reading."""
    columns = ["line_seq", "sensor_id", "car_count"]
    numbered_stream(readings.select(*columns), "sensor_id", "line_seq", "car_count",
                    lambda new, past: new.select(*columns, F.col("total").alias("running_total")), root)
    return read_folders(spark, f"{root}/table", "line_seq BIGINT, sensor_id INT, car_count INT, running_total BIGINT")


def count_window_stream(spark: SparkSession, readings: DataFrame, root: str, size: int = 5) -> DataFrame:
    """Sums over each complete run of ``size`` readings of a sensor."""
    def completed(new: DataFrame, past: DataFrame) -> DataFrame:
        ends = new.select("sensor_id", F.col("line_seq").alias("last_line_seq"))
        return traffic.complete_runs(past.unionByName(new), size).join(ends, ["sensor_id", "last_line_seq"], "left_semi")

    numbered_stream(readings.select("line_seq", "sensor_id", "car_count"), "sensor_id", "line_seq", "car_count",
                    completed, root, keep=size)
    return read_folders(spark, f"{root}/table", "sensor_id INT, run_no BIGINT, first_line_seq BIGINT, "
                                                "last_line_seq BIGINT, car_count BIGINT")


def count_sliding_stream(spark: SparkSession, readings: DataFrame, root: str, size: int = 5, every: int = 3) -> DataFrame:
    """After every ``every``-th reading of a sensor, the sum over its last ``size`` readings."""
    numbered_stream(readings.select("line_seq", "sensor_id", "car_count"), "sensor_id", "line_seq", "car_count",
                    lambda new, past: traffic.sliding_sums(new, past.unionByName(new), size, every), root, keep=size)
    return read_folders(spark, f"{root}/table", "sensor_id INT, reading_no BIGINT, last_line_seq BIGINT, car_count BIGINT")


def _numbered_readings(spark, data_dir, name, job, max_files, source, glob, root):
    stream = traffic.parse_readings(_sensor_feed(spark, data_dir, max_files, source, glob)[0])
    return job(spark, stream, root or job_dir(spark, name))


def sensor_running_sum(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                       glob: str | None = None, root: str | None = None) -> DataFrame:
    """Running car total per sensor after every reading, continued across micro-batches."""
    return _numbered_readings(spark, data_dir, "sensor_running_sum", running_sum_stream, max_files, source, glob, root)


def sensor_count_window_sums(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                             glob: str | None = None, root: str | None = None) -> DataFrame:
    """Cars over each complete run of 5 readings per sensor, continued across micro-batches."""
    return _numbered_readings(spark, data_dir, "sensor_count_window_sums", count_window_stream, max_files, source,
                              glob, root)


def sensor_count_sliding_sums(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                              glob: str | None = None, root: str | None = None) -> DataFrame:
    """After every 3rd reading, cars over the last 5, continued across micro-batches."""
    return _numbered_readings(spark, data_dir, "sensor_count_sliding_sums", count_sliding_stream, max_files, source,
                              glob, root)


# --------------------------------------------------------------------------- messages

def _message_feed(spark, data_dir, max_files, source, glob, kafka_records: bool = False):
    """The topic's records as a stream and as a table.  With ``kafka_records`` the
    files hold records in Kafka's own layout (binary key and value), which are
    decoded to UTF-8 text first."""
    if not kafka_records:
        return _feed(spark, data_dir, "topic_messages", max_files, source, glob)
    pattern = glob or "*.parquet"
    r = spark.readStream.schema(KAFKA_RECORD_SCHEMA).option("pathGlobFilter", pattern)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    stream = decode_kafka(r.parquet(source or data_dir))
    static = decode_kafka(spark.read.schema(KAFKA_RECORD_SCHEMA).option("pathGlobFilter", pattern)
                          .parquet(source or data_dir))
    return stream, static


def word_count_stream(spark: SparkSession, values: DataFrame, root: str, column: str = "msg_value") -> DataFrame:
    """Running word counts upserted into a table keyed by word every micro-batch."""
    counts = values.select(F.explode(jvm_tokens(column)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    return upserted_table(spark, counts, root, ["word"])


def message_word_count(spark: SparkSession, data_dir: str, topic: str = messages.CHAT_TOPIC,
                       max_files: int = 1, source: str | None = None, glob: str | None = None,
                       root: str | None = None, kafka_records: bool = False) -> DataFrame:
    """Word count over one topic's messages as a stream; the final counts.  Only the
    records of ``topic`` are read; with ``kafka_records`` the values are decoded
    from Kafka's binary layout."""
    s = _message_feed(spark, data_dir, max_files, source, glob, kafka_records)[0]
    s = s.where((F.col("topic") == topic) & F.col("msg_value").isNotNull())
    return word_count_stream(spark, s, root or job_dir(spark, "message_word_count"))


def text_files_word_count(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Word count over the lines of the text files in ``folder``, read once as a bounded stream."""
    return word_count_stream(spark, text_stream(spark, folder, "\n"), root, column="value")


def _word_windows(d: DataFrame) -> DataFrame:
    w = d.select("msg_time", F.explode(ascii_words("msg_value")).alias("word"))
    g = w.groupBy(F.window("msg_time", "5 seconds").alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def windowed_word_count(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                        glob: str | None = None, root: str | None = None) -> DataFrame:
    """Non-empty words per 5-second window of message time, from the message stream."""
    chat = (F.col("topic") == messages.CHAT_TOPIC) & F.col("msg_value").isNotNull()
    s, _ = _message_feed(spark, data_dir, max_files, source, glob)
    return window_stream(spark, s.where(chat), _word_windows, ["word"], root or job_dir(spark, "windowed_word_count"))


def _room_minutes(d: DataFrame) -> DataFrame:
    g = d.groupBy("msg_key", F.window("msg_time", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.length("msg_value"), F.lit(0))).cast("bigint").alias("chars"))
    return g.select("msg_key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "messages", "chars")


def message_ingestion_window_counts(spark: SparkSession, data_dir: str, max_files: int = 1,
                                    source: str | None = None, glob: str | None = None,
                                    root: str | None = None) -> DataFrame:
    """Per room key, messages and characters per minute of log-append time, as a stream."""
    s, _ = _message_feed(spark, data_dir, max_files, source, glob)
    out = window_stream(spark, s, _room_minutes, ["msg_key"], root or job_dir(spark, "message_ingestion_window_counts"))
    return out.drop("window_end")


def word_running_counts(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                        glob: str | None = None, root: str | None = None) -> DataFrame:
    """Each token with its word's running count, continued across micro-batches."""
    root = root or job_dir(spark, "word_running_counts")
    s = _message_feed(spark, data_dir, max_files, source, glob)[0].where(
        (F.col("topic") == messages.CHAT_TOPIC) & F.col("msg_value").isNotNull())
    toks = s.select("msg_time", "kafka_partition", "msg_offset",
                    F.posexplode(jvm_tokens("msg_value")).alias("position", "word"))
    toks = toks.withColumn("position", F.col("position").cast("int"))
    columns = ["kafka_partition", "msg_offset", "position", "word"]
    numbered_stream(toks, "word", ["msg_time", "kafka_partition", "msg_offset", "position"], None,
                    lambda new, past: new.select(*columns, F.col("n").alias("running_count")), root,
                    block=lambda batch: even_blocks(batch, "msg_time"))
    return read_folders(spark, f"{root}/table", "kafka_partition INT, msg_offset BIGINT, position INT, word STRING, "
                                                "running_count BIGINT")


def unseen_records(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """One copy of each record of ``batch`` whose offset lies in none of the intervals ``seen``.

    Intervals and offsets meet by stretches of the log, so a busy log partition is spread over many tasks."""
    stretch = lambda c: F.floor(F.col(c) / OFFSETS_TOGETHER)
    log = ["topic", "kafka_partition"]
    cut = seen.select(*log, "first", "last", F.explode(F.sequence(stretch("first"), stretch("last"))).alias("stretch")).alias("s")
    b = batch.dropDuplicates([*log, "msg_offset"]).withColumn("stretch", stretch("msg_offset")).alias("b")
    same = [F.col("b." + c) == F.col("s." + c) for c in [*log, "stretch"]]
    return b.join(cut, [*same, F.col("b.msg_offset").between(F.col("s.first"), F.col("s.last"))], "left_anti").select(*batch.columns)


def message_dedup(spark: SparkSession, data_dir: str, max_files: int = 1, source: str | None = None,
                  glob: str | None = None, root: str | None = None) -> DataFrame:
    """The first copy of each record of the message stream.

    The offsets seen so far are kept as intervals for each log partition, so what is kept grows
    with the gaps in the log and not with its records."""
    root = root or job_dir(spark, "message_dedup")
    s = _message_feed(spark, data_dir, max_files, source, glob)[0]
    log, at = ["topic", "kafka_partition"], F.col("msg_offset")
    seen_schema = s.select(*log, at.alias("first"), at.alias("last")).schema

    def new_records(batch: DataFrame, batch_id: int):
        seen_root = f"{root}/seen"
        if tables.finish_update(spark, seen_root) >= batch_id:  # this batch was finished before a stop
            return {}
        new = unseen_records(batch, tables.read_current(spark, seen_root, seen_schema)).cache()
        return {"table": new}, [new], lambda: tables.update_table(
            seen_root, batch_id, new.select(*log, at.alias("first"), at.alias("last")),
            lambda old, more: tables.merge_intervals(old.unionByName(more), log, 1, "first", "last", []), tables.key_part(log))

    batch_folders(s, new_records, root, f"{root}/checkpoint")
    return read_folders(spark, f"{root}/table", s.schema)


def delimited_records(spark: SparkSession, folder: str, root: str, delimiter: str = "|",
                      max_files: int | None = 1) -> DataFrame:
    """Records of arriving text files cut at ``delimiter``, numbered 1.. in arrival order
    (files in name order, records in file order)."""
    def numbered(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"records": number_lines(batch)}

    batch_folders(text_stream(spark, folder, delimiter, max_files=max_files), numbered, root, f"{root}/checkpoint")
    recs = read_folders(spark, f"{root}/records", "file_path STRING, line_no BIGINT, line STRING")
    per_file = recs.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    j = recs.join(per_file, "file_path")
    return j.select((F.col("before") + F.col("line_no")).cast("bigint").alias("seq"), F.col("line").alias("record"))
