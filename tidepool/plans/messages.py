"""Messaging jobs over records read from a chat log topic (``topic_messages``).

Records are delivered at least once (about 1% twice, identical), one room key
holds a tenth of the rows, and values range from empty to many thousands of
characters.  Word jobs tokenise with JVM split rules (``tidepool.functions.text``),
so empty tokens behave as on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import WHITESPACE_RUN, ascii_words, jvm_split, jvm_tokens
from tidepool.functions.time import timestamp_bucket
from tidepool.operators.scans import running
from tidepool.operators.topn import top_n
from tidepool.sources.tables import read_table

CHAT_TOPIC = "chat-lines"
SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
SUFFIX = "--##bigdata##"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def chat_values(spark: SparkSession, data_dir: str, topic: str = CHAT_TOPIC) -> DataFrame:
    m = messages(spark, data_dir)
    return m.where((F.col("topic") == topic) & F.col("msg_value").isNotNull())


# SQL engines often case-map character by character; these spell out the full
# Unicode mappings the jobs use for the characters where that differs:
# U+0130 lower-cases to "i" + U+0307; sharp s and the fi ligature upper-case to two letters.
FULL_LOWER_SQL = "lower(replace(msg_value, '\u0130', 'i\u0307'))"
FULL_UPPER_SQL = "upper(replace(replace(msg_value, '\u00df', 'ss'), '\ufb01', 'fi'))"

_TOKENS_SQL = """
WITH v AS (SELECT *, """ + FULL_LOWER_SQL + """ AS low FROM topic_messages
           WHERE topic = 'chat-lines' AND msg_value IS NOT NULL),
s AS (SELECT *, regexp_replace(low, '[^A-Za-z0-9_]+$', '') AS stripped FROM v),
t AS (SELECT *, CASE WHEN stripped = '' AND low <> '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(stripped, '[^A-Za-z0-9_]+') END AS toks FROM s)
"""

_WORDS_SQL = """
WITH words AS (
  SELECT msg_time, unnest(regexp_extract_all(""" + FULL_LOWER_SQL + """, '[A-Za-z0-9_]+')) AS word
  FROM topic_messages WHERE topic = 'chat-lines' AND msg_value IS NOT NULL)
"""


def word_counts(values: DataFrame, column: str = "msg_value") -> DataFrame:
    """Count of every token (empty tokens included) over the given text column."""
    toks = values.select(F.explode(jvm_tokens(column)).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def message_word_count(spark: SparkSession, data_dir: str, topic: str = CHAT_TOPIC) -> DataFrame:
    """Final word counts over one topic's message values (every delivery counts)."""
    return word_counts(chat_values(spark, data_dir, topic))


MESSAGE_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""


def windowed_word_count(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Non-empty words counted per 5-second window of message time."""
    w = chat_values(spark, data_dir).select("msg_time", F.explode(ascii_words("msg_value")).alias("word"))
    g = w.groupBy(F.window("msg_time", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


WINDOWED_WORD_COUNT_SQL = _WORDS_SQL + """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, word,
       count(*)::BIGINT AS count
FROM (SELECT epoch_us(msg_time) // 5000000 * 5000000 AS ws, word FROM words) GROUP BY ws, word
"""


def word_running_counts(spark: SparkSession, data_dir: str, block_us: int = MINUTE_US) -> DataFrame:
    """Each token with its word's running count in stream order (msg_time, partition,
    offset, token position).  The count is a blocked scan over minutes of msg_time,
    so a very common word is counted across many tasks."""
    v = chat_values(spark, data_dir)
    toks = v.select("msg_time", "kafka_partition", "msg_offset",
                    F.posexplode(jvm_tokens("msg_value")).alias("position", "word"))
    r = running(toks, ["word"], ["msg_time", "kafka_partition", "msg_offset", "position"], None,
                "running_count", how="count", block=timestamp_bucket("msg_time", block_us))
    return r.select("kafka_partition", "msg_offset", F.col("position").cast("int").alias("position"), "word",
                    "running_count")


WORD_RUNNING_COUNTS_SQL = _TOKENS_SQL + """
, u AS (SELECT msg_time, kafka_partition, msg_offset, unnest(toks) AS word,
               unnest(range(len(toks))) AS position FROM t)
SELECT kafka_partition, msg_offset, position::INTEGER AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY msg_time, kafka_partition, msg_offset, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_count
FROM u
"""


def message_ingestion_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room key (null its own group) and minute of msg_time: records and characters."""
    m = messages(spark, data_dir)
    g = m.groupBy("msg_key", timestamp_bucket("msg_time", MINUTE_US).alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.length("msg_value"), F.lit(0))).cast("bigint").alias("chars"))
    return g


MESSAGE_INGESTION_WINDOW_COUNTS_SQL = """
SELECT msg_key, make_timestamp(epoch_us(msg_time) // 60000000 * 60000000) AS window_start,
       count(*)::BIGINT AS messages, sum(coalesce(length(msg_value), 0))::BIGINT AS chars
FROM topic_messages GROUP BY 1, 2
"""


def message_upper_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value upper-cased (full Unicode rules) with a fixed suffix, and its length."""
    m = messages(spark, data_dir).where(F.col("msg_value").isNotNull())
    return m.select("kafka_partition", "msg_offset",
                    F.concat(F.upper("msg_value"), F.lit(SUFFIX)).alias("shout"),
                    F.length("msg_value").alias("length"))


MESSAGE_UPPER_SUFFIX_SQL = """
SELECT kafka_partition, msg_offset, """ + FULL_UPPER_SQL + """ || '--##bigdata##' AS shout,
       length(msg_value)::INTEGER AS length
FROM topic_messages WHERE msg_value IS NOT NULL
"""


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each value split at single spaces (JVM split rules)."""
    m = messages(spark, data_dir).where(F.col("msg_value").isNotNull())
    t = m.select("kafka_partition", "msg_offset",
                 F.posexplode(jvm_split(F.col("msg_value"), " ", " +")).alias("position", "token"))
    return t.withColumn("position", F.col("position").cast("int"))


MESSAGE_TOKENS_SQL = """
WITH s AS (SELECT *, regexp_replace(msg_value, ' +$', '') AS stripped FROM topic_messages
           WHERE msg_value IS NOT NULL),
t AS (SELECT *, CASE WHEN stripped = '' AND msg_value <> '' THEN []::VARCHAR[]
                     ELSE string_split(stripped, ' ') END AS toks FROM s)
SELECT kafka_partition, msg_offset, unnest(range(len(toks)))::INTEGER AS position, unnest(toks) AS token FROM t
"""


def message_token_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One upper-cased array of whitespace-separated tokens per value (not exploded)."""
    m = messages(spark, data_dir).where(F.col("msg_value").isNotNull())
    return m.select("kafka_partition", "msg_offset",
                    jvm_split(F.upper("msg_value"), WHITESPACE_RUN, WHITESPACE_RUN).alias("tokens"))


MESSAGE_TOKEN_ARRAYS_SQL = r"""
WITH u AS (SELECT *, """ + FULL_UPPER_SQL + r""" AS up FROM topic_messages WHERE msg_value IS NOT NULL),
s AS (SELECT *, regexp_replace(up, '[ \t\n\x0B\f\r]+$', '') AS stripped FROM u)
SELECT kafka_partition, msg_offset,
       CASE WHEN stripped = '' AND up <> '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(stripped, '[ \t\n\x0B\f\r]+') END AS tokens
FROM s
"""


def room_message_concat(spark: SparkSession, data_dir: str, bucket_us: int = HOUR_US) -> DataFrame:
    """Per room key, all values concatenated in log order (msg_time, partition, offset).

    Values are first concatenated per (key, hour) - groups bounded by time - and the
    hourly pieces are then joined per key in hour order."""
    m = messages(spark, data_dir).where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull())
    piece = F.sort_array(F.collect_list(F.struct("msg_time", "kafka_partition", "msg_offset", "msg_value")))
    hourly = m.groupBy("msg_key", timestamp_bucket("msg_time", bucket_us).alias("h")).agg(
        F.count(F.lit(1)).alias("n"), piece.alias("p"))
    hourly = hourly.select("msg_key", "h", "n",
                           F.array_join(F.transform("p", lambda e: e["msg_value"]), "").alias("text"))
    g = hourly.groupBy("msg_key").agg(F.sum("n").alias("messages"),
                                      F.sort_array(F.collect_list(F.struct("h", "text"))).alias("parts"))
    return g.select("msg_key", "messages", F.array_join(F.transform("parts", lambda e: e["text"]), "").alias("text"))


ROOM_MESSAGE_CONCAT_SQL = """
SELECT msg_key, count(*)::BIGINT AS messages,
       string_agg(msg_value, '' ORDER BY msg_time, kafka_partition, msg_offset) AS text
FROM topic_messages WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL GROUP BY msg_key
"""


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each record (topic, partition, offset); copies are identical."""
    return messages(spark, data_dir).dropDuplicates(["topic", "kafka_partition", "msg_offset"])


MESSAGE_DEDUP_SQL = "SELECT DISTINCT * FROM topic_messages"


def top_words_per_hour(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent non-empty words per hour of message time."""
    w = chat_values(spark, data_dir).select(timestamp_bucket("msg_time", HOUR_US).alias("hour_start"),
                                            F.explode(ascii_words("msg_value")).alias("word"))
    g = w.groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("count"))
    t = top_n(g, ["hour_start"], [F.col("count").desc(), F.col("word")], n)
    return t.select("hour_start", F.col("rank").cast("int").alias("rank"), "word", "count")


TOP_WORDS_PER_HOUR_SQL = _WORDS_SQL + """
SELECT make_timestamp(hs) AS hour_start, rn::INTEGER AS rank, word, c AS count FROM (
  SELECT hs, word, c, row_number() OVER (PARTITION BY hs ORDER BY c DESC, word) AS rn FROM (
    SELECT epoch_us(msg_time) // 3600000000 * 3600000000 AS hs, word, count(*)::BIGINT AS c
    FROM words GROUP BY 1, 2)) WHERE rn <= 10
"""


def approx_distinct_words_per_hour(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per hour of message time: exact word count and an estimate of distinct words."""
    w = chat_values(spark, data_dir).select(timestamp_bucket("msg_time", HOUR_US).alias("hour_start"),
                                            F.explode(ascii_words("msg_value")).alias("word"))
    return w.groupBy("hour_start").agg(F.count(F.lit(1)).alias("tokens"),
                                       F.approx_count_distinct("word", rsd).alias("distinct_words"))


def text_sources_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values, product titles and category labels as one (source, text) table."""
    m = messages(spark, data_dir).where(F.col("msg_value").isNotNull()).select(
        F.lit("message").alias("source"), F.col("msg_value").alias("text"))
    t = read_table(spark, data_dir, "products", ["title"]).select(F.lit("title").alias("source"),
                                                                   F.col("title").alias("text"))
    lb = read_table(spark, data_dir, "categories", ["label"]).select(F.lit("label").alias("source"),
                                                                      F.col("label").alias("text"))
    return m.unionByName(t).unionByName(lb)


TEXT_SOURCES_UNION_SQL = """
SELECT 'message' AS source, msg_value AS text FROM topic_messages WHERE msg_value IS NOT NULL
UNION ALL SELECT 'title', title FROM products
UNION ALL SELECT 'label', label FROM categories
"""


def room_keywords(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per room key, its ``n`` most characteristic words: frequent there, used in few other rooms.

    The score is the word's uses in the room times the logarithm of all rooms over the rooms that
    use it; words that every room uses are left out.  Copies of a record count once."""
    m = chat_values(spark, data_dir).where(F.col("msg_key").isNotNull())
    m = m.dropDuplicates(["topic", "kafka_partition", "msg_offset"])
    uses = (m.select("msg_key", F.explode(ascii_words("msg_value")).alias("word"))
            .groupBy("msg_key", "word").agg(F.count(F.lit(1)).alias("uses")))
    rooms = uses.groupBy("word").agg(F.count(F.lit(1)).alias("rooms"))
    all_rooms = uses.agg(F.count_distinct("msg_key")).scalar()
    scored = (uses.join(rooms.withColumn("all_rooms", all_rooms).where("rooms < all_rooms"), "word")
              .withColumn("score", F.round(F.col("uses") * F.log(F.col("all_rooms") / F.col("rooms")), 6)))
    t = top_n(scored, ["msg_key"], [F.col("score").desc(), F.col("word")], n)
    return t.select("msg_key", F.col("rank").cast("int").alias("rank"), "word", "uses", "rooms", "score")


ROOM_KEYWORDS_SQL = """
WITH words AS (
  SELECT msg_key, unnest(regexp_extract_all(""" + FULL_LOWER_SQL + """, '[A-Za-z0-9_]+')) AS word
  FROM (SELECT DISTINCT topic, kafka_partition, msg_offset, msg_key, msg_value FROM topic_messages)
  WHERE topic = 'chat-lines' AND msg_key IS NOT NULL AND msg_value IS NOT NULL),
u AS (SELECT msg_key, word, count(*) AS uses FROM words GROUP BY 1, 2),
r AS (SELECT word, count(*) AS rooms FROM u GROUP BY 1),
s AS (SELECT u.*, rooms, round(uses * ln((SELECT count(DISTINCT msg_key) FROM u) / rooms::DOUBLE), 6) AS score
      FROM u JOIN r ON u.word = r.word WHERE rooms < (SELECT count(DISTINCT msg_key) FROM u))
SELECT msg_key, rn::INTEGER AS rank, word, uses::BIGINT AS uses, rooms::BIGINT AS rooms, score FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY score DESC, word) AS rn FROM s) WHERE rn <= 5
"""


def room_burst_alerts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Minutes in which a room had far more messages than usual: over ``k`` standard deviations
    above the mean of its minutes with messages.  Whole numbers decide, so nothing is rounded."""
    minutes = message_ingestion_window_counts(spark, data_dir).where(F.col("msg_key").isNotNull())
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    usual = minutes.groupBy("msg_key").agg(F.count(F.lit(1)).alias("m"), F.sum("messages").alias("s"),
                                           F.sum(F.col("messages") * F.col("messages")).alias("q"))
    above = exact("m") * exact("messages") - exact("s")
    spread = exact("m") * exact("q") - exact("s") * exact("s")
    return minutes.join(usual, "msg_key").where((above > 0) & (above * above > k * k * spread)).select(
        "msg_key", "window_start", "messages", (F.col("s") / F.col("m")).alias("usual_rate"))


ROOM_BURST_ALERTS_SQL = """
WITH c AS (SELECT msg_key, make_timestamp(epoch_us(msg_time) // 60000000 * 60000000) AS window_start,
                  count(*)::HUGEINT AS messages FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY 1, 2),
u AS (SELECT *, count(*) OVER w AS m, sum(messages) OVER w AS s, sum(messages * messages) OVER w AS q
      FROM c WINDOW w AS (PARTITION BY msg_key))
SELECT msg_key, window_start, messages::BIGINT AS messages, s::DOUBLE / m AS usual_rate
FROM u WHERE m * messages > s AND (m * messages - s) * (m * messages - s) > 9 * (m * q - s * s)
"""
