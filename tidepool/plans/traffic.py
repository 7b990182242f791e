"""Traffic-sensor jobs over the raw socket lines (``sensor_lines``) and the sensor
catalogue (``sensors``).

Lines are ``sensor_id,car_count`` with plenty of dirt; ``parse_readings`` keeps the
lines whose first two comma-separated fields are 32-bit integers once characters
up to U+0020 are trimmed, and sends every other line to a quarantine.  Time is
``received_at`` (processing time).  One sensor sends about a tenth of all lines,
so per-sensor ordered logic uses the blocked scans and bucketed sessions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.parse import INT_TEXT, strict_int
from tidepool.functions.text import trim_control
from tidepool.functions.time import timestamp_bucket
from tidepool.operators.joins import cross_pairs
from tidepool.operators.scans import row_numbers, running, running_many
from tidepool.operators.sessions import gap_sessions
from tidepool.session import job_dir
from tidepool.sinks.files import write_single_sorted
from tidepool.sources.files import read_numbered_lines
from tidepool.sources.tables import read_table

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
SESSION_GAP_US = 10 * MINUTE_US


def sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines")


def sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensors")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``sensor_id`` and ``car_count`` (null when the line does not parse) and ``ok``."""
    fields = F.split(F.col("line"), ",", -1)
    first = trim_control(F.try_element_at(fields, F.lit(1)))
    second = trim_control(F.try_element_at(fields, F.lit(2)))
    d = lines.withColumn("sensor_id", strict_int(first)).withColumn("car_count", strict_int(second))
    return d.withColumn("ok", F.col("sensor_id").isNotNull() & F.col("car_count").isNotNull())


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parsed readings: ``line_seq, received_at, sensor_id, car_count``."""
    return classify_lines(lines).where("ok").select("line_seq", "received_at", "sensor_id", "car_count")


def rejected_lines(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).where(~F.col("ok")).select("line_seq", "received_at", "line")


def reject_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason``: why a line is rejected, or null for a reading."""
    fields = F.split(F.col("line"), ",", -1)
    first = trim_control(F.try_element_at(fields, F.lit(1)))
    second = trim_control(F.try_element_at(fields, F.lit(2)))
    reason = (F.when(trim_control("line") == "", "blank")
              .when(F.size(fields) < 2, "one field")
              .when(~first.rlike(INT_TEXT), "sensor id not an integer")
              .when(first.try_cast("int").isNull(), "sensor id out of range")
              .when(~second.rlike(INT_TEXT), "car count not an integer")
              .when(second.try_cast("int").isNull(), "car count out of range"))
    return lines.withColumn("reason", reason)


def sensor_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected socket lines counted by reason, with the first and last line affected."""
    r = reject_reason(sensor_lines(spark, data_dir)).where(F.col("reason").isNotNull())
    return r.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"), F.min("line_seq").alias("first_line_seq"),
                                   F.max("line_seq").alias("last_line_seq"))


SENSOR_REJECT_REASONS_SQL = r"""
WITH t AS (
  SELECT line_seq, line, string_split(line, ',') AS f,
         regexp_replace(string_split(line, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
         regexp_replace(coalesce(string_split(line, ',')[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b
  FROM sensor_lines),
r AS (
  SELECT line_seq, CASE
    WHEN regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'blank'
    WHEN len(f) < 2 THEN 'one field'
    WHEN NOT regexp_full_match(a, '[+-]?[0-9]+') THEN 'sensor id not an integer'
    WHEN TRY_CAST(a AS INTEGER) IS NULL THEN 'sensor id out of range'
    WHEN NOT regexp_full_match(b, '[+-]?[0-9]+') THEN 'car count not an integer'
    WHEN TRY_CAST(b AS INTEGER) IS NULL THEN 'car count out of range' END AS reason
  FROM t)
SELECT reason, count(*)::BIGINT AS lines, min(line_seq) AS first_line_seq, max(line_seq) AS last_line_seq
FROM r WHERE reason IS NOT NULL GROUP BY reason
"""


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_readings(sensor_lines(spark, data_dir))


_READINGS_SQL = r"""
WITH split AS (
  SELECT line_seq, received_at, line, string_split(line, ',') AS f FROM sensor_lines),
trimmed AS (
  SELECT *, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
            regexp_replace(coalesce(f[2], ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b
  FROM split),
classified AS (
  SELECT line_seq, received_at, line,
         CASE WHEN len(f) >= 2 AND regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(b, '[+-]?[0-9]+')
              THEN TRY_CAST(a AS INTEGER) END AS sensor_id,
         CASE WHEN len(f) >= 2 AND regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(b, '[+-]?[0-9]+')
              THEN TRY_CAST(b AS INTEGER) END AS car_count
  FROM trimmed),
readings AS (
  SELECT line_seq, received_at, sensor_id, car_count FROM classified
  WHERE sensor_id IS NOT NULL AND car_count IS NOT NULL)
"""


def sensor_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line; write readings and the quarantine of rejected lines as two
    tables; return the readings table."""
    out = job_dir(spark, "sensor_line_parse")
    c = classify_lines(sensor_lines(spark, data_dir)).cache()
    c.where("ok").select("line_seq", "received_at", "sensor_id", "car_count").write.parquet(out + "/readings")
    c.where(~F.col("ok")).select("line_seq", "received_at", "line").write.parquet(out + "/quarantine")
    c.unpersist()
    return spark.read.parquet(out + "/readings")


SENSOR_LINE_PARSE_SQL = _READINGS_SQL + "SELECT * FROM readings"


def even_busy_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose car count is even and above 5."""
    r = readings(spark, data_dir)
    return r.where((F.col("car_count") % 2 == 0) & (F.col("car_count") > 5)).select(
        "line_seq", "sensor_id", "car_count")


EVEN_BUSY_READINGS_SQL = _READINGS_SQL + """
SELECT line_seq, sensor_id, car_count FROM readings WHERE car_count % 2 = 0 AND car_count > 5
"""


def sensor_global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: number of readings and 64-bit total of cars."""
    r = readings(spark, data_dir)
    return r.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"),
                                      F.sum("car_count").alias("car_count"))


SENSOR_GLOBAL_TOTALS_SQL = _READINGS_SQL + """
SELECT sensor_id, count(*)::BIGINT AS readings, sum(car_count)::BIGINT AS car_count FROM readings GROUP BY 1
"""


def sensor_even_odd_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the sum of even car counts and the sum of odd ones (0 when none)."""
    r = readings(spark, data_dir)
    even = F.col("car_count") % 2 == 0
    return r.groupBy("sensor_id").agg(
        F.sum(F.when(even, F.col("car_count")).otherwise(0).cast("bigint")).alias("even_sum"),
        F.sum(F.when(~even, F.col("car_count")).otherwise(0).cast("bigint")).alias("odd_sum"))


SENSOR_EVEN_ODD_SUMS_SQL = _READINGS_SQL + """
SELECT sensor_id, sum(CASE WHEN car_count % 2 = 0 THEN car_count ELSE 0 END)::BIGINT AS even_sum,
       sum(CASE WHEN car_count % 2 <> 0 THEN car_count ELSE 0 END)::BIGINT AS odd_sum
FROM readings GROUP BY 1
"""


def sensor_reading_totals_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued sensor with its total cars, or -1 when it sent no valid reading."""
    totals = readings(spark, data_dir).groupBy("sensor_id").agg(F.sum("car_count").alias("total"))
    totals = totals.withColumn("matched", F.lit(True)).withColumn("sensor_id", F.col("sensor_id").cast("bigint"))
    s = sensors(spark, data_dir).select("sensor_id")
    j = s.join(totals, "sensor_id", "left")
    return j.select("sensor_id", F.when(F.col("matched"), F.col("total")).otherwise(F.lit(-1)).cast("bigint")
                    .alias("car_count"))


SENSOR_READING_TOTALS_LEFT_SQL = _READINGS_SQL + """
SELECT s.sensor_id, CASE WHEN t.sensor_id IS NULL THEN -1 ELSE t.total END::BIGINT AS car_count
FROM sensors s LEFT JOIN (SELECT sensor_id, sum(car_count) AS total FROM readings GROUP BY 1) t
ON s.sensor_id = t.sensor_id
"""


def road_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars per road per hour of received_at, readings joined to the catalogue.

    Readings are reduced to one row per (sensor, hour) before the join, so the
    join only sees catalogue-sized rows per hour."""
    r = readings(spark, data_dir)
    per_sensor = r.groupBy(F.col("sensor_id").cast("bigint").alias("sensor_id"),
                           timestamp_bucket("received_at", HOUR_US).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("car_count").alias("car_count"))
    s = sensors(spark, data_dir).where(F.col("site.road").isNotNull()).select(
        "sensor_id", F.col("site.road").alias("road"))
    j = per_sensor.join(s, "sensor_id")
    return j.groupBy("road", "hour_start").agg(F.count(F.lit(1)).alias("sensors"),
                                                F.sum("readings").alias("readings"),
                                                F.sum("car_count").alias("car_count"))


ROAD_HOURLY_TRAFFIC_SQL = _READINGS_SQL + """
SELECT s.site.road AS road, make_timestamp(epoch_us(r.received_at) // 3600000000 * 3600000000) AS hour_start,
       count(DISTINCT r.sensor_id)::BIGINT AS sensors, count(*)::BIGINT AS readings,
       sum(r.car_count)::BIGINT AS car_count
FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
WHERE s.site IS NOT NULL AND s.site.road IS NOT NULL GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- time windows

def _window_counts(r: DataFrame, window) -> DataFrame:
    g = r.groupBy("sensor_id", window.alias("w")).agg(F.count(F.lit(1)).alias("readings"),
                                                      F.sum("car_count").alias("car_count"))
    return g.select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "car_count")


def tumbling_counts(r: DataFrame, size: str = "5 seconds") -> DataFrame:
    return _window_counts(r, F.window("received_at", size))


def sliding_counts(r: DataFrame, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    return _window_counts(r, F.window("received_at", size, slide))


def gapped_counts(r: DataFrame, size_us: int = 3 * SECOND_US, every_us: int = 5 * SECOND_US) -> DataFrame:
    """Windows ``[k*every, k*every + size)`` with ``size < every``: readings in the gaps
    are dropped, the rest are tumbled by ``every`` and the window end set to start + size."""
    us = F.unix_micros("received_at")
    kept = r.where(F.pmod(us, F.lit(every_us)) < size_us)
    g = kept.groupBy("sensor_id", F.window("received_at", f"{every_us} microseconds").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("car_count").alias("car_count"))
    return g.select("sensor_id", F.col("w.start").alias("window_start"),
                    F.timestamp_micros(F.unix_micros("w.start") + size_us).alias("window_end"), "readings",
                    "car_count")


def sensor_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars per sensor in back-to-back 5-second windows of arrival time."""
    return tumbling_counts(readings(spark, data_dir))


SENSOR_TUMBLING_COUNTS_SQL = _READINGS_SQL + """
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       count(*)::BIGINT AS readings, sum(car_count)::BIGINT AS car_count
FROM (SELECT *, epoch_us(received_at) // 5000000 * 5000000 AS ws FROM readings) GROUP BY sensor_id, ws
"""


def sensor_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars per sensor in 10-second windows starting every 5 seconds."""
    return sliding_counts(readings(spark, data_dir))


SENSOR_SLIDING_COUNTS_SQL = _READINGS_SQL + """
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*)::BIGINT AS readings, sum(car_count)::BIGINT AS car_count
FROM (SELECT *, epoch_us(received_at) // 5000000 * 5000000 AS ws FROM readings
      UNION ALL
      SELECT *, epoch_us(received_at) // 5000000 * 5000000 - 5000000 AS ws FROM readings)
GROUP BY sensor_id, ws
"""


def sensor_gapped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars per sensor in 3-second windows starting every 5 seconds."""
    return gapped_counts(readings(spark, data_dir))


SENSOR_GAPPED_COUNTS_SQL = _READINGS_SQL + """
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end,
       count(*)::BIGINT AS readings, sum(car_count)::BIGINT AS car_count
FROM (SELECT *, epoch_us(received_at) // 5000000 * 5000000 AS ws FROM readings
      WHERE epoch_us(received_at) % 5000000 < 3000000) GROUP BY sensor_id, ws
"""


def sensor_session_counts(spark: SparkSession, data_dir: str, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Cars per sensor per burst of activity; a gap longer than ``gap_us`` ends a burst."""
    r = readings(spark, data_dir)
    s = gap_sessions(r, ["sensor_id"], F.unix_micros("received_at"), gap_us, sums={"car_count": "car_count"})
    return s.select("sensor_id", F.timestamp_micros("first_t").alias("session_start"),
                    F.timestamp_micros(F.col("last_t") + gap_us).alias("session_end"),
                    F.col("events").alias("readings"), "car_count")


SENSOR_SESSION_COUNTS_SQL = _READINGS_SQL + """
, o AS (
  SELECT sensor_id, epoch_us(received_at) AS t, car_count,
         CASE WHEN epoch_us(received_at) - lag(epoch_us(received_at)) OVER w <= 600000000 THEN 0 ELSE 1 END AS new_s
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY received_at, line_seq)),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY sensor_id ORDER BY t, new_s DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT sensor_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 600000000) AS session_end,
       count(*)::BIGINT AS readings, sum(car_count)::BIGINT AS car_count
FROM s GROUP BY sensor_id, sid
"""


def sensor_silence_alerts(spark: SparkSession, data_dir: str, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Per catalogued sensor, every silence longer than ``gap_us`` between two valid
    readings: when it began (the last reading before it), when it ended and its
    length in whole minutes.  Silences are the gaps between consecutive activity
    sessions, so only session summaries are ordered per sensor."""
    r = readings(spark, data_dir)
    s = gap_sessions(r, ["sensor_id"], F.unix_micros("received_at"), gap_us)
    w = Window.partitionBy("sensor_id").orderBy("first_t")
    g = s.withColumn("silence_start_us", F.lag("last_t").over(w)).where(F.col("silence_start_us").isNotNull())
    known = sensors(spark, data_dir).select(F.col("sensor_id").cast("int").alias("sensor_id"))
    g = g.join(known, "sensor_id")
    return g.select(F.col("sensor_id").cast("bigint").alias("sensor_id"),
                    F.timestamp_micros("silence_start_us").alias("silence_start"),
                    F.timestamp_micros("first_t").alias("silence_end"),
                    F.floor((F.col("first_t") - F.col("silence_start_us")) / MINUTE_US).cast("bigint").alias("minutes"))


SENSOR_SILENCE_ALERTS_SQL = _READINGS_SQL + """
, g AS (SELECT sensor_id, epoch_us(received_at) AS t,
               lag(epoch_us(received_at)) OVER (PARTITION BY sensor_id ORDER BY received_at, line_seq) AS prev
        FROM readings)
SELECT g.sensor_id::BIGINT AS sensor_id, make_timestamp(prev) AS silence_start, make_timestamp(t) AS silence_end,
       ((t - prev) // 60000000)::BIGINT AS minutes
FROM g JOIN sensors s ON g.sensor_id = s.sensor_id
WHERE t - prev > 600000000
"""


# --------------------------------------------------------------------------- arrival-order logic

def running_totals(r: DataFrame) -> DataFrame:
    t = running(r, ["sensor_id"], "line_seq", "car_count", "running_total", how="sum")
    return t.select("line_seq", "sensor_id", "car_count", F.col("running_total").cast("bigint"))


def sensor_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's running car total after every reading, in line_seq order."""
    return running_totals(readings(spark, data_dir))


SENSOR_RUNNING_SUM_SQL = _READINGS_SQL + """
SELECT line_seq, sensor_id, car_count,
       sum(car_count) OVER (PARTITION BY sensor_id ORDER BY line_seq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total
FROM readings
"""


def count_window_sums(r: DataFrame, size: int = 5) -> DataFrame:
    """Sums over each complete run of ``size`` consecutive readings per sensor."""
    return complete_runs(row_numbers(r, ["sensor_id"], "line_seq", "n"), size)


def complete_runs(numbered: DataFrame, size: int) -> DataFrame:
    """Sums over the complete runs among readings numbered ``n`` = 1, 2, ... per sensor."""
    runs = numbered.withColumn("run_no", F.floor((F.col("n") - 1) / size).cast("bigint") + 1)
    g = runs.groupBy("sensor_id", "run_no").agg(
        F.count(F.lit(1)).alias("k"), F.min("line_seq").alias("first_line_seq"),
        F.max("line_seq").alias("last_line_seq"), F.sum("car_count").alias("car_count"))
    return g.where(F.col("k") == size).drop("k")


def sensor_count_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, cars over each run of 5 consecutive readings; an unfinished run is not emitted."""
    return count_window_sums(readings(spark, data_dir))


SENSOR_COUNT_WINDOW_SUMS_SQL = _READINGS_SQL + """
SELECT sensor_id, run_no, min(line_seq) AS first_line_seq, max(line_seq) AS last_line_seq,
       sum(car_count)::BIGINT AS car_count
FROM (SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY line_seq) - 1) // 5 + 1 AS run_no
      FROM readings)
GROUP BY sensor_id, run_no HAVING count(*) = 5
"""


def count_sliding_sums(r: DataFrame, size: int = 5, every: int = 3) -> DataFrame:
    """After every ``every``-th reading of a sensor, the sum over its last ``size`` readings."""
    t = running_many(r, ["sensor_id"], "line_seq", [(None, "n", "count"), ("car_count", "total", "sum")])
    return sliding_sums(t, t, size, every)


def sliding_sums(new: DataFrame, known: DataFrame, size: int, every: int) -> DataFrame:
    """For every ``every``-th reading n in ``new``, the sum over readings max(1, n-size+1)..n:
    its running total less that of reading n-size, which is looked up in ``known``."""
    emit = new.where(F.col("n") % every == 0).select("sensor_id", "n", "line_seq", "total")
    back = known.select("sensor_id", (F.col("n") + size).alias("n"), F.col("total").alias("before"))
    j = emit.join(back, ["sensor_id", "n"], "left")
    return j.select("sensor_id", F.col("n").alias("reading_no"), F.col("line_seq").alias("last_line_seq"),
                    (F.col("total") - F.coalesce(F.col("before"), F.lit(0))).cast("bigint").alias("car_count"))


def sensor_count_sliding_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, after every 3rd reading, cars over its last 5 readings."""
    return count_sliding_sums(readings(spark, data_dir))


SENSOR_COUNT_SLIDING_SUMS_SQL = _READINGS_SQL + """
SELECT sensor_id, n AS reading_no, line_seq AS last_line_seq, s::BIGINT AS car_count FROM (
  SELECT sensor_id, line_seq, row_number() OVER w AS n,
         sum(car_count) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY line_seq)) WHERE n % 3 = 0
"""

_TWO_63 = Decimal(2 ** 63)
_TWO_64 = Decimal(2 ** 64)


def _wrap64(x):
    """Two's-complement wrap of an exact decimal integer into the signed 64-bit range."""
    half = F.lit(_TWO_63).cast("decimal(38,0)")
    return (F.pmod(x + half, F.lit(_TWO_64).cast("decimal(38,0)")) - half).cast("bigint")


def _dec(c):
    return c.cast("decimal(20,0)")


def ordered_fold(r: DataFrame, group_cols: list, block_size: int = 1 << 16) -> DataFrame:
    """Fold car counts in line_seq order: start with the first value, then add the next
    value when the accumulator is even, otherwise multiply; 64-bit wrap-around.

    The accumulator always has the parity of the last value folded in, so every step
    after the first is a known affine map (x + v, or x * v) chosen by the previous
    value.  Affine maps compose associatively, so each group is cut into line_seq
    blocks: every block composes its own steps (bounded by ``block_size`` rows),
    and the per-block maps are then composed in block order per group.  No group is
    ever collected whole.
    """
    blk = F.col("line_seq") - F.pmod(F.col("line_seq"), F.lit(block_size))
    b = r.groupBy(*group_cols, blk.alias("__blk")).agg(
        F.sort_array(F.collect_list(F.struct("line_seq", F.col("car_count").cast("bigint").alias("v")))).alias("e"))
    first_v = F.col("e")[0]["v"]
    tail = F.slice("e", 2, F.greatest(F.size("e") - 1, F.lit(0)))
    init = F.struct(F.lit(1).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"), first_v.alias("prev"))

    def step(acc, e):
        even = acc["prev"] % 2 == 0
        mul = F.when(even, F.lit(1)).otherwise(e["v"])
        add = F.when(even, e["v"]).otherwise(F.lit(0))
        return F.struct(_wrap64(_dec(mul) * _dec(acc["a"])).alias("a"),
                        _wrap64(_dec(mul) * _dec(acc["b"]) + _dec(add)).alias("b"),
                        e["v"].alias("prev"))

    maps = b.select(*group_cols, "__blk", first_v.alias("first"), F.aggregate(tail, init, step).alias("m"))
    g = maps.groupBy(*group_cols).agg(F.sort_array(F.collect_list(
        F.struct("__blk", "first", F.col("m.a").alias("a"), F.col("m.b").alias("b"), F.col("m.prev").alias("last")))
    ).alias("blocks"))
    head = F.col("blocks")[0]
    start = F.struct(_wrap64(_dec(head["a"]) * _dec(head["first"]) + _dec(head["b"])).alias("x"),
                     head["last"].alias("last"))

    def join_block(acc, blk_map):
        x = F.when(acc["last"] % 2 == 0, _wrap64(_dec(acc["x"]) + _dec(blk_map["first"]))) \
            .otherwise(_wrap64(_dec(acc["x"]) * _dec(blk_map["first"])))
        return F.struct(_wrap64(_dec(blk_map["a"]) * _dec(x) + _dec(blk_map["b"])).alias("x"),
                        blk_map["last"].alias("last"))

    rest = F.slice("blocks", 2, F.greatest(F.size("blocks") - 1, F.lit(0)))
    return g.select(*group_cols, F.aggregate(rest, start, join_block)["x"].alias("folded"))


def sensor_ordered_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and minute of received_at, the order-dependent fold of car counts."""
    r = readings(spark, data_dir).withColumn("window_start", timestamp_bucket("received_at", MINUTE_US))
    return ordered_fold(r, ["sensor_id", "window_start"])


SENSOR_ORDERED_FOLD_SQL = _READINGS_SQL + """
SELECT sensor_id, make_timestamp(ws) AS window_start,
  list_reduce(list(car_count::BIGINT ORDER BY line_seq), lambda acc, v:
    CASE WHEN acc % 2 = 0
         THEN ((((acc::HUGEINT + v) + 9223372036854775808) % 18446744073709551616 + 18446744073709551616)
               % 18446744073709551616 - 9223372036854775808)::BIGINT
         ELSE ((((acc::HUGEINT * v) + 9223372036854775808) % 18446744073709551616 + 18446744073709551616)
               % 18446744073709551616 - 9223372036854775808)::BIGINT END) AS folded
FROM (SELECT *, epoch_us(received_at) // 60000000 * 60000000 AS ws FROM readings) GROUP BY sensor_id, ws
"""


def sensor_count_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and minute, the product of car counts as a double (exactly 0 when
    any count is 0; infinities beyond the double range)."""
    r = readings(spark, data_dir)
    g = r.groupBy("sensor_id", timestamp_bucket("received_at", MINUTE_US).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max((F.col("car_count") == 0).cast("int")).alias("zero"),
        F.product(F.col("car_count").cast("double")).alias("p"))
    return g.select("sensor_id", "window_start", "readings",
                    F.when(F.col("zero") == 1, F.lit(0.0)).otherwise(F.col("p")).alias("product"))


SENSOR_COUNT_PRODUCTS_SQL = _READINGS_SQL + """
SELECT sensor_id, make_timestamp(ws) AS window_start, count(*)::BIGINT AS readings,
       CASE WHEN bool_or(car_count = 0) THEN 0.0 ELSE product(car_count::DOUBLE) END AS product
FROM (SELECT *, epoch_us(received_at) // 60000000 * 60000000 AS ws FROM readings) GROUP BY sensor_id, ws
"""


def sensor_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars per catalogued sensor for every minute of the observed span, 0 for silent minutes.

    The span's two ends are read with one aggregate; the grid is generated per
    sensor across tasks and matched with per-(sensor, minute) totals."""
    r = readings(spark, data_dir)
    per_minute = r.groupBy(F.col("sensor_id").cast("bigint").alias("sensor_id"),
                           timestamp_bucket("received_at", MINUTE_US).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("car_count").alias("cars"))
    ends = r.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    s = sensors(spark, data_dir).select("sensor_id")
    if ends is None or ends["lo"] is None:
        return s.select("sensor_id", F.lit(None).cast("timestamp").alias("minute_start"),
                        F.lit(0).cast("bigint").alias("readings"),
                        F.lit(0).cast("bigint").alias("car_count")).where(F.lit(False))
    lo = timestamp_bucket(F.lit(ends["lo"]), MINUTE_US)
    hi = timestamp_bucket(F.lit(ends["hi"]), MINUTE_US)
    spread = s.repartition(spark.sparkContext.defaultParallelism)
    grid = spread.select("sensor_id", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MINUTE"))).alias("minute_start"))
    j = grid.join(per_minute, ["sensor_id", "minute_start"], "left")
    return j.select("sensor_id", "minute_start", F.coalesce("n", F.lit(0)).cast("bigint").alias("readings"),
                    F.coalesce("cars", F.lit(0)).cast("bigint").alias("car_count"))


SENSOR_MINUTE_GRID_SQL = _READINGS_SQL + """
, m AS (SELECT sensor_id, epoch_us(received_at) // 60000000 * 60000000 AS ms, count(*) AS n, sum(car_count) AS cars
        FROM readings GROUP BY 1, 2),
span AS (SELECT min(epoch_us(received_at)) // 60000000 * 60000000 AS lo,
                max(epoch_us(received_at)) // 60000000 * 60000000 AS hi FROM readings),
grid AS (SELECT s.sensor_id, unnest(range(span.lo, span.hi + 1, 60000000)) AS ms FROM sensors s, span
         WHERE span.lo IS NOT NULL)
SELECT g.sensor_id, make_timestamp(g.ms) AS minute_start, coalesce(m.n, 0)::BIGINT AS readings,
       coalesce(m.cars, 0)::BIGINT AS car_count
FROM grid g LEFT JOIN m ON g.sensor_id = m.sensor_id AND g.ms = m.ms
"""


# --------------------------------------------------------------------------- catalogue-only jobs

def sensor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered pairs of catalogued sensors (self pairs included), with the right side declared small."""
    s = sensors(spark, data_dir)
    left = s.select(F.col("sensor_id").alias("left_sensor_id"))
    right = s.select(F.col("sensor_id").alias("right_sensor_id"))
    return cross_pairs(left, right, small="right")


SENSOR_PAIRS_SQL = """
SELECT a.sensor_id AS left_sensor_id, b.sensor_id AS right_sensor_id FROM sensors a CROSS JOIN sensors b
"""


def sensor_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered sensor pair scored by (x_left + x_right) + (y_left + y_right)."""
    s = sensors(spark, data_dir)
    left = s.select(F.col("sensor_id").alias("left_sensor_id"), F.col("x").alias("lx"), F.col("y").alias("ly"))
    right = s.select(F.col("sensor_id").alias("right_sensor_id"), F.col("x").alias("rx"), F.col("y").alias("ry"))
    p = cross_pairs(left, right)
    return p.select("left_sensor_id", "right_sensor_id",
                    ((F.col("lx") + F.col("rx")) + (F.col("ly") + F.col("ry"))).alias("score"))


SENSOR_PAIR_SCORES_SQL = """
SELECT a.sensor_id AS left_sensor_id, b.sensor_id AS right_sensor_id, (a.x + b.x) + (a.y + b.y) AS score
FROM sensors a CROSS JOIN sensors b
"""


def sensor_coordinates_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (sensor_id, name, value) row per sensor and coordinate."""
    s = sensors(spark, data_dir).select("sensor_id", "x", "y")
    return s.unpivot(["sensor_id"], ["x", "y"], "name", "value")


SENSOR_COORDINATES_UNPIVOT_SQL = """
SELECT sensor_id, 'x' AS name, x AS value FROM sensors UNION ALL SELECT sensor_id, 'y', y FROM sensors
"""


def sensor_point_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor position mapped to (2x, y + 1)."""
    s = sensors(spark, data_dir)
    return s.select("sensor_id", (F.col("x") * 2).alias("x2"), (F.col("y") + 1).alias("y1"))


SENSOR_POINT_TRANSFORM_SQL = "SELECT sensor_id, 2 * x AS x2, y + 1 AS y1 FROM sensors"


def sensor_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sensors as one file ordered by site km (nulls first, then sensor_id) and
    read it back with each line's position."""
    out = job_dir(spark, "sensor_sorted_export")
    s = sensors(spark, data_dir).select("sensor_id", F.col("site.km").alias("km"))
    write_single_sorted(s, out, [F.col("km").asc_nulls_first(), F.col("sensor_id")], fmt="csv",
                        mode="error", header="false", lineSep="\n")
    lines = read_numbered_lines(spark, out, recursive=False).where(F.col("file_name").rlike(r"\.csv\z"))
    parts = F.split("line", ",", -1)
    return lines.select(F.col("line_no").alias("position"), parts[0].cast("bigint").alias("sensor_id"),
                        F.when(parts[1] == "", None).otherwise(parts[1].cast("double")).alias("km"))


SENSOR_SORTED_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY site.km ASC NULLS FIRST, sensor_id)::BIGINT AS position, sensor_id,
       site.km AS km
FROM sensors
"""


QUARTERS_PER_DAY = 96


def road_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per road and UTC day with any cars: the busiest hour that starts on a quarter hour (the
    earliest on a tie), its cars, and the peak-hour factor - those cars over four times the cars
    of its busiest quarter hour.  Readings of negative counts are left out.

    Readings are summed per sensor and quarter hour before they meet the catalogue."""
    r = readings(spark, data_dir).where("car_count >= 0")
    quarter = F.floor(F.unix_micros("received_at") / (15 * MINUTE_US))
    r = r.groupBy("sensor_id", quarter.alias("quarter")).agg(F.sum("car_count").alias("cars"))
    road = sensors(spark, data_dir).select("sensor_id", F.col("site.road").alias("road")).where("road IS NOT NULL")
    q = r.join(road, "sensor_id").groupBy("road", "quarter").agg(F.sum("cars").alias("cars"))
    day, of_day = F.floor(F.col("quarter") / QUARTERS_PER_DAY), F.pmod("quarter", F.lit(QUARTERS_PER_DAY))
    # each quarter hour counts for the hours that hold it and lie within its day
    starts = F.sequence(F.greatest(of_day - 3, F.lit(0)), F.least(of_day, F.lit(QUARTERS_PER_DAY - 4)))
    hours = (q.select("road", day.alias("day"), F.explode(starts).alias("start"), "cars")
             .groupBy("road", "day", "start").agg(F.sum("cars").alias("cars"), F.max("cars").alias("busiest")))
    peak = hours.groupBy("road", "day").agg(
        F.max(F.struct("cars", (-F.col("start")).alias("neg_start"), "busiest")).alias("p")).where("p.cars > 0")
    return peak.select(
        "road", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.timestamp_micros((F.col("day") * QUARTERS_PER_DAY - F.col("p.neg_start")) * 15 * MINUTE_US).alias("peak_start"),
        F.col("p.cars").alias("car_count"), (F.col("p.cars") / (4 * F.col("p.busiest"))).alias("peak_hour_factor"))


ROAD_PEAK_HOURS_SQL = _READINGS_SQL + """
, q AS (SELECT s.site.road AS road, epoch_us(received_at) // 86400000000 AS day,
               epoch_us(received_at) % 86400000000 // 900000000 AS quarter, sum(car_count) AS cars
        FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
        WHERE car_count >= 0 AND s.site.road IS NOT NULL GROUP BY 1, 2, 3),
h AS (SELECT road, day, start, sum(cars) AS cars, max(cars) AS busiest
      FROM range(0, 93) r(start) JOIN q ON quarter BETWEEN start AND start + 3 GROUP BY 1, 2, 3)
SELECT road, DATE '1970-01-01' + day::INTEGER AS day, make_timestamp(day * 86400000000 + start * 900000000) AS peak_start,
       cars::BIGINT AS car_count, cars / (4.0 * busiest)::DOUBLE AS peak_hour_factor
FROM (SELECT *, row_number() OVER (PARTITION BY road, day ORDER BY cars DESC, start) AS rn FROM h) WHERE rn = 1 AND cars > 0
"""
