"""Staff jobs: worker pay with parameters, settings and lookups, and student
snapshots from an operational database.

Lookups are reduced to one row per match key before the join (the first match
wins), and shipped to every task when their size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import strict_int
from tidepool.functions.text import jvm_split, trim_control
from tidepool.operators.joins import cogroup, first_match_lookup
from tidepool.session import job_dir
from tidepool.sources.tables import read_table

DEFAULT_BONUS = 38.111


def workers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workers")


def worker_bonus(spark: SparkSession, data_dir: str, bonus: float = DEFAULT_BONUS) -> DataFrame:
    """Monthly salary plus a constant bonus passed as a job argument."""
    return add_bonus(workers(spark, data_dir), bonus)


def add_bonus(w: DataFrame, bonus: float) -> DataFrame:
    return w.select("worker_id", "name", (F.col("monthly_salary") + F.lit(bonus)).alias("salary"))


WORKER_BONUS_SQL = "SELECT worker_id, name, monthly_salary + 38.111 AS salary FROM workers"


def parse_month_setting(settings: dict[str, str], key: str = "month", default: str = "4") -> int:
    """The month count from job-wide string settings: trimmed like the JVM (characters
    up to U+0020) and required to be a base-10 integer; raises ``ValueError`` otherwise."""
    raw = settings.get(key, default)
    text = raw.strip("".join(chr(i) for i in range(0x21)))
    body = text[1:] if text[:1] in "+-" else text
    if not body or not body.isascii() or not body.isdigit():
        raise ValueError(f"setting {key}={raw!r} is not a base-10 integer")
    value = int(text)
    if not -(2 ** 31) <= value < 2 ** 31:
        raise ValueError(f"setting {key}={raw!r} is outside the 32-bit range")
    return value


def worker_pay_by_setting(spark: SparkSession, data_dir: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Salary times a month count given as a job-wide text setting (validated before
    any data is read)."""
    month = parse_month_setting(settings or {})
    w = workers(spark, data_dir)
    return w.select("worker_id", "name", (F.col("monthly_salary") * F.lit(month)).alias("pay"))


WORKER_PAY_BY_SETTING_SQL = "SELECT worker_id, name, monthly_salary * 4 AS pay FROM workers"


def worker_pay_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary times the months of the first lookup entry (smallest entry_seq) whose
    name matches ignoring case; '####' and 0 when nothing matches."""
    return lookup_pay(workers(spark, data_dir), read_table(spark, data_dir, "worker_months"))


def lookup_pay(w: DataFrame, months: DataFrame) -> DataFrame:
    """Pay from the first (smallest entry_seq) case-insensitive name match in ``months``."""
    first = first_match_lookup(months, F.lower("name"), "entry_seq", ["months"])
    first = first.withColumn("__m", F.lit(True))
    j = w.join(first, F.lower(w["name"]) == first["__key"], "left")
    return j.select("worker_id",
                    F.when(F.col("__m"), F.col("name")).otherwise(F.lit("####")).alias("name"),
                    F.when(F.col("__m"), F.col("monthly_salary") * F.col("months")).otherwise(F.lit(0.0))
                    .alias("pay"))


WORKER_PAY_LOOKUP_SQL = """
WITH first AS (SELECT k, months FROM (
  SELECT lower(name) AS k, months, row_number() OVER (PARTITION BY lower(name) ORDER BY entry_seq) AS rn
  FROM worker_months) WHERE rn = 1)
SELECT w.worker_id, CASE WHEN f.k IS NULL THEN '####' ELSE w.name END AS name,
       CASE WHEN f.k IS NULL THEN 0.0 ELSE w.monthly_salary * f.months END AS pay
FROM workers w LEFT JOIN first f ON lower(w.name) = f.k
"""


def month_entries(lines: DataFrame, separator: str = ";") -> DataFrame:
    """Valid ``name<sep>months`` lines: exactly two fields (JVM split), months a base-10
    integer once trimmed.  Columns ``line_no``, ``key`` (trimmed, lower-cased name), ``months``."""
    import re
    fields = jvm_split(F.col("line"), re.escape(separator))
    d = lines.select("line_no", fields.alias("f"))
    d = d.where(F.size("f") == 2).select(
        "line_no", F.lower(trim_control(F.col("f")[0])).alias("key"),
        strict_int(trim_control(F.col("f")[1])).alias("months"))
    return d.where(F.col("months").isNotNull())


def worker_pay_file_lookup(spark: SparkSession, data_dir: str, separator: str = ";") -> DataFrame:
    """Salary times months from a side list of ``name;months`` lines: per worker the
    first positive match by line order, else the last match, else 0."""
    return file_lookup_pay(workers(spark, data_dir), read_table(spark, data_dir, "month_lines"), separator)


def file_lookup_pay(w: DataFrame, lines: DataFrame, separator: str = ";") -> DataFrame:
    """Pay from ``name<sep>months`` lines: first positive match by line order, else the
    last match, else 0."""
    entries = month_entries(lines, separator)
    per_key = entries.groupBy("key").agg(
        F.min(F.when(F.col("months") > 0, F.struct("line_no", "months"))).alias("pos"),
        F.max(F.struct("line_no", "months")).alias("last"))
    per_key = per_key.select("key", F.coalesce(F.col("pos.months"), F.col("last.months")).alias("m"))
    j = w.join(per_key, F.lower(w["name"]) == F.col("key"), "left")
    months = F.coalesce(F.col("m"), F.lit(0))
    return j.select("worker_id", "name", months.alias("months"),
                    (F.col("monthly_salary") * months).alias("pay"))


WORKER_PAY_FILE_LOOKUP_SQL = r"""
WITH parts AS (
  SELECT line_no, string_split(regexp_replace(line, '(;)+$', ''), ';') AS f FROM month_lines),
valid AS (
  SELECT line_no, lower(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS k,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS m FROM parts WHERE len(f) = 2),
entries AS (SELECT line_no, k, TRY_CAST(m AS INTEGER) AS months FROM valid
            WHERE regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(m AS INTEGER) IS NOT NULL),
per_key AS (SELECT k, coalesce(arg_min(months, line_no) FILTER (WHERE months > 0), arg_max(months, line_no)) AS m
            FROM entries GROUP BY k)
SELECT w.worker_id, w.name, coalesce(p.m, 0)::INTEGER AS months, w.monthly_salary * coalesce(p.m, 0) AS pay
FROM workers w LEFT JOIN per_key p
  ON lower(w.name) = p.k
"""


def worker_month_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact name: that name's workers (by worker_id) and month entries (by entry_seq)."""
    w = workers(spark, data_dir).select("worker_id", "name", "monthly_salary", "dept")
    m = read_table(spark, data_dir, "worker_months").select("entry_seq", "name", "months")
    return cogroup(w, m, "name", "workers", "entries", "worker_id", "entry_seq")


WORKER_MONTH_COGROUP_SQL = """
WITH a AS (SELECT name, list({'worker_id': worker_id, 'name': name, 'monthly_salary': monthly_salary,
                               'dept': dept} ORDER BY worker_id) AS workers FROM workers GROUP BY name),
b AS (SELECT name, list({'entry_seq': entry_seq, 'name': name, 'months': months} ORDER BY entry_seq) AS entries
      FROM worker_months GROUP BY name)
SELECT coalesce(a.name, b.name) AS name, coalesce(a.workers, []) AS workers, coalesce(b.entries, []) AS entries
FROM a FULL JOIN b ON a.name = b.name
"""


# --------------------------------------------------------------------------- students

def snapshot_students(students: DataFrame) -> DataFrame:
    """Strings trimmed of characters up to U+0020 at both ends (other spaces and case kept)."""
    return students.select("stuid", *[trim_control(c).alias(c) for c in ("stuname", "stuaddr", "stusex")])


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 key: str = "stuid", lower: int | None = None, upper: int | None = None,
                 partitions: int = 8, driver: str | None = None, fetch_size: int = 10_000) -> dict:
    """Options for a parallel JDBC read split into ``partitions`` key ranges."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver:
        opts["driver"] = driver
    if lower is not None and upper is not None:
        opts.update(partitionColumn=key, lowerBound=str(lower), upperBound=str(upper),
                    numPartitions=str(partitions))
    return opts


def read_students_jdbc(spark: SparkSession, options: dict) -> DataFrame:
    """Snapshot the student table over JDBC (parallel key ranges when bounds are given).
    Any read error fails the job."""
    df = spark.read.format("jdbc").options(**options).load()
    return snapshot_students(df.select("stuid", "stuname", "stuaddr", "stusex"))


def student_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed snapshot of the student table, written to a table and read back.

    Here the table's stored copy is the source; ``read_students_jdbc`` reads the
    live database with the same trimming."""
    out = job_dir(spark, "student_snapshot")
    snapshot_students(read_table(spark, data_dir, "students")).write.parquet(out)
    return spark.read.parquet(out)


STUDENT_SNAPSHOT_SQL = r"""
SELECT stuid, regexp_replace(stuname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stuname,
       regexp_replace(stuaddr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stuaddr,
       regexp_replace(stusex, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stusex
FROM students
"""


def student_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One student per name key (trimmed, lower-cased name): the smallest stuid."""
    s = read_table(spark, data_dir, "students")
    g = s.groupBy(F.lower(trim_control("stuname")).alias("name_key")).agg(
        F.min(F.struct("stuid", "stuname")).alias("f"))
    return g.select("name_key", F.col("f.stuid").alias("stuid"), F.col("f.stuname").alias("stuname"))


STUDENT_DISTINCT_NAMES_SQL = r"""
SELECT lower(regexp_replace(replace(stuname, 'İ', 'i̇'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS name_key,
       arg_min(stuid, stuid) AS stuid, arg_min(stuname, stuid) AS stuname
FROM students GROUP BY 1
"""
