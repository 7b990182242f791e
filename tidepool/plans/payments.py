"""Payment-file jobs over a folder tree of CSV files.

Each file starts with a header; data lines are
``transaction_id,customer_id,item_id,amount_paid``.  A data line is valid when it
has exactly four comma-separated fields, the two ids are 32-bit base-10 integers
and the amount a plain decimal number, with nothing around them.  Files are read
line by line with their line numbers (``read_numbered_lines``), so a large file is
still split across tasks; the header is line 1 of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.format import java_double_text
from tidepool.functions.parse import is_decimal_text, is_int_text
from tidepool.sinks.files import write_lines
from tidepool.sources.files import read_csv, read_numbered_lines, read_text, relative_path

PAYMENT_SCHEMA = "transaction_id STRING, customer_id INT, item_id INT, amount_paid DOUBLE"


class StrictReadError(ValueError):
    """A strict read met a line that does not fit the declared schema."""


def payment_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``: ``file_name, line_no, line``."""
    return read_numbered_lines(spark, root, line_sep="\n", recursive=True)


def classify(lines: DataFrame) -> DataFrame:
    """Data lines (after the header, not blank) with ``ok`` and the typed fields."""
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    parts = F.split(F.col("line"), ",", -1)
    f = [F.get(parts, i) for i in range(4)]   # null past the end instead of an error
    ok = (F.size(parts) == 4) & is_int_text(f[1]) & is_int_text(f[2]) & is_decimal_text(f[3])
    d = data.withColumn("ok", F.coalesce(ok, F.lit(False)))
    return d.select(
        "file_name", "line_no", "line", "ok",
        F.when(F.col("ok"), f[0]).alias("transaction_id"),
        F.when(F.col("ok"), f[1].try_cast("int")).alias("customer_id"),
        F.when(F.col("ok"), f[2].try_cast("int")).alias("item_id"),
        F.when(F.col("ok"), f[3].try_cast("double")).alias("amount_paid"))


def typed_payments(classified: DataFrame) -> DataFrame:
    return classified.where("ok").select("transaction_id", "customer_id", "item_id", "amount_paid",
                                         "file_name", "line_no")


def scan_payments(spark: SparkSession, root: str) -> DataFrame:
    """The payments of all files under ``root`` in one typed CSV scan, for jobs that need no line numbers.

    ``malformed`` has the text of lines that are no payment, by the same rules as ``classify``, and is null
    for payments.  Lines of white space alone are left out."""
    fields = "transaction_id STRING, customer_id INT, item_id INT, amount_paid STRING"
    rows = read_csv(spark, root, fields, recursive=True, rejects="malformed", quote="")
    # the scan takes empty fields as null and says nothing of amounts, which are text to it
    good = F.col("malformed").isNull() & F.col("customer_id").isNotNull() & F.col("item_id").isNotNull() & is_decimal_text(F.col("amount_paid"))
    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("transaction_id", "customer_id", "item_id", "amount_paid")])
    return rows.select(F.coalesce("transaction_id", F.lit("")).alias("transaction_id"), "customer_id", "item_id",
                       F.col("amount_paid").try_cast("double").alias("amount_paid"),
                       F.when(~F.coalesce(good, F.lit(False)), F.coalesce("malformed", line)).alias("malformed"))


def load_payments(spark: SparkSession, root: str, table: str, quarantine: str) -> DataFrame:
    """Load every file under ``root``: typed rows go to ``table``, invalid data lines
    (with file, line number and text) to ``quarantine``.  Returns the typed table."""
    c = classify(payment_lines(spark, root)).cache()
    c.where(~F.col("ok")).select("file_name", "line_no", "line").write.mode("errorifexists").parquet(quarantine)
    typed_payments(c).write.mode("errorifexists").parquet(table)
    c.unpersist()
    return spark.read.parquet(table)


def strict_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file: data lines, invalid lines and the first invalid line number (0, 0 and null for a file
    that has a header only).  A strict
    read of the tree fails exactly when some file has invalid lines."""
    lines = payment_lines(spark, root)
    headers = lines.where("line_no = 1").select("file_name")
    c = classify(lines).select("file_name", "line_no", "ok").unionByName(headers, allowMissingColumns=True)
    return c.groupBy("file_name").agg(
        F.count("ok").alias("data_lines"), F.count_if(~F.col("ok")).alias("bad_lines"),
        F.min(F.when(~F.col("ok"), F.col("line_no"))).alias("first_bad_line"))


def strict_read(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments, failing on the first invalid line (smallest file name, then line)."""
    c = classify(payment_lines(spark, root))
    bad = c.where(~F.col("ok")).select("file_name", "line_no", "line").orderBy("file_name", "line_no").limit(1)
    first = bad.first()
    if first is not None:
        raise StrictReadError(f"{first['file_name']}:{first['line_no']}: malformed line {first['line']!r}")
    return typed_payments(c)


def pipe_lines(classified: DataFrame) -> DataFrame:
    """Valid lines as ``transaction_id|customer_id|item_id|amount_paid`` (JVM double text)."""
    v = classified.where("ok")
    return v.select(F.concat_ws("|", "transaction_id", F.col("customer_id").cast("string"),
                                F.col("item_id").cast("string"), java_double_text("amount_paid")).alias("value"))


def convert_to_pipe(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the valid lines of every file as pipe-separated text without header
    (replacing earlier output) and read the written lines back."""
    write_lines(pipe_lines(classify(payment_lines(spark, root))), out, mode="overwrite")
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))


def tree_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per file over the whole folder tree (blank lines count)."""
    lines = read_text(spark, root, recursive=True).groupBy(F.col("_metadata.file_path").alias("path")).count()
    return lines.select(relative_path(F.col("path"), root).alias("file_name"), F.col("count").alias("lines"))


def customer_totals(payments: DataFrame) -> DataFrame:
    """Per customer: payments and the summed amount (refunds negative)."""
    return payments.groupBy("customer_id").agg(F.count(F.lit(1)).alias("payments"),
                                        F.sum("amount_paid").alias("total_paid"))


def customer_paid_totals(spark: SparkSession, root: str) -> DataFrame:
    return customer_totals(scan_payments(spark, root).where("malformed IS NULL"))


def refunds_due(payments: DataFrame) -> DataFrame:
    """Per customer with payments booked more than once: how many payments, how many bookings
    beyond the first, and the sum of those.  Bookings are the same payment if transaction,
    customer, item and amount are equal, whichever file holds them."""
    same = ["transaction_id", "customer_id", "item_id", "amount_paid"]
    booked = payments.groupBy(*same).agg((F.count(F.lit(1)) - 1).alias("extra")).where("extra > 0")
    return booked.groupBy("customer_id").agg(F.count(F.lit(1)).alias("repeated_payments"), F.sum("extra").alias("repeats"),
                                             F.sum(F.col("amount_paid") * F.col("extra")).alias("refund_due"))


def customer_refunds_due(spark: SparkSession, root: str) -> DataFrame:
    return refunds_due(scan_payments(spark, root).where("malformed IS NULL"))
