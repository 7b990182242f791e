"""Text and CSV file readers.

``read_numbered_lines`` recovers each line's 1-based number within its file
without reading a file in one piece: every scan split reports its byte offset
(``_metadata.file_block_start``) and the lines it holds, a small per-split table
gives the lines before each split, and a row's position inside its split is its
offset from the split's first row.  A line belongs to the split where it starts,
so the per-split counts add up exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def read_text(spark: SparkSession, path: str, line_sep: str | None = "\n",
              recursive: bool = False) -> DataFrame:
    """One row (``value``) per line.  ``line_sep=None`` accepts \\n, \\r\\n and \\r."""
    r = spark.read
    if line_sep is not None:
        r = r.option("lineSep", line_sep)
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    return r.text(path)


def relative_path(file_path_col, root: str):
    """The path of a file relative to ``root``, from a ``_metadata.file_path`` URI."""
    # Paths come URI-encoded; protect '+' before decoding so it is not read as a space.
    decoded = F.url_decode(F.regexp_replace(file_path_col, r"\+", "%2B"))
    root_path = root
    if "://" in root_path:
        root_path = "/" + root_path.split("://", 1)[1].split("/", 1)[1]
    elif root_path.startswith("file:"):
        root_path = "/" + root_path[5:].lstrip("/")
    root_path = root_path.rstrip("/")
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?\Q" + root_path + r"\E/(.*)\z"
    return F.regexp_extract(decoded, pattern, 1)


def read_numbered_lines(spark: SparkSession, root: str, line_sep: str = "\n",
                        recursive: bool = True) -> DataFrame:
    """Every line of every file under ``root`` with ``file_name`` (relative to ``root``),
    ``line_no`` (1-based within the file) and ``line``.
    """
    text = read_text(spark, root, line_sep=line_sep, recursive=recursive)
    numbered = number_lines(text.select(F.col("value"), F.col("_metadata.file_path").alias("file_path"),
                                        F.col("_metadata.file_block_start").alias("block_start")))
    return numbered.select(relative_path(F.col("file_path"), root).alias("file_name"), "line_no", "line")


def number_lines(scan: DataFrame) -> DataFrame:
    """Number the lines of a text scan (``value``, ``file_path``, ``block_start``) within
    their files: ``file_path, line_no, line``.  Must be applied directly to the scan,
    whose partitions hold each split's lines contiguously and in order."""
    raw = scan.select(F.col("file_path").alias("__path"), F.col("block_start").alias("__block"),
                      F.monotonically_increasing_id().alias("__pos"), F.col("value").alias("line"))
    blocks = raw.groupBy("__path", "__block").agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    blocks = blocks.select("__path", "__block", "__first", "__before")
    numbered = raw.join(blocks, ["__path", "__block"])
    return numbered.select(
        F.col("__path").alias("file_path"),
        (F.col("__before") + F.col("__pos") - F.col("__first") + 1).cast("bigint").alias("line_no"),
        "line")


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True,
             strict: bool = True, line_sep: str | None = "\n", recursive: bool = False, rejects: str | None = None,
             quote: str = '"') -> DataFrame:
    """Typed CSV scan with a declared schema.

    ``strict`` fails on the first malformed row (``FAILFAST``); otherwise malformed rows are dropped, or
    kept if ``rejects`` names a column for their text: it is null in good rows.  An empty field is null in
    either, and an empty ``quote`` makes quotes ordinary characters.
    """
    r = spark.read.option("sep", sep).option("header", str(header).lower()).option("quote", quote)
    if rejects:
        # every field is parsed, whatever is selected later, so a row is good or bad in all jobs alike
        r = r.schema(f"{schema}, {rejects} STRING").option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", rejects)
        r = r.option("columnPruning", "false")
    else:
        r = r.schema(schema).option("mode", "FAILFAST" if strict else "DROPMALFORMED")
    if line_sep is not None:
        r = r.option("lineSep", line_sep)
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    return r.csv(path)
