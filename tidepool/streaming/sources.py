"""Stream sources.

Stored tables are replayed as streams by reading their Parquet files as an
arriving-file source; ``max_files`` bounds each micro-batch.  Text sources cut
records at a chosen delimiter.  Kafka needs the Kafka connector on the class
path; ``kafka_options`` and ``decode_kafka`` are the parts that do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 max_files: int | None = 1, schema: str | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``folder`` (``<name>.parquet``
    or files matching ``glob``), ``max_files`` files per micro-batch."""
    r = spark.readStream.schema(schema or SCHEMAS[name]).option("pathGlobFilter", glob or f"{name}.parquet")
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(folder)


def text_stream(spark: SparkSession, folder: str, delimiter: str = "\n", max_files: int | None = None,
                glob: str | None = None) -> DataFrame:
    """Records of arriving text files cut at ``delimiter``, with the file they came from."""
    r = spark.readStream.option("lineSep", delimiter)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.text(folder).select(F.col("value"), F.col("_metadata.file_path").alias("file_path"),
                                 F.col("_metadata.file_block_start").alias("block_start"))


# Columns of records read from Kafka (also the layout of stored Kafka records).
KAFKA_RECORD_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                  min_partitions: int | None = None, max_offsets_per_trigger: int | None = None) -> dict:
    """Options for ``spark.readStream.format("kafka")`` subscribing to one topic."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": starting_offsets}
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_stream(spark: SparkSession, options: dict) -> DataFrame:
    return decode_kafka(spark.readStream.format("kafka").options(**options).load())


def decode_kafka(records: DataFrame) -> DataFrame:
    """Kafka records (binary key and value) as the topic-message shape with UTF-8 text."""
    return records.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_time"))
