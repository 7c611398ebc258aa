"""Reading the transaction topic, in batch and as a stream.

Production reads the topic from Kafka. Offline, and for backfills, the same records
come from a Parquet mirror of the topic with Kafka's record columns (key, value,
topic, partition, offset, timestamp, timestampType). A mirror may hold a record
twice; ``distinct_records`` keeps one row per (partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions import decode_utf8
from txnflow.schema import TOPIC_RECORD_TYPE

RECORD_COLUMNS = ["partition", "offset", "timestamp", "key", "value"]


def read_topic_mirror(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a Parquet topic mirror, only the columns the jobs use."""
    return spark.read.parquet(path).select(*RECORD_COLUMNS)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record (partition, offset).

    Rows repeating a (partition, offset) are whole copies of one record, so a
    distinct over the record's columns keeps exactly one. Unlike keeping the first
    row per key, a distinct needs no aggregate buffer for the payload, so it runs
    as a hash aggregate with map-side dedup. Its shuffle hashes the whole record,
    which spreads evenly whatever the skew of accounts or ids.
    """
    return records.distinct()


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    ``starting_offsets`` is ``earliest`` or ``latest``; lost offsets are tolerated
    unless ``fail_on_data_loss``; ``max_offsets_per_trigger`` caps records per
    micro-batch, which changes the number of batches but never the final result.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def read_kafka_stream(spark: SparkSession, **options) -> DataFrame:
    """The topic as a stream from Kafka; needs the Kafka connector on the classpath."""
    return spark.readStream.format("kafka").options(**kafka_options(**options)).load()


def read_kafka_batch(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """All retained records of the topic as a batch from Kafka."""
    opts = kafka_options(bootstrap_servers, topic)
    opts.pop("maxOffsetsPerTrigger", None)
    opts["endingOffsets"] = "latest"
    return spark.read.format("kafka").options(**opts).load()


def read_replay_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None
) -> DataFrame:
    """The topic as a stream from a folder of replay files (see ``write_replay_files``).

    Each micro-batch takes at most ``files_per_batch`` files or about ``bytes_per_batch``
    bytes; give one of them at most. Without either, it takes all files that are there.
    """
    stream = spark.readStream.schema(TOPIC_RECORD_TYPE)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", int(files_per_batch))
    if bytes_per_batch:
        stream = stream.option("maxBytesPerTrigger", int(bytes_per_batch))
    return stream.parquet(path)


def write_replay_files(
    records: DataFrame, path: str, records_per_file: int | None = None, mode: str = "errorifexists"
) -> None:
    """Stage a topic mirror as replay files, of at most ``records_per_file`` records if given.

    Copies of a record are removed first, so the stream over the files sees each
    (partition, offset) once without keeping per-record state. With ``mode="append"``
    later records join an existing replay folder, as new arrivals for a running or
    restarted stream.
    """
    writer = distinct_records(records).write.mode(mode)
    if records_per_file:
        writer = writer.option("maxRecordsPerFile", int(records_per_file))
    writer.parquet(path)


def decode_records(records: DataFrame) -> DataFrame:
    """Position, time, key and payload of each record, with key and payload as text.

    Invalid UTF-8 byte sequences become U+FFFD; null stays null. Nothing is parsed,
    filtered or reordered.
    """
    return records.select(
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )
