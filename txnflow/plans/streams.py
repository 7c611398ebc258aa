"""Streaming jobs over a folder of tables.

Each job replays the topic mirror ``txn_topic.parquet`` as a stream, runs its
Structured Streaming query until every record is processed (``availableNow``),
and returns what the sink holds. The live deployment runs the same queries
against Kafka with a processing-time trigger (see ``start_consume_job``).

Working folders (replay files, checkpoints, sinks) are created under the
session's checkpoint folder, one new folder per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow.plans.batch import serving_table
from txnflow.schema import MEASURES, SERVING_COLUMNS, SUMMARY_KEY, SUMMARY_TYPE
from txnflow.session import job_folder, table_path
from txnflow.sources.serving import KeyedTable
from txnflow.sources.topic import read_replay_stream, read_topic_mirror, write_replay_files
from txnflow.streaming import queries as sq
from txnflow.streaming.corrections import GROUP, RunningTotalsSink, category_changes, current_totals
from txnflow.streaming.sinks import (
    ChangelogSink,
    JsonTopicSink,
    ServingUpsertSink,
    last_emitted,
    start,
    wait,
)

# Input of one micro-batch per core, when no other cap is given. The batches grow with the
# cluster; the results of these jobs don't depend on them.
BYTES_PER_CORE = 256 << 20


def _replayed(spark: SparkSession, tables_dir: str, name: str, records_per_batch: int | None):
    """A job's folder, and the topic mirror as a stream of micro-batches.

    ``records_per_batch`` caps the records of a micro-batch, as an intake cap does for a live topic.
    """
    work = job_folder(spark, name)
    replay = f"{work}/replay"
    write_replay_files(read_topic_mirror(spark, table_path(tables_dir, "txn_topic")), replay, records_per_batch)
    if records_per_batch:
        return work, read_replay_stream(spark, replay, files_per_batch=1)
    size = BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return work, read_replay_stream(spark, replay, bytes_per_batch=size)


def stream_ingest(
    spark: SparkSession, tables_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Every topic record once, as decoded text, through an append-mode file sink."""
    work, records = _replayed(spark, tables_dir, "stream_ingest", records_per_batch)
    out = f"{work}/out"
    wait(start(sq.ingest(records), f"{work}/checkpoint", "append", None, fmt="parquet", path=out))
    return spark.read.parquet(out)


def _changelog_job(spark, tables_dir, name, build, keys, records_per_batch) -> DataFrame:
    work, records = _replayed(spark, tables_dir, name, records_per_batch)
    out = f"{work}/changelog"
    wait(start(build(records), f"{work}/checkpoint", "update", None, sink=ChangelogSink(out)))
    return last_emitted(spark.read.parquet(out), keys)


def stream_transaction_summary(
    spark: SparkSession, tables_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Incremental transaction summary in update mode; the last emitted row per header group."""
    out = _changelog_job(
        spark, tables_dir, "stream_transaction_summary", sq.transaction_summary, SUMMARY_KEY,
        records_per_batch,
    )
    return out.select(*SUMMARY_KEY, *MEASURES)


def stream_account_summary(
    spark: SparkSession, tables_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Incremental per-account summary in update mode; the last emitted row per account."""
    out = _changelog_job(
        spark, tables_dir, "stream_account_summary", sq.account_summary, ["account_number"],
        records_per_batch,
    )
    return out.select("account_number", *MEASURES)


def stream_account_products(
    spark: SparkSession, tables_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Purchases per account and product, kept up to date; the last emitted row per pair."""
    return _changelog_job(
        spark, tables_dir, "stream_account_products", sq.account_products, ["account_number", "product_name"],
        records_per_batch,
    )


def stream_category_totals(
    spark: SparkSession, tables_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Category totals over the deduplicated stream; the last emitted row per category."""
    out = _changelog_job(
        spark, tables_dir, "stream_category_totals", lambda r: sq.group_totals(r, "merchant_category"),
        ["merchant_category"], records_per_batch,
    )
    return out.select("merchant_category", "total_amount", "transaction_count")


def stream_merchant_totals(
    spark: SparkSession, tables_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Merchant totals over the deduplicated stream; the last emitted row per merchant."""
    out = _changelog_job(
        spark, tables_dir, "stream_merchant_totals", lambda r: sq.group_totals(r, "merchant_name"),
        ["merchant_name"], records_per_batch,
    )
    return out.select("merchant_name", "total_amount", "transaction_count")


def stream_corrected_totals(spark: SparkSession, tables_dir: str, records_per_batch: int | None = None) -> DataFrame:
    """Totals per merchant category and currency in which a corrected transaction replaces its earlier version."""
    work, records = _replayed(spark, tables_dir, "stream_corrected_totals", records_per_batch)
    out = f"{work}/totals"
    sink = RunningTotalsSink(out, GROUP, ["cents", "transactions"])
    wait(start(category_changes(records), f"{work}/checkpoint", "update", None, sink=sink))
    return current_totals(spark.read.parquet(out))


def _append_job(spark, tables_dir, name, stream, records_per_batch) -> DataFrame:
    work, records = _replayed(spark, tables_dir, name, records_per_batch)
    out = f"{work}/out"
    wait(start(stream(records), f"{work}/checkpoint", "append", None, fmt="parquet", path=out))
    return spark.read.parquet(out)


def stream_message_summary(
    spark: SparkSession, tables_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Stateless per-message summaries, each emitted once in append mode."""
    return _append_job(spark, tables_dir, "stream_message_summary", sq.message_summary, records_per_batch)


def stream_validate_messages(
    spark: SparkSession, tables_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Quarantine rejected records with their reason as the stream reads them (append mode)."""
    return _append_job(spark, tables_dir, "stream_validate_messages", sq.quarantine, records_per_batch)


def stream_dedup(
    spark: SparkSession, tables_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """First message per (merchant, date, amount, id), with unbounded dedup state."""
    out = _append_job(spark, tables_dir, "stream_dedup", sq.dedup, records_per_batch)
    return out.select("merchant_name", "transaction_date", "amount", "transaction_id", "partition", "offset")


def _by_arrival(spark, tables_dir, name, build, period_days: int) -> DataFrame:
    """Run a watermarked append-mode query over the topic in order of arrival.

    What a watermark drops depends on what arrived before. So each period of ``period_days``
    is one micro-batch: its records join the replay folder, and the query continues from its
    checkpoint. The result thus depends on the period alone, not on file order or size.
    """
    work = job_folder(spark, name)
    topic = read_topic_mirror(spark, table_path(tables_dir, "txn_topic"))
    period = F.floor(F.unix_seconds("timestamp") / (period_days * 86400))
    first, last = topic.agg(F.min(period), F.max(period)).first()
    topic.limit(0).write.parquet(f"{work}/replay")
    for number in range(first, last + 1) if first is not None else [0]:
        write_replay_files(topic.where(_within(number, period_days)), f"{work}/replay", mode="append")
        stream = build(read_replay_stream(spark, f"{work}/replay"))
        wait(start(stream, f"{work}/checkpoint", "append", None, fmt="parquet", path=f"{work}/out"))
    return spark.read.schema(stream.schema).parquet(f"{work}/out")


def _within(number: int, period_days: int) -> Column:
    """Whether a record arrived in this period since 1970; a plain range, so that scans can skip the rest."""
    begin, end = (F.timestamp_seconds(F.lit(n * period_days * 86400)) for n in (number, number + 1))
    return (F.col("timestamp") >= begin) & (F.col("timestamp") < end)


def stream_late_data(spark: SparkSession, tables_dir: str, period_days: int = 7) -> DataFrame:
    """Message summaries that a one-day event-time watermark on transaction date lets through."""
    return _by_arrival(spark, tables_dir, "stream_late_data", sq.late_data, period_days)


def stream_daily_account_stats(spark: SparkSession, tables_dir: str, period_days: int = 7) -> DataFrame:
    """Daily per-account stats over deduplicated messages, windows emitted as the watermark closes them."""
    return _by_arrival(spark, tables_dir, "stream_daily_account_stats", sq.daily_account_stats, period_days)


# ---------------------------------------------------------------- the live job


def start_consume_job(
    records: DataFrame,
    table: KeyedTable,
    quarantine: str,
    checkpoint: str,
    trigger: str | None = "10 seconds",
    compact_every: int | None = 100,
) -> StreamingQuery:
    """Start the live job: summarise the topic stream and upsert it into the serving table.

    ``records`` is the topic stream (Kafka or a replay). Returns the running query;
    call ``awaitTermination`` on it to block until it is stopped. Errors in a batch
    stop the query and are raised by ``wait``. The table's changes are folded
    into a new snapshot every ``compact_every`` micro-batches; None never does so.
    """
    return start(
        sq.transaction_summary(records),
        checkpoint,
        "update",
        trigger,
        sink=ServingUpsertSink(table, quarantine, compact_every),
    )


def consume_to_serving_table(
    spark: SparkSession,
    tables_dir: str,
    records_per_batch: int | None = None,
    compact_every: int | None = 100,
) -> DataFrame:
    """Run the live job over the whole topic, starting from the current serving table."""
    work, records = _replayed(spark, tables_dir, "consume_to_serving_table", records_per_batch)
    table = KeyedTable(spark, f"{work}/serving")
    table.replace(serving_table(spark, tables_dir))
    wait(
        start_consume_job(
            records, table, f"{work}/quarantine", f"{work}/checkpoint", trigger=None, compact_every=compact_every
        )
    )
    return table.read().select(*SERVING_COLUMNS)


def restart_from_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live job over the first half of the topic, stop it, and restart it for the rest.

    The restarted job continues from its checkpoint. The serving table ends up as if the job
    had never stopped.
    """
    work = job_folder(spark, "restart_from_checkpoint")
    topic = read_topic_mirror(spark, table_path(tables_dir, "txn_topic"))
    middle = F.lit(topic.agg(F.percentile_approx("timestamp", 0.5)).first()[0])
    table = KeyedTable(spark, f"{work}/serving")
    table.replace(serving_table(spark, tables_dir))
    for part in (topic.where(F.col("timestamp") < middle), topic.where(~F.coalesce(F.col("timestamp") < middle, F.lit(False)))):
        write_replay_files(part, f"{work}/replay", mode="append")
        stream = read_replay_stream(spark, f"{work}/replay")
        wait(start_consume_job(stream, table, f"{work}/quarantine", f"{work}/checkpoint", trigger=None))
    return table.read().select(*SERVING_COLUMNS)


# ---------------------------------------------------------------- other sinks


def publish_summary_topic(
    spark: SparkSession, tables_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Publish the changing transaction summary as JSON; read it back as the latest version per header."""
    work, records = _replayed(spark, tables_dir, "publish_summary_topic", records_per_batch)
    topic = f"{work}/topic"
    wait(start_publish_summary_job(records, JsonTopicSink(path=topic), f"{work}/checkpoint", trigger=None))
    return read_summary_topic(spark, topic)


def read_summary_topic(spark: SparkSession, path: str) -> DataFrame:
    """Parse a folder of published summary messages; keep the last version per header group."""
    published = spark.read.text(path).select(
        F.from_json("value", SUMMARY_TYPE).alias("m"), "batch_id"
    ).select("m.*", "batch_id")
    return last_emitted(published, SUMMARY_KEY).select(*SUMMARY_KEY, *MEASURES)


# Header-less RFC 4180 CSV; spaces kept; null written as an empty field, empty
# text as a quoted empty field.
CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, a quoted empty field becomes this marker and then empty text again, so
# it stays apart from null (an unquoted empty field).
_EMPTY_MARK = "\u0001"


def export_summary_csv(
    spark: SparkSession, tables_dir: str, records_per_batch: int | None = None
) -> DataFrame:
    """Append per-message summaries to header-less CSV files; read the folder back."""
    work, records = _replayed(spark, tables_dir, "export_summary_csv", records_per_batch)
    out = f"{work}/csv"
    wait(start_export_csv_job(records, out, f"{work}/checkpoint", trigger=None))
    return read_summary_csv(spark, out)


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by the CSV export with the summary schema.

    Values with commas, quotes or line breaks come back whole; null and empty
    text come back apart.
    """
    raw = (
        spark.read.schema(SUMMARY_TYPE)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .option("lineSep", "\n")
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in SUMMARY_TYPE.fields
        ]
    )


def start_publish_summary_job(
    records: DataFrame, sink: JsonTopicSink, checkpoint: str, trigger: str | None = "15 seconds"
) -> StreamingQuery:
    """Publish the changing transaction summary as keyless JSON, update mode, with its own checkpoint."""
    summary = sq.transaction_summary(records).select(*SUMMARY_KEY, *MEASURES)
    return start(summary, checkpoint, "update", trigger, sink=sink)


def start_export_csv_job(
    records: DataFrame, path: str, checkpoint: str, trigger: str | None = "15 seconds"
) -> StreamingQuery:
    """Append per-message summaries to header-less CSV files, with their own checkpoint.

    The file sink commits each batch's files in its metadata log, so a restart never
    duplicates rows; read the folder with ``read_summary_csv``.
    """
    summaries = sq.message_summary(records).select(*SUMMARY_KEY, *MEASURES)
    return start(summaries, checkpoint, "append", trigger, fmt="csv", path=path, options=CSV_OPTIONS)
