"""Batch jobs over a folder of tables, one function per report or table.

Each takes the session and the folder holding the tables as ``<name>.parquet``
(``txn_topic``, ``serving_txn``, ``pending_txns``, ``pending_items``) and returns the
result as a DataFrame; nothing is collected. Functions named ``write_*`` also
persist their result and the rows they reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow import operators as op
from txnflow.operators.summary import LATEST
from txnflow.schema import MESSAGE_FIELDS, SERVING_COLUMNS
from txnflow.session import checkpoint_root, job_folder, table_path
from txnflow.sources.archive import TopicArchive
from txnflow.sources.serving import ORDER, KeyedTable
from txnflow.sources.topic import distinct_records, read_topic_mirror

# ---------------------------------------------------------------- inputs


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records (partition, offset) of the topic mirror."""
    return distinct_records(read_topic_mirror(spark, table_path(tables_dir, "txn_topic")))


def parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record with its decoded payload, JSON-object flag and parsed fields."""
    return op.parse_records(topic_records(spark, tables_dir))


def archived_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived row parsed, copies of a record included; jobs drop copies on their output."""
    raw = read_topic_mirror(spark, table_path(tables_dir, "txn_topic"))
    return op.parse_records(raw)


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages of distinct records, with their record's partition, offset and timestamp."""
    return op.parse_messages(topic_records(spark, tables_dir))


def archived_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed messages of every archived row, copies of a record included.

    For jobs that reduce each message before dropping copies (``record_copies=True``),
    so raw payloads are never shuffled.
    """
    raw = read_topic_mirror(spark, table_path(tables_dir, "txn_topic"))
    return op.parse_messages(raw)


def serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current keyed serving table, in its column order."""
    return spark.read.parquet(table_path(tables_dir, "serving_txn")).select(*SERVING_COLUMNS)


# ---------------------------------------------------------------- parsing steps


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record whose payload is one JSON object, with its 15 parsed fields."""
    return archived_messages(spark, tables_dir).select("partition", "offset", *MESSAGE_FIELDS).distinct()


def explode_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line item of each parsed message, with the item's position."""
    items = op.explode_items(archived_messages(spark, tables_dir), keep=["partition", "offset", "transaction_id"])
    return items.distinct()


def flatten_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows with their header and shipping block as plain columns."""
    return op.flatten_transactions(archived_messages(spark, tables_dir)).distinct()


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's transaction date as a UTC-midnight timestamp (invalid dates null)."""
    return (
        op.coerce_types(archived_messages(spark, tables_dir))
        .select("partition", "offset", "transaction_date", "amount")
        .distinct()
    )


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's amount and balance with missing values replaced by zero."""
    return (
        op.fill_defaults(archived_messages(spark, tables_dir))
        .select("partition", "offset", "amount", "balance_after_transaction")
        .distinct()
    )


def filter_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that carry a transaction type, the job's explicit validity check."""
    return (
        op.filter_valid(archived_messages(spark, tables_dir))
        .select("partition", "offset", "transaction_type")
        .distinct()
    )


def line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's unit price times quantity, exact in decimal."""
    items = op.explode_items(archived_messages(spark, tables_dir))
    return op.line_totals(items).select("partition", "offset", "item_pos", "total_item_price").distinct()


# ---------------------------------------------------------------- summaries


def transaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct transaction header: products, spend and quantity over its items."""
    return op.transaction_summary(archived_messages(spark, tables_dir), record_copies=True)


def message_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid message summarised on its own; needs no grouping shuffle or state."""
    return op.message_summary(archived_messages(spark, tables_dir)).distinct()


def transaction_summary_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction summary with redelivered copies of a message counted once."""
    # Identical messages collapse in the dedup itself, record copies included.
    return op.transaction_summary_dedup(archived_messages(spark, tables_dir))


def account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: all products bought, total spent and quantity, over its valid messages."""
    return op.account_summary(archived_messages(spark, tables_dir), record_copies=True)


def account_summary_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account summary with redelivered copies of a message counted once."""
    return op.account_summary_dedup(archived_messages(spark, tables_dir))


def account_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and product: how often it was bought, money spent and quantity."""
    return op.account_products(archived_messages(spark, tables_dir), record_copies=True)


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per (merchant, transaction date, amount, transaction id)."""
    return op.dedup_transactions(transaction_summary(spark, tables_dir))


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount and transaction count per merchant category."""
    return op.category_totals(op.distinct_transactions(archived_messages(spark, tables_dir), ["merchant_category"]))


def merchant_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount and transaction count per merchant name."""
    return op.merchant_totals(op.distinct_transactions(archived_messages(spark, tables_dir), []))


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per account over the deduplicated summaries.

    The running total reads its rows twice (daily sums and the join back), so they
    are checkpointed to the session's checkpoint folder first: the topic is parsed
    once and later stages read the written rows, with no lineage back to the topic.
    """
    rows = dedup_transactions(spark, tables_dir).checkpoint(eager=True)
    return op.running_total(rows)


def daily_account_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC day: total, average and count of amounts."""
    return op.daily_account_stats(op.distinct_transactions(archived_messages(spark, tables_dir), ["account_number"]))


def daily_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and merchant category: total amount and transaction count."""
    return op.daily_category_totals(op.distinct_transactions(archived_messages(spark, tables_dir), ["merchant_category"]))


# ---------------------------------------------------------------- serving table


def conform_serving_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction summaries in the serving table's types; rows with an unstorable id left out."""
    return op.conform_serving_schema(transaction_summary(spark, tables_dir)).select(*SERVING_COLUMNS)


def topic_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lower-case id, the conformed topic version whose newest record is latest."""
    summary = op.transaction_summary(archived_messages(spark, tables_dir), latest=True, record_copies=True)
    return op.latest_per_id(op.conform_serving_schema(summary))


def merge_into_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table after upserting the whole topic; the newest version per id wins."""
    return op.merge_into_serving(serving_table(spark, tables_dir), topic_winners(spark, tables_dir))


def rebuild_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table rebuilt from the topic alone, one row per lower-case id."""
    return topic_winners(spark, tables_dir).select(*SERVING_COLUMNS)


def compact_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table with all changes of earlier micro-batches folded into one snapshot.

    Changed rows keep the position of their newest record (the ``latest_`` columns).
    """
    table = KeyedTable(
        spark,
        job_folder(spark, "compact_serving_table"),
        order=["latest_timestamp", "latest_partition", "latest_offset"],
    )
    table.replace(serving_table(spark, tables_dir))
    table.load_changes(spark.read.parquet(table_path(tables_dir, "serving_changes")))
    table.compact()
    return table.read(with_order=True)


def reconcile_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id, whether the serving table holds what the topic says it should."""
    return op.reconcile(serving_table(spark, tables_dir), topic_winners(spark, tables_dir))


def header_conflict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose versions disagree on header fields, with the fields that differ."""
    return op.header_conflicts(conform_serving_schema(spark, tables_dir))


def serving_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of amount per account in date order over the serving table."""
    table = serving_table(spark, tables_dir).select(
        "transaction_id", "account_number", "transaction_date", "amount"
    )
    return op.running_total(table, result_type="double")


def serving_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount and row count per merchant category of the serving table."""
    return op.serving_category_totals(serving_table(spark, tables_dir))


def serving_daily_account_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and day of the serving table: total, average and count of amounts."""
    return op.serving_daily_account_stats(serving_table(spark, tables_dir))


# ---------------------------------------------------------------- reports


def validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the summary drops or the serving table cannot store, each with one reason."""
    # Only rejected records reach the shuffle that drops archived copies.
    return op.validate_messages(archived_records(spark, tables_dir)).distinct()


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids seen in more than one record: copies, distinct versions, first and last time."""
    return op.redelivery_report(topic_messages(spark, tables_dir))


def unknown_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload fields outside the message schema, with record counts (schema drift)."""
    return op.unknown_field_report(archived_records(spark, tables_dir), record_copies=True)


def parse_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per schema field, values present in payloads but lost to null by parsing."""
    return op.parse_loss_report(archived_records(spark, tables_dir), record_copies=True)


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of days between transaction date and arrival, to size a watermark."""
    return op.lateness_profile(archived_messages(spark, tables_dir), record_copies=True)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per reason and UTC day of arrival."""
    return op.quarantine_summary(archived_records(spark, tables_dir), record_copies=True)


def end_of_day_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and day, the balance after the day's last transaction."""
    return op.end_of_day_balance(archived_messages(spark, tables_dir), record_copies=True)


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version each transaction has had, with the time it was valid."""
    return op.transaction_history(archived_records(spark, tables_dir))


def balance_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose balance does not follow from the account's previous one and the amount."""
    checkpoint_root(spark)
    return op.balance_breaks(archived_records(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that are often in the same transaction."""
    checkpoint_root(spark)
    return op.products_bought_together(archived_records(spark, tables_dir))


def possible_double_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that look like an earlier one sent again under another id."""
    return op.possible_double_payments(archived_records(spark, tables_dir))


def unusual_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments far above what the account normally pays."""
    return op.unusual_payments(archived_records(spark, tables_dir))


def write_daily_profiles(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Store a mergeable summary per merchant, currency and day; ``merged_profiles`` answers any period from them."""
    rows = op.distinct_transactions(archived_messages(spark, tables_dir), ["currency", "account_number"])
    op.daily_profiles(rows).write.mode("overwrite").parquet(path)


def merchant_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and month: how many accounts paid, and what they typically paid."""
    path = job_folder(spark, "merchant_profile")
    write_daily_profiles(spark, tables_dir, path)
    return op.merged_profiles(spark.read.parquet(path))


def archive_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the retained topic into a new archive by day of arrival; returns what the archive holds."""
    archive = TopicArchive(spark, job_folder(spark, "archive_topic"))
    archive.add(spark.read.parquet(table_path(tables_dir, "txn_topic")))
    return archive.inventory()


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset range and missing offsets (silent data loss)."""
    return op.offset_gap_report(read_topic_mirror(spark, table_path(tables_dir, "txn_topic")))


# ---------------------------------------------------------------- producing messages


def pending_messages(spark: SparkSession, tables_dir: str, keep_account_number: bool = False) -> DataFrame:
    """Pending headers nested with their items (see ``operators.nest_transactions``)."""
    headers = spark.read.parquet(table_path(tables_dir, "pending_txns"))
    items = spark.read.parquet(table_path(tables_dir, "pending_items"))
    return op.nest_transactions(headers, items, keep_account_number=keep_account_number)


def nest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending headers and their items nested into one message each, in the wire schema."""
    return pending_messages(spark, tables_dir)


def produce_transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records (key, JSON value, time) for every pending transaction."""
    return op.encode_messages(pending_messages(spark, tables_dir, keep_account_number=True))


# ---------------------------------------------------------------- persisted jobs


def write_quarantine(spark: SparkSession, tables_dir: str, path: str) -> int:
    """Write the records the summary drops or the table cannot store, with their reason.

    Overwrites ``path``, so a rerun leaves the same quarantine. Returns the row count
    read back from what was written.
    """
    validate_messages(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def write_serving_rejects(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the summary rows whose id the serving table cannot store, with a reason."""
    op.serving_rejects(transaction_summary(spark, tables_dir)).write.mode("overwrite").parquet(path)


def write_merged_serving_table(spark: SparkSession, tables_dir: str, table_root: str, quarantine: str) -> int:
    """Merge the whole topic into the serving table and publish it as a new snapshot.

    The snapshot becomes visible to ``KeyedTable.read`` only once fully written. It keeps
    each row's record position, so a live job that continues on it lets no older record win.
    Rerunning writes an equal snapshot. Returns the new snapshot's version.
    """
    write_serving_rejects(spark, tables_dir, quarantine)
    merged = op.merge_into_serving(serving_table(spark, tables_dir), topic_winners(spark, tables_dir), keep_latest=True)
    return KeyedTable(spark, table_root).replace(merged.withColumnRenamed(LATEST, ORDER))


def write_rebuilt_serving_table(spark: SparkSession, tables_dir: str, table_root: str, quarantine: str) -> int:
    """Replace the serving table's contents with a rebuild from the topic alone, in one visible step."""
    write_serving_rejects(spark, tables_dir, quarantine)
    rebuilt = topic_winners(spark, tables_dir).select(*SERVING_COLUMNS, F.col(LATEST).alias(ORDER))
    return KeyedTable(spark, table_root).replace(rebuilt)


def publish_pending_messages(
    spark: SparkSession,
    tables_dir: str,
    path: str | None = None,
    kafka: dict[str, str] | None = None,
    topic: str | None = None,
) -> None:
    """Publish every pending transaction as one keyed JSON message.

    With Kafka options the records go to ``topic`` through Spark's Kafka batch
    writer, which fails the job when a send fails; otherwise they are written as
    JSON lines (key, value, timestamp) under ``path``.
    """
    out = produce_transaction_messages(spark, tables_dir)
    if kafka is not None:
        opts = {k: v for k, v in kafka.items() if k.startswith("kafka.")}
        out.select("key", "value", "timestamp").write.format("kafka").options(**opts).option("topic", topic).save()
    else:
        out.write.mode("overwrite").json(path)
