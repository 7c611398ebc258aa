"""Data-quality reports over the topic: quarantine, redelivery, schema drift,
parse loss, lateness and offset gaps. Each is a single pass plus grouped
aggregations, so none of them gathers a partition, an id or an account in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.functions import is_uuid, utc_date
from txnflow.operators.parse import coerce_types
from txnflow.schema import ITEM_FIELDS, MESSAGE_FIELDS, SHIPPING_FIELDS, raw_schema

# Order in which quarantine checks apply; a record gets the first failing one.
QUARANTINE_REASONS = ["unparseable", "no_items", "no_type", "bad_id"]


def _quarantine_reason():
    return (
        F.when(~F.col("is_object"), F.lit("unparseable"))
        .when(F.coalesce(F.size("transaction_items"), F.lit(0)) <= 0, F.lit("no_items"))
        .when(F.col("transaction_type").isNull(), F.lit("no_type"))
        .when(~is_uuid("transaction_id"), F.lit("bad_id"))
    )


def accepted_messages(parsed: DataFrame) -> DataFrame:
    """The rows of ``parse_records`` that pass every check of ``validate_messages``."""
    return parsed.where(_quarantine_reason().isNull())


def validate_messages(parsed: DataFrame) -> DataFrame:
    """Records the summary drops or the serving table cannot store, with one reason each.

    Input is ``parse_records`` output (every record, parsed or not). Checks, in
    order: not one JSON object, no items, no transaction type, an id that is null
    or not UUID-shaped. ``value`` is the decoded payload, kept for replay.
    """
    return (
        parsed.withColumn("reason", _quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", F.col("payload").alias("value"))
    )


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Ids (case-folded) found in two or more records: copies, distinct versions, first and last time.

    Two grouped passes: versions first (partial aggregation collapses a hot id's
    copies on the map side), then ids.
    """
    with_id = messages.where(F.col("transaction_id").isNotNull()).withColumn(
        "_tid", F.lower("transaction_id")
    )
    versions = with_id.groupBy("_tid", *MESSAGE_FIELDS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return (
        versions.groupBy("_tid")
        .agg(
            F.sum("_n").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_seen"),
            F.max("_last").alias("last_seen"),
        )
        .where(F.col("copies") >= 2)
        .select(F.col("_tid").alias("transaction_id"), "copies", "versions", "first_seen", "last_seen")
    )


def unknown_field_report(parsed: DataFrame, record_copies: bool = False) -> DataFrame:
    """Top-level payload field names outside the fixed schema, with how many records carry each.

    With ``record_copies`` (an archive that may repeat a record), (partition,
    offset, field) triples are made distinct before counting; only records with
    unknown fields reach that shuffle.
    """
    known = F.array(*[F.lit(n) for n in MESSAGE_FIELDS])
    fields = (
        parsed.where("is_object")
        .select("partition", "offset", F.explode(F.array_distinct(F.json_object_keys("payload"))).alias("field"))
        .where(~F.array_contains(known, F.col("field")))
    )
    if record_copies:
        fields = fields.distinct()
    return fields.groupBy("field").agg(F.count(F.lit(1)).alias("records"))


def _lost(raw: Column, typed: Column) -> Column:
    return F.when(raw.isNotNull() & typed.isNull(), F.lit(1)).otherwise(F.lit(0))


def parse_loss_report(parsed: DataFrame, record_copies: bool = False) -> DataFrame:
    """Per schema field path, how many values the raw payload has but parsing turned to null.

    The raw side reads each field as its JSON text, so a present, non-null value is
    a non-null text. Item paths count per list element that is an object, shipping
    paths per record. Only records that parsing marked for a loss are read a
    second time; every path still gets a row.
    """
    objects = parsed.where(F.col("is_object") & F.col("has_losses"))
    raw = F.from_json("payload", raw_schema())
    staged = objects.select("*", raw.alias("_raw"))
    item_text_type = T.StructType([T.StructField(n, T.StringType()) for n in ITEM_FIELDS])
    ship_text_type = T.StructType([T.StructField(n, T.StringType()) for n in SHIPPING_FIELDS])

    raw_items = F.from_json(F.col("_raw.transaction_items"), T.ArrayType(T.StringType()))
    typed_items = F.col("transaction_items")

    def item_loss(elem: Column, i: Column) -> Column:
        fields = F.from_json(elem, item_text_type)
        typed = typed_items[i]
        return F.when(
            F.json_object_keys(elem).isNotNull(),
            F.struct(*[_lost(fields.getField(n), typed.getField(n)).alias(n) for n in ITEM_FIELDS]),
        )

    ship_raw = F.col("_raw.shipping_info")
    ship_fields = F.from_json(ship_raw, ship_text_type)
    ship_is_object = F.json_object_keys(ship_raw).isNotNull()

    per_record = staged.select(
        "partition",
        "offset",
        *[_lost(F.col(f"_raw.{n}"), F.col(n)).alias(f"_lost_{n}") for n in MESSAGE_FIELDS],
        F.transform(raw_items, item_loss).alias("_item_loss"),
        *[
            F.when(ship_is_object, _lost(ship_fields.getField(n), F.col("shipping_info").getField(n)))
            .otherwise(F.lit(0))
            .alias(f"_lost_shipping_{n}")
            for n in SHIPPING_FIELDS
        ],
    )
    if record_copies:
        # Only flagged records get here; copies of one record give equal rows.
        per_record = per_record.distinct()
    sums = [F.sum(f"_lost_{n}").alias(n) for n in MESSAGE_FIELDS]
    def adder(name: str):
        return lambda acc, x: acc + F.coalesce(x.getField(name), F.lit(0))

    for n in ITEM_FIELDS:
        per_elem = F.aggregate(F.col("_item_loss"), F.lit(0).cast("bigint"), adder(n))
        sums.append(F.sum(F.coalesce(per_elem, F.lit(0))).alias(f"transaction_items.{n}"))
    sums += [F.sum(f"_lost_shipping_{n}").alias(f"shipping_info.{n}") for n in SHIPPING_FIELDS]
    totals = per_record.agg(*sums)
    paths = (
        MESSAGE_FIELDS
        + [f"transaction_items.{n}" for n in ITEM_FIELDS]
        + [f"shipping_info.{n}" for n in SHIPPING_FIELDS]
    )
    rows = F.array(
        *[
            F.struct(F.lit(p).alias("field"), F.coalesce(F.col(f"`{p}`"), F.lit(0)).cast("bigint").alias("lost"))
            for p in paths
        ]
    )
    return totals.select(F.inline(rows))


def lateness_profile(messages: DataFrame, record_copies: bool = False) -> DataFrame:
    """Histogram of whole days between a message's transaction date and its record time (UTC).

    Negative for future dates; null when the date is missing or invalid. With
    ``record_copies``, (partition, offset, lag) rows are made distinct first.
    """
    coerced = coerce_types(messages)
    lag = F.datediff(utc_date("timestamp"), utc_date("transaction_date")).cast("int")
    rows = coerced.select("partition", "offset", lag.alias("lag_days"))
    if record_copies:
        rows = rows.distinct()
    return rows.groupBy("lag_days").agg(F.count(F.lit(1)).alias("records"))


def offset_gap_report(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, least and greatest, and how many are missing.

    The distinct count is planned as an aggregation on (partition, offset) first, so a
    partition's offsets spread across tasks rather than landing in one.
    """
    return (
        records.groupBy("partition")
        .agg(
            F.count_distinct("offset").alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
    )


# SQL (DuckDB dialect) stating the expected result of the offset gap report.
OFFSET_GAP_SQL = """
SELECT "partition",
       COUNT(DISTINCT "offset") AS records,
       MIN("offset") AS min_offset,
       MAX("offset") AS max_offset,
       MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS missing
FROM txn_topic
GROUP BY "partition"
"""


def quarantine_summary(parsed: DataFrame, record_copies: bool = False) -> DataFrame:
    """Quarantined records per reason and UTC day of arrival (record time).

    Tracks the input's data quality over time; the day is that of the record, since
    a rejected payload may have no readable date of its own. One pass and one
    grouped aggregation over ``parse_records`` output.
    """
    rows = parsed.select(
        "partition", "offset", _quarantine_reason().alias("reason"), utc_date("timestamp").alias("day")
    ).where(F.col("reason").isNotNull())
    if record_copies:
        rows = rows.distinct()
    return rows.groupBy("reason", "day").agg(F.count(F.lit(1)).alias("records"))
