"""Sinks for streaming queries and helpers to start them.

Every ``foreachBatch`` sink here writes a micro-batch to a folder named after its
batch id, in overwrite mode. Spark replays a batch whose commit did not reach the
checkpoint; the replay rewrites the same folder with the same rows, so the sinks
are exactly-once on top of Spark's at-least-once ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnflow import operators as op
from txnflow.operators.summary import LATEST
from txnflow.sources.serving import ORDER, KeyedTable


class ChangelogSink:
    """Appends each micro-batch's rows to ``<path>/batch_id=<n>``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")


def last_emitted(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys`` (nulls equal), the row of the latest batch that emitted it."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changelog.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", "batch_id")


class ServingUpsertSink:
    """Upserts changed transaction summaries into a keyed serving table.

    Each batch's rows are conformed to the table's types; rows whose id the table
    cannot store go to ``quarantine`` with a reason. Per id, the version whose
    newest record is latest is written as this batch's change; across batches the
    table keeps, per id, the change with the latest record, so the outcome does not
    depend on batch boundaries.
    """

    def __init__(self, table: KeyedTable, quarantine: str, compact_every: int | None = 100):
        self.table = table
        self.quarantine = quarantine.rstrip("/")
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            op.serving_rejects(batch).drop(LATEST).write.mode("overwrite").parquet(
                f"{self.quarantine}/batch_id={int(batch_id)}"
            )
            winners = op.latest_per_id(op.conform_serving_schema(batch)).withColumnRenamed(LATEST, ORDER)
            self.table.write_changes(winners, batch_id)
        finally:
            batch.unpersist()
        # Folding the changes into a new snapshot bounds the cost of reading the
        # table. A replay of this batch after the fold rewrites rows the snapshot
        # already holds, so the table stays the same.
        if self.compact_every and (int(batch_id) + 1) % int(self.compact_every) == 0:
            self.table.compact(keep=1)


class JsonTopicSink:
    """Publishes each row as one keyless JSON message.

    With Kafka options, each batch is written with Spark's Kafka batch writer,
    which fails the batch (and so the query) if a send fails. Without them, each
    batch becomes a folder of JSON lines under ``path``, one per batch id.
    """

    def __init__(self, path: str | None = None, kafka_options: dict[str, str] | None = None, topic: str | None = None):
        if path is None and kafka_options is None:
            raise ValueError("give a folder or Kafka options")
        self.path = path.rstrip("/") if path else None
        self.kafka_options = kafka_options
        self.topic = topic

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cols = [c for c in batch.columns if not c.startswith("_")]
        values = batch.select(F.to_json(F.struct(*cols)).alias("value"))
        if self.kafka_options is not None:
            opts = {k: v for k, v in self.kafka_options.items() if k.startswith("kafka.")}
            values.write.format("kafka").options(**opts).option("topic", self.topic).save()
        else:
            values.write.mode("overwrite").text(f"{self.path}/batch_id={int(batch_id)}")


def start(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str,
    trigger: str | None = "10 seconds",
    sink=None,
    fmt: str | None = None,
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query with its own checkpoint.

    ``trigger`` is a processing-time interval, or None to process what is available
    now and stop. Give either a ``foreachBatch`` ``sink`` or a file ``fmt`` and ``path``.
    """
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    if sink is not None:
        w = w.foreachBatch(sink)
    else:
        w = w.format(fmt).option("path", path)
        for k, v in (options or {}).items():
            w = w.option(k, v)
    return w.start()


def wait(query: StreamingQuery) -> None:
    """Block until the query stops; raise its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")


def cassandra_options(keyspace: str, table: str, host: str | None = None) -> dict[str, str]:
    """Options for the Spark Cassandra connector's batch writer."""
    opts = {"keyspace": keyspace, "table": table}
    if host:
        opts["spark.cassandra.connection.host"] = host
    return opts


class CassandraUpsertSink:
    """Upserts each micro-batch of changed summaries into a Cassandra serving table.

    Cassandra writes are upserts by primary key, so a replayed batch rewrites the
    same rows. Rows are conformed to the table's types and reduced to one version
    per id first; rows with an id the table cannot store go to ``quarantine``. When
    versions of an id arrive in different batches, a later batch overwrites an
    earlier one. Needs the Cassandra connector on the classpath.
    """

    def __init__(self, options: dict[str, str], quarantine: str):
        self.options = options
        self.quarantine = quarantine.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            op.serving_rejects(batch).drop(LATEST).write.mode("overwrite").parquet(
                f"{self.quarantine}/batch_id={int(batch_id)}"
            )
            rows = op.latest_per_id(op.conform_serving_schema(batch)).drop(LATEST)
            rows.write.format("org.apache.spark.sql.cassandra").options(**self.options).mode("append").save()
        finally:
            batch.unpersist()
