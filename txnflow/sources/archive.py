"""A lasting archive of the topic, in folders by day of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.functions.columns import utc_date
from txnflow.schema import TOPIC_RECORD_TYPE
from txnflow.sources.topic import distinct_records

_POSITION = ["partition", "offset"]


class TopicArchive:
    """Topic records as they came, each (partition, offset) once, in one folder per UTC day of their timestamp.

    Only new records are added, so a job may archive the topic as often as it likes, and records
    that the broker has deleted stay. One job at a time may add records.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = T.StructType([*TOPIC_RECORD_TYPE, T.StructField("day", T.DateType())])

    def read(self) -> DataFrame:
        """All archived records and their ``day``; a filter on ``day`` reads only the folders of these days."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def add(self, records: DataFrame) -> None:
        """Add the records that the archive lacks; copies of a record count once."""
        dated = records.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_RECORD_TYPE], utc_date("timestamp").alias("day"))
        dated.limit(0).write.mode("append").partitionBy("day").parquet(self.path)
        first, last = dated.agg(F.min("day"), F.max("day")).first()
        # A record keeps its timestamp, so it can only be in the folders of these days.
        known = self.read().where(F.col("day").between(F.lit(first), F.lit(last))).select(*_POSITION)
        new = distinct_records(dated.join(known, _POSITION, "left_anti"))
        # Brings a day's records together for few files, but adaptive execution splits a day that is too large for a task.
        new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(self.path)

    def inventory(self) -> DataFrame:
        """Records, null values, offset range and bytes per day and partition."""
        return self.read().groupBy("day", F.col("partition").cast("int").alias("partition")).agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        )
