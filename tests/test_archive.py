"""The topic archive holds every record once, unchanged, and grows only by new ones."""

import os
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from txnflow.plans import batch
from txnflow.schema import TOPIC_RECORD_TYPE
from txnflow.sources.archive import TopicArchive


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_inventory_matches_plain_python(spark, data_dir, tables):
    folder, groups = os.path.join(data_dir, tables), defaultdict(list)
    for r in brute.distinct_records(pq.read_table(os.path.join(folder, "txn_topic.parquet")).to_pylist()).values():
        groups[datetime.fromtimestamp(r["timestamp"].timestamp(), timezone.utc).date(), r["partition"]].append(r)
    want = {
        (*key, len(rows), sum(r["value"] is None for r in rows), min(r["offset"] for r in rows), max(r["offset"] for r in rows), sum(len(r["value"] or b"") for r in rows))
        for key, rows in groups.items()
    }
    got = batch.archive_topic(spark, folder).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_only_new_records_are_added(spark, small, scratch):
    topic = spark.read.parquet(os.path.join(small, "txn_topic.parquet"))
    archive, early = TopicArchive(spark, scratch), F.col("offset") % 3 > 0
    archive.add(topic.limit(0))
    archive.add(topic.where(early))
    files = set(archive.read().inputFiles())
    archive.add(topic.where(early))
    assert set(archive.read().inputFiles()) == files
    archive.add(topic.where("partition = 0 or offset % 3 = 0"))
    archive.add(topic)
    names = TOPIC_RECORD_TYPE.names
    assert archive.read().count() == topic.select("partition", "offset").distinct().count()
    assert archive.read().select(*names).exceptAll(topic.select(*names).distinct()).isEmpty()
    day = archive.read().agg(F.min("day")).first()[0]
    plan = archive.read().where(F.col("day") == F.lit(day))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
