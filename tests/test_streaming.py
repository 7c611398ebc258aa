import datetime

from tests.helpers import msg, records
from txnflow.plans import batch, streams
from txnflow.schema import MEASURES, SUMMARY_KEY
from txnflow.sources.topic import read_replay_stream, write_replay_files
from txnflow.streaming import queries as sq
from txnflow.streaming.sinks import ChangelogSink, last_emitted, start, wait


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def same_accounts(a, b):
    """Account summaries equal, with products lists compared as multisets of names."""

    def norm(df):
        return sorted((
            (r.account_number, tuple(sorted(r.products_list.split(","))) if r.products_list else (), r.total_price_spent, r.total_quantity_bought)
            for r in df.collect()
        ), key=repr)

    return norm(a) == norm(b)


def test_stream_summary_equals_batch_with_small_batches(spark, small):
    s = streams.stream_transaction_summary(spark, small, records_per_batch=150)
    assert same(s, batch.transaction_summary(spark, small).select(*SUMMARY_KEY, *MEASURES))
    a = streams.stream_account_summary(spark, small, records_per_batch=150)
    assert same_accounts(a, batch.account_summary(spark, small))


def test_stream_message_summary_and_dedup(spark, small):
    assert same(streams.stream_message_summary(spark, small, records_per_batch=300), batch.message_summary(spark, small))
    d = streams.stream_dedup(spark, small, records_per_batch=300)
    keys = ["merchant_name", "transaction_date", "amount", "transaction_id"]
    assert same(d.select(*keys), batch.dedup_transactions(spark, small).select(*keys))


def test_stream_quarantine_equals_batch(spark, small):
    assert same(streams.stream_validate_messages(spark, small, records_per_batch=300), batch.validate_messages(spark, small))


def test_stream_totals_equal_batch(spark, small):
    assert same(streams.stream_category_totals(spark, small, records_per_batch=300), batch.category_totals(spark, small))
    assert same(streams.stream_merchant_totals(spark, small, records_per_batch=300), batch.merchant_totals(spark, small))


def test_published_summary_and_csv_round_trip(spark, small):
    pub = streams.publish_summary_topic(spark, small, records_per_batch=300)
    assert same(pub, batch.transaction_summary(spark, small))
    csv = streams.export_summary_csv(spark, small, records_per_batch=300)
    assert same(csv, batch.message_summary(spark, small).drop("partition", "offset"))


def day(d):
    return datetime.datetime(2024, 1, d, tzinfo=datetime.timezone.utc)


def test_watermark_batches(spark, scratch):
    """One account, a 1-day watermark: a late copy is dropped, windows close as the watermark passes."""

    def m(i, d, amount):
        return msg(transaction_id=f"00000000-0000-4000-8000-00000000000{i}", transaction_date=f"2024-01-{d:02d}", amount=amount)

    batches = [[m(1, 1, 1), m(2, 5, 2)], [m(2, 5, 2), m(3, 6, 4)], [m(4, 1, 8), m(5, 10, 16)]]
    src = f"{scratch}/src"
    offset = 0
    for rows in batches:
        write_replay_files(records(spark, rows, start=offset), src, 100, mode="append")
        offset += len(rows)
    stream = read_replay_stream(spark, src, 1)
    out = f"{scratch}/windows"
    wait(start(sq.daily_account_stats(stream), f"{scratch}/ck", "append", None, fmt="parquet", path=out))
    got = {r.window_start.day: r.total_amount for r in spark.read.parquet(out).collect()}
    assert got == {1: 1, 5: 2, 6: 4}
    late = f"{scratch}/late"
    wait(start(sq.late_data(read_replay_stream(spark, src, 1)), f"{scratch}/ck2", "append", None, fmt="parquet", path=late))
    kept = sorted(r.transaction_id[-1] for r in spark.read.parquet(late).collect())
    assert kept == ["1", "2", "2", "3", "5"]


def test_changelog_sink_replay_is_idempotent(spark, scratch):
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    sink = ChangelogSink(f"{scratch}/log")
    sink(rows, 0)
    sink(rows, 0)
    sink(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    assert [tuple(r) for r in last_emitted(spark.read.parquet(f"{scratch}/log"), ["k"]).collect()] == [("a", 2)]
