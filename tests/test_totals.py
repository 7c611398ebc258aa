import datetime
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from txnflow import operators as op
from txnflow.plans import batch

D = Decimal


def rows_df(spark, rows):
    schema = "transaction_id string, account_number string, transaction_date timestamp, amount decimal(18,2), merchant_name string, merchant_category string"
    return spark.createDataFrame(rows, schema)


def day(d):
    return datetime.datetime(2024, 1, d, tzinfo=datetime.timezone.utc)


def test_running_total_same_day_shares_total(spark):
    df = rows_df(
        spark,
        [
            ("a", "1", day(1), D("1"), "m", "c"),
            ("b", "1", day(1), D("2"), "m", "c"),
            ("c", "1", day(2), D("4"), "m", "c"),
            ("d", "1", None, D("10"), "m", "c"),
            ("e", "1", None, D("20"), "m", "c"),
            ("f", None, day(1), D("5"), "m", "c"),
            ("g", None, None, D("7"), "m", "c"),
        ],
    )
    got = {r.transaction_id: r.running_total for r in op.running_total(df).collect()}
    assert got == {"d": D("30"), "e": D("30"), "a": D("33"), "b": D("33"), "c": D("37"), "g": D("7"), "f": D("12")}


def test_running_total_matches_window_definition(spark, small):
    rows = batch.dedup_transactions(spark, small)
    w = (
        Window.partitionBy("account_number")
        .orderBy(F.col("transaction_date").asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expected = rows.withColumn("running_total", F.sum("amount").over(w).cast("decimal(38,2)"))
    got = op.running_total(rows)
    assert got.count() == rows.count()
    assert expected.exceptAll(got.select(*expected.columns)).count() == 0


def test_dedup_keeps_one_whole_row_per_key(spark):
    df = rows_df(
        spark,
        [
            ("a", "1", day(1), D("1"), "m", "Retail"),
            ("a", "2", day(1), D("1"), "m", "Food"),
            (None, "3", None, D("0"), None, "Food"),
            (None, "4", None, D("0"), None, "Food"),
        ],
    ).withColumn("total_quantity_bought", F.lit(1))
    out = op.dedup_transactions(df).collect()
    assert len(out) == 2
    kept = [r for r in out if r.transaction_id == "a"][0]
    assert (kept.account_number, kept.merchant_category) in {("1", "Retail"), ("2", "Food")}


def test_category_totals_count_ids_and_keep_null_group(spark):
    df = rows_df(
        spark,
        [
            ("a", "1", day(1), D("1.5"), "m", "Retail"),
            (None, "1", day(1), D("2"), "m", "Retail"),
            ("c", "1", day(1), D("4"), "m", None),
            ("d", "1", day(1), D("8"), "m", "retail"),
        ],
    )
    got = {r.merchant_category: (r.total_amount, r.transaction_count) for r in op.category_totals(df).collect()}
    assert got == {"Retail": (D("3.5"), 1), None: (D("4"), 1), "retail": (D("8"), 1)}


def test_daily_account_stats_utc_windows(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = rows_df(
            spark,
            [
                ("a", "1", day(5), D("1"), "m", "c"),
                ("b", "1", day(5), D("0"), "m", "c"),
                (None, "1", day(5), D("2"), "m", "c"),
                ("c", "1", None, D("4"), "m", "c"),
            ],
        )
        [r] = op.daily_account_stats(df).select(
            F.unix_seconds("window_start").alias("s"),
            F.unix_seconds("window_end").alias("e"),
            "total_amount",
            "avg_amount",
            "transaction_count",
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.s == 1704412800 and r.e - r.s == 86400  # 2024-01-05T00:00Z
    assert (r.total_amount, r.avg_amount, r.transaction_count) == (D("3"), 1.0, 2)


def test_daily_category_totals_day_is_utc_date(spark):
    df = rows_df(spark, [("a", "1", day(5), D("1"), "m", "c"), ("b", "1", day(5), D("2"), "m", "c")])
    [r] = op.daily_category_totals(df).collect()
    assert (r.day, r.total_amount, r.transaction_count) == (datetime.date(2024, 1, 5), D("3"), 2)
