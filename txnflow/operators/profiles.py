"""Merchant profiles from small daily summaries that can be merged over any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.columns import utc_date

_MERCHANT = ["merchant_name", "currency"]
#: Sizes of the sketches: the number of accounts is mostly off by under 1%, the rank of an amount by under 0.5%.
_ACCOUNTS, _AMOUNTS = 14, 800


def daily_profiles(transactions: DataFrame) -> DataFrame:
    """One summary per merchant, currency and UTC day: a count and sketches of accounts and amounts.

    Transactions without a date fall out. Null merchants and currencies are values of their own. The
    sketches are built before the shuffle, so a merchant with very many payments takes no more room than others.
    """
    dated = transactions.where(F.col("transaction_date").isNotNull())
    return dated.groupBy(*_MERCHANT, utc_date("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.hll_sketch_agg("account_number", F.lit(_ACCOUNTS)).alias("accounts"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), F.lit(_AMOUNTS)).alias("amounts"),
    )


def merged_profiles(daily: DataFrame, period_start: Column | None = None) -> DataFrame:
    """Transactions, accounts, and typical and high amounts per merchant, currency and period.

    ``daily`` holds rows of ``daily_profiles``; ``period_start`` maps ``day`` to the first day of its
    period, the calendar month by default. ``accounts`` is an estimate; ``median_amount`` and
    ``p95_amount`` are amounts that were paid, and null where no transaction has one.
    """
    period = F.trunc("day", "month") if period_start is None else period_start
    merged = daily.groupBy(*_MERCHANT, period.alias("period_start")).agg(
        F.sum("transactions").alias("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts"),
        F.kll_merge_agg_double("amounts", F.lit(_AMOUNTS)).alias("amounts"),
    )
    paid = F.kll_sketch_get_n_double("amounts") > 0
    quantiles = {name: F.when(paid, F.kll_sketch_get_quantile_double("amounts", F.lit(q))) for name, q in (("median_amount", 0.5), ("p95_amount", 0.95))}
    return merged.withColumns(quantiles).drop("amounts")
