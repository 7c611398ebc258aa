"""DataFrame -> DataFrame operators. Each composes with ``DataFrame.transform`` and
works on batch and, where Spark allows the shape, on streaming DataFrames."""

from txnflow.operators.anomalies import possible_double_payments, unusual_payments
from txnflow.operators.baskets import products_bought_together
from txnflow.operators.history import balance_breaks, transaction_history
from txnflow.operators.nest import encode_messages, nest_transactions
from txnflow.operators.parse import (
    coerce_types,
    explode_items,
    fill_defaults,
    filter_valid,
    flatten_transactions,
    line_totals,
    parse_messages,
    parse_records,
    summary_header,
    valid_messages,
)
from txnflow.operators.profiles import daily_profiles, merged_profiles
from txnflow.operators.reports import (
    accepted_messages,
    lateness_profile,
    offset_gap_report,
    parse_loss_report,
    quarantine_summary,
    redelivery_report,
    unknown_field_report,
    validate_messages,
)
from txnflow.operators.summary import (
    account_products,
    account_summary,
    account_summary_dedup,
    distinct_messages,
    message_summary,
    transaction_summary,
    transaction_summary_dedup,
)
from txnflow.operators.totals import (
    category_totals,
    daily_account_stats,
    daily_category_totals,
    dedup_transactions,
    distinct_transactions,
    end_of_day_balance,
    merchant_totals,
    running_total,
)

__all__ = [
    "accepted_messages",
    "account_products",
    "account_summary",
    "account_summary_dedup",
    "balance_breaks",
    "category_totals",
    "coerce_types",
    "daily_account_stats",
    "daily_category_totals",
    "daily_profiles",
    "dedup_transactions",
    "distinct_messages",
    "distinct_transactions",
    "encode_messages",
    "end_of_day_balance",
    "explode_items",
    "fill_defaults",
    "filter_valid",
    "flatten_transactions",
    "lateness_profile",
    "line_totals",
    "merchant_totals",
    "merged_profiles",
    "message_summary",
    "nest_transactions",
    "offset_gap_report",
    "parse_loss_report",
    "parse_messages",
    "parse_records",
    "possible_double_payments",
    "products_bought_together",
    "quarantine_summary",
    "redelivery_report",
    "running_total",
    "summary_header",
    "transaction_history",
    "transaction_summary",
    "transaction_summary_dedup",
    "unknown_field_report",
    "unusual_payments",
    "valid_messages",
    "validate_messages",
]
