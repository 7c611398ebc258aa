"""txnflow: Spark jobs for financial transaction messages.

Parse JSON transaction messages from a topic, unnest and clean their line items,
remove redelivered copies, summarise per transaction and per account, total per
merchant category and per day, and keep a keyed serving table up to date, in batch
and as Structured Streaming queries.
"""

__version__ = "0.1.0"
