"""Sources and sinks at the edge of the jobs: the topic, pending tables, the serving table."""

from txnflow.sources.topic import (
    decode_records,
    distinct_records,
    kafka_options,
    read_kafka_batch,
    read_kafka_stream,
    read_replay_stream,
    read_topic_mirror,
    write_replay_files,
)

__all__ = [
    "decode_records",
    "distinct_records",
    "kafka_options",
    "read_kafka_batch",
    "read_kafka_stream",
    "read_replay_stream",
    "read_topic_mirror",
    "write_replay_files",
]
