from txnflow.sources.topic import kafka_options
from txnflow.streaming.sinks import JsonTopicSink, cassandra_options


def test_kafka_options():
    opts = kafka_options("broker:9092", "payments.inbound.v1", "latest", 500)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "payments.inbound.v1",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    assert "maxOffsetsPerTrigger" not in kafka_options("b:1", "t")


def test_cassandra_options():
    assert cassandra_options("payments", "serving_txn", "db1") == {
        "keyspace": "payments",
        "table": "serving_txn",
        "spark.cassandra.connection.host": "db1",
    }


def test_json_sink_needs_a_target():
    try:
        JsonTopicSink()
    except ValueError:
        return
    raise AssertionError("expected a ValueError")
