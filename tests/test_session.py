from __future__ import annotations

from tidemark import session, tables
from tidemark.sources import topics


def test_state_partitions_are_restored(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with session.state_partitions(spark, 3):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before


def test_a_chosen_partition_setting_is_kept(spark):
    key = "spark.sql.shuffle.partitions"
    chosen = spark.conf.get(key)
    with session.state_partitions(spark):
        assert spark.conf.get(key) == chosen


def test_tables_are_read_alike_whatever_their_size(spark, data_root):
    def plan(scale):
        df = tables.load(spark, f"{data_root}/{scale}", "trade_messages")
        return df._jdf.queryExecution().optimizedPlan().getClass().getSimpleName()

    assert plan("sf0.001") == plan("sf0.1") == "LogicalRelation"
    assert tables.load(spark, f"{data_root}/sf0.001", "trade_messages", partitions=5).rdd.getNumPartitions() == 5


def test_kafka_credentials_are_escaped():
    # Made-up credentials for the test.
    opts = topics.kafka_options("broker:9093", username='svc"x', password='p\\w"d')
    jaas = opts["kafka.sasl.jaas.config"]
    assert 'username="svc\\"x"' in jaas and 'password="p\\\\w\\"d"' in jaas
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert topics.kafka_options("broker:9092") == {"kafka.bootstrap.servers": "broker:9092"}
