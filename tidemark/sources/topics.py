"""Landed topics: reading them as tables or streams, and publishing keyed messages.

A topic is either a Kafka topic (given connection options) or a folder of
Parquet files with the columns a Kafka source delivers (key, value, topic,
partition, offset, timestamp). The folder form is how topics are landed for
batch jobs and how they are replayed as streams where no broker is reachable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.sources.schemas import TOPIC_SCHEMA

# Bits of an offset for a message's place in its append.
PLACE_BITS = 33


def keyed_json(records: DataFrame, key_column: str = "key") -> DataFrame:
    """(key, value) messages: value is the record without its key, as one JSON object; NULL is written as null."""
    fields = [F.col(c) for c in records.columns if c != key_column]
    return records.select(F.col(key_column).cast("string").alias("key"), F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def kafka_options(
    bootstrap_servers: str,
    username: str | None = None,
    password: str | None = None,
    security_protocol: str = "SASL_SSL",
    mechanism: str = "PLAIN",
) -> dict[str, str]:
    """Kafka client options; credentials are escaped inside the JAAS string."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if username is not None:
        def q(text: str) -> str:
            return text.replace("\\", "\\\\").replace('"', '\\"')

        opts.update(
            {
                "kafka.security.protocol": security_protocol,
                "kafka.sasl.mechanism": mechanism,
                "kafka.sasl.jaas.config": (
                    "org.apache.kafka.common.security.plain.PlainLoginModule required "
                    f'username="{q(username)}" password="{q(password or "")}";'
                ),
            }
        )
    return opts


def publish(
    messages: DataFrame,
    topic: str,
    kafka: Mapping[str, str] | None = None,
    folder: str | None = None,
    batch: str | None = None,
) -> None:
    """Send (key, value) messages to a Kafka topic, or append them to a landed topic folder.

    In a landed topic each append has a number and becomes visible in one step.
    ``batch`` names what is published: a batch that the topic has already is not
    appended again. To Kafka a repeated batch is sent again.
    """
    if kafka is not None:
        messages.select("key", "value").write.format("kafka").options(**kafka).option("topic", topic).save()
        return
    if folder is None:
        raise ValueError("give Kafka options or a folder")
    spark, path = messages.sparkSession, f"{folder.rstrip('/')}/{topic}"
    if batch is not None and session.path_exists(spark, f"{path}/{batch}"):
        return
    number = session.next_number(spark, path)
    landed = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        # The id holds the partition above the row's place in it; here the append stands above that place.
        (F.monotonically_increasing_id().bitwiseAND((1 << PLACE_BITS) - 1) + (number << PLACE_BITS)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    staged = f"{path}/_staged-{number}"
    landed.write.parquet(staged)
    session.rename(spark, staged, f"{path}/{batch or f'append-{number}'}")


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """A name for what a micro-batch publishes, the same when the batch runs again after a restart."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic folder or file as a table."""
    session.prepare(spark)
    return spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", True).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    kafka: Mapping[str, str] | None = None,
    folder: str | None = None,
    starting: str = "latest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as an unbounded stream of messages.

    With Kafka options the Kafka source is used with ``startingOffsets``.
    A landed folder (``{topic}/*`` for one that is appended to) is read with the file stream source, which starts from
    the files already there; to start from 'latest' instead, mark them read
    first with :func:`tidemark.streaming.replay.mark_existing_read`.
    """
    session.prepare(spark)
    if kafka is not None:
        return (
            spark.readStream.format("kafka")
            .options(**kafka)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .load()
        )
    if folder is None:
        raise ValueError("give Kafka options or a folder")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
