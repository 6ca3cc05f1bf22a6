"""Broker adapters for the draw topic.

These need Spark's Kafka connector on the classpath
(``org.apache.spark:spark-sql-kafka-0-10``).  The records they read have the
same columns as the stored ``draw_messages`` table, so every message job
accepts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_kafka(spark: SparkSession, servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """Records of ``topic``, from the earliest offset when no progress is stored."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", "earliest").load())


def write_kafka(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish (key, value) records to ``topic``; a stream needs a checkpoint folder."""
    if records.isStreaming:
        return (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def publish_draws(draws: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish typed draws to ``topic`` as wire JSON values keyed by series (batch or stream)."""
    from drawstats.functions.wire import encode_draws
    return write_kafka(encode_draws(draws), servers, topic, checkpoint)
