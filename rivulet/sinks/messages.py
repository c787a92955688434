"""Publishing keyed messages: to Kafka, or to a stored message log.

Kafka delivery is at least once. The stored log keeps the Kafka row shape
(``key``/``value`` as bytes plus ``topic``), so it replays through the same
readers as a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_sink_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options for ``write.format("kafka")``; every replica must acknowledge a write."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": "all"}
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def as_kafka_rows(messages: DataFrame) -> DataFrame:
    """``key, value`` strings as the Kafka sink's binary columns."""
    return messages.select(F.col("key").cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"))


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, **extra: str) -> None:
    """Write ``key, value`` rows to a Kafka topic."""
    as_kafka_rows(messages).write.format("kafka").options(
        **kafka_sink_options(bootstrap_servers, topic, **extra)).save()


def publish_log(messages: DataFrame, path: str, topic: str) -> None:
    """Write ``key, value`` rows to a stored log folder under ``topic``.

    The folder is partitioned by topic and overwritten per topic, so
    publishing the same lists again replaces the earlier copy.
    """
    (
        as_kafka_rows(messages)
        .withColumn("topic", F.lit(topic))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic")
        .parquet(path)
    )


def read_published(spark, path: str, topic: str) -> DataFrame:
    """Published messages of ``topic`` as ``key, value`` strings."""
    log = spark.read.schema("key binary, value binary, topic string").parquet(path)
    return log.where(F.col("topic") == topic).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
