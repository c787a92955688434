"""Publishing the address and phone lists as one tagged, keyed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import PUBLISHED, publish_outcome
from rivulet.operators import tagged
from rivulet.session import run_folder
from rivulet.sinks import messages
from rivulet.sources.messages import CONTACT_TOPIC
from rivulet.sources.tables import read_table

ADDRESS_TABLE = "contact_addresses"
PHONE_TABLE = "contact_phones"


def tagged_union(spark: SparkSession, tables: str) -> DataFrame:
    """Both lists as ``name, payload, tag`` (0 address, 1 phone), repeats and nulls kept."""
    return tagged.union_tagged(read_table(spark, tables, ADDRESS_TABLE), read_table(spark, tables, PHONE_TABLE))


def publish_contacts(spark: SparkSession, tables: str, bootstrap_servers: str | None = None,
                     log_path: str | None = None, rejects_path: str | None = None,
                     topic: str = CONTACT_TOPIC) -> DataFrame:
    """Publish both lists to a topic, keyed by name; return the messages sent.

    Rows that a record cannot carry (null or tab in name or payload) are set
    aside in ``rejects_path`` with their ``outcome``. With ``bootstrap_servers`` the messages go to
    Kafka, every replica acknowledging; otherwise to a stored log folder.
    """
    feed = tagged_union(spark, tables)
    feed.persist()
    try:
        rejects_path = rejects_path or run_folder(spark, "contact_publish_rejects")
        _with_outcome(feed).where(F.col("outcome") != PUBLISHED).write.mode("overwrite").parquet(rejects_path)
        out = tagged.encode(feed)
        if bootstrap_servers:
            messages.publish_kafka(out, bootstrap_servers, topic)
            return out
        log_path = log_path or run_folder(spark, "contact_publish_log")
        messages.publish_log(out, log_path, topic)
    finally:
        feed.unpersist()
    return messages.read_published(spark, log_path, topic)


def _with_outcome(feed: DataFrame) -> DataFrame:
    return feed.withColumn("outcome", publish_outcome("name", "payload"))


def contact_publish(spark: SparkSession, tables: str, servers: str | None = None, topic: str = CONTACT_TOPIC) -> DataFrame:
    """The published contact messages: ``key, value``."""
    return publish_contacts(spark, tables, servers, topic=topic)


def contact_publish_report(spark: SparkSession, tables: str, servers: str | None = None,
                           topic: str = CONTACT_TOPIC) -> DataFrame:
    """Publishes both lists and counts what was sent and what was not, by reason: ``tag, outcome, count``."""
    publish_contacts(spark, tables, servers, topic=topic)
    return _with_outcome(tagged_union(spark, tables)).groupBy("tag", "outcome").agg(F.count(F.lit(1)).alias("count"))


# DuckDB statement of the merged feed over ``contact_addresses`` and ``contact_phones``.
TAGGED_UNION_SQL = """
SELECT name, address AS payload, 0 AS tag FROM contact_addresses
UNION ALL
SELECT name, phone AS payload, 1 AS tag FROM contact_phones
"""
