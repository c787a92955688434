"""Jobs over the message log, as batch queries over its stored records.

Each function takes a session and the folder holding the stored tables and
returns a DataFrame; the streaming jobs in :mod:`rivulet.streaming.jobs`
apply the same transforms to live micro-batches. Batches are the 2-second
intervals from the epoch holding each record's creation time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.timing import MICROS_PER_SECOND, bucket_start
from rivulet.operators import joins, tagged, words
from rivulet.session import run_folder
from rivulet.sources import messages
from rivulet.sources.tables import table_path

# Batch length, sliding window length and slide, and the chunk of a two-level running sum.
BATCH_SECONDS = 2
WINDOW_SECONDS = 30
SLIDE_SECONDS = 10
RUNNING_CHUNK_SECONDS = 3600

LOG_TABLE = "feed_messages"


def message_log(spark: SparkSession, tables: str) -> DataFrame:
    return messages.read_log(spark, table_path(tables, LOG_TABLE))


def text_lines(spark: SparkSession, tables: str, batch_seconds: int | None = None) -> DataFrame:
    return messages.lines(message_log(spark, tables), batch_seconds)


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Total count of every word over all text lines: ``word, count``."""
    return words.count_words(text_lines(spark, tables).select("line"))


def topic_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts per 2-second batch: ``batch_start, word, count``."""
    lines = text_lines(spark, tables, BATCH_SECONDS).select("batch_start", "line")
    return words.count_words(lines, by=["batch_start"])


def topic_lines_read(spark: SparkSession, tables: str) -> DataFrame:
    """Text-lines records as typed rows: ``partition, offset, ts, line``."""
    return text_lines(spark, tables)


def line_tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Every token with its message position: ``partition, offset, pos, token``."""
    toks = words.positioned_tokens(text_lines(spark, tables), keep=["partition", "offset"])
    return toks.select("partition", "offset", F.col("pos").cast("int").alias("pos"), "token")


def tumbling_message_count(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per topic and 2-second batch, null values and retries included."""
    log = message_log(spark, tables)
    return log.groupBy("topic", bucket_start("timestamp", BATCH_SECONDS).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("count")
    )


def hour_of(batch: str) -> F.Column:
    """The hour holding a batch: 1,800 two-second batches share one running-sum chunk."""
    return F.floor(F.unix_micros(batch) / F.lit(RUNNING_CHUNK_SECONDS * MICROS_PER_SECOND))


def running_word_count_history(spark: SparkSession, tables: str) -> DataFrame:
    """For each batch and word in it, the word's total up to and including that batch."""
    per_batch = topic_word_count(spark, tables)
    return words.running_totals(per_batch, "word", "batch_start", chunk=hour_of("batch_start")).select(
        "batch_start", "word", "count")


def sliding_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts over 30-second windows sliding by 10 seconds, by message time."""
    lines = text_lines(spark, tables).select("ts", "line")
    return words.sliding_word_counts(lines, "ts", WINDOW_SECONDS, SLIDE_SECONDS)


def parsed_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Contact records parsed once: ``batch_start, partition, offset, ts, value, name, payload, tag, reason``."""
    return tagged.parse(messages.contact_values(message_log(spark, tables), BATCH_SECONDS))


def tagged_record_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed contact records, any tag: ``partition, offset, ts, name, payload, tag``.

    Records are parsed once; the malformed ones are stored with their reason in the run's ``quarantine`` folder.
    """
    run = run_folder(spark, "tagged_record_parse")
    parsed_contacts(spark, tables).write.parquet(f"{run}/parsed")
    parsed = spark.read.parquet(f"{run}/parsed")
    tagged.malformed(parsed).select("partition", "offset", "value", "reason").write.parquet(f"{run}/quarantine")
    return tagged.well_formed(parsed).select(
        "partition", "offset", "ts", "name", "payload", "tag")


def tagged_record_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Malformed contact records with why: ``partition, offset, value, reason``."""
    return tagged.malformed(parsed_contacts(spark, tables)).select("partition", "offset", "value", "reason")


def tagged_record_route(spark: SparkSession, tables: str) -> DataFrame:
    """Address and phone records: ``batch_start, partition, offset, name, payload, route``."""
    return tagged.route(parsed_contacts(spark, tables)).select(
        "batch_start", "partition", "offset", "name", "payload", "route")


def tagged_record_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Count of contact records per outcome: ``reason, count``."""
    return tagged.reason_counts(parsed_contacts(spark, tables))


def contact_batch_join(spark: SparkSession, tables: str) -> DataFrame:
    """Address x phone pairs of a name within a 2-second batch: ``batch_start, name, address, phone``."""
    routed = tagged.route(parsed_contacts(spark, tables)).select("batch_start", "name", "payload", "tag")
    return joins.same_batch_join(routed, "batch_start", "name")


def keyed_record_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of routed records per name, for each batch in which the name has one."""
    routed = tagged.route(parsed_contacts(spark, tables))
    per_batch = routed.groupBy("batch_start", "name").agg(F.count(F.lit(1)).alias("count"))
    return words.running_totals(per_batch, "name", "batch_start", chunk=hour_of("batch_start")).select(
        "batch_start", "name", "count")


def batch_range(spark: SparkSession, tables: str) -> tuple[int, int]:
    """First batch start and the end of the last batch of the log, in microseconds.

    Only the timestamp column is read. An empty log gives an empty range.
    """
    row = message_log(spark, tables).agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    row = row.select(F.unix_micros("lo").alias("lo"), F.unix_micros("hi").alias("hi")).first()
    step = BATCH_SECONDS * MICROS_PER_SECOND
    if row["lo"] is None:
        return 0, 0
    return (row["lo"] // step) * step, (row["hi"] // step + 1) * step


def message_retries_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Each message once, at its lowest offset, with the number of times the producer sent it.

    Copies are equal in topic, partition, key, value and timestamp; a null key or value equals another null.
    """
    same = ["topic", "partition", "timestamp", "key", "value"]
    sent = message_log(spark, tables).groupBy(*same).agg(F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies"))
    return sent.select("topic", "partition", "offset", "timestamp", "key", "value", "copies")


def contact_unmatched_records(spark: SparkSession, tables: str) -> DataFrame:
    """Address and phone records without a partner in their batch, and whether the name has one ``elsewhere``.

    Which kinds a name has is summed up first, per batch and in all, so a frequent name joins with one row.
    """
    records = tagged.route(parsed_contacts(spark, tables)).select("partition", "offset", "batch_start", "name", "tag", "payload")
    kinds = [F.max(F.col("tag") == tag).alias(f"has_{tag}") for tag in (0, 1)]
    in_batch = records.groupBy("batch_start", "name").agg(*kinds)
    alone = in_batch.where("not (has_0 and has_1)").select("batch_start", "name")
    in_all = in_batch.groupBy("name").agg((F.max("has_0") & F.max("has_1")).alias("elsewhere"))
    return records.join(alone.join(in_all, "name"), ["batch_start", "name"]).select(
        "partition", "offset", "batch_start", "name", "tag", "payload", "elsewhere")


def word_count_from(spark: SparkSession, tables: str, start: str) -> DataFrame:
    """Word counts per batch of what a job reads that starts at the instant ``start``, given in UTC.

    As a log source does, it reads each partition from the first offset with a time at or after ``start``; later offsets
    count whatever their time.
    """
    log = messages.topic(message_log(spark, tables), messages.TEXT_TOPIC)
    first = log.where(F.col("timestamp") >= F.timestamp_micros(F.lit(start_micros(start)))).groupBy("partition").agg(
        F.min("offset").alias("first_offset"))
    read = log.join(first, "partition").where("offset >= first_offset")
    return words.count_words(messages.lines(read, BATCH_SECONDS).select("batch_start", "line"), by=["batch_start"])


def start_micros(start: str) -> int:
    """Microseconds from the epoch to an ISO instant; UTC if it names no zone."""
    at = datetime.fromisoformat(start)
    at = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
    return round(at.timestamp() * MICROS_PER_SECOND)


def topic_word_count_from_start(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts per batch of the text topic, read from 3 March 2024 on."""
    return word_count_from(spark, tables, "2024-03-03T00:00:00")
