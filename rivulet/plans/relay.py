"""Jobs over messages stored by a relay, which notes when it received each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8
from rivulet.functions.timing import bucket_start, interval
from rivulet.plans.feed import hour_of
from rivulet.plans.materialize import stored
from rivulet.session import run_folder
from rivulet.sources import messages
from rivulet.sources.tables import MAX_FILE_AGE, arrivals, read_table
from rivulet.streaming.matches import match_contacts, matches
from rivulet.streaming.runner import run_available

RELAY_TABLE = "relayed_messages"
BATCH_SECONDS = 2
WINDOW_SECONDS = 30
SLIDE_SECONDS = 10
ALLOWED_DELAY_SECONDS = 600


def watermarks(received: DataFrame, delay_seconds: int) -> DataFrame:
    """The watermark that each batch of receive time starts with: ``batch_start, watermark``.

    It is the latest creation time in all earlier batches, less the allowed delay; null for the first batch. The running
    maximum is taken within each hour and over the hours, so no task sees all batches.
    """
    batches = received.groupBy(bucket_start("received", BATCH_SECONDS).alias("batch_start")).agg(
        F.max("timestamp").alias("latest")).withColumn("hour", hour_of("batch_start"))
    earlier = (Window.unboundedPreceding, -1)
    hours = batches.groupBy("hour").agg(F.max("latest").alias("latest")).select(
        "hour", F.max("latest").over(Window.orderBy("hour").rowsBetween(*earlier)).alias("before"))
    in_hour = F.max("latest").over(Window.partitionBy("hour").orderBy("batch_start").rowsBetween(*earlier))
    latest = batches.select("hour", "batch_start", in_hour.alias("latest")).join(hours, "hour")
    return latest.select("batch_start", (F.greatest("latest", "before") - F.expr(f"interval {interval(delay_seconds)}")).alias("watermark"))


def late_lines(received: DataFrame, delay_seconds: int = ALLOWED_DELAY_SECONDS) -> DataFrame:
    """The messages that came after all their windows had closed: ``receipt, received, timestamp, watermark, line``.

    A live count over 30-second windows that slide by 10 seconds drops them without a word. A window is closed once
    its end is at or behind the watermark.
    """
    last_end = bucket_start("timestamp", SLIDE_SECONDS) + F.expr(f"interval {interval(WINDOW_SECONDS)}")
    rows = received.withColumn("batch_start", bucket_start("received", BATCH_SECONDS))
    late = rows.join(watermarks(received, delay_seconds), "batch_start").where(last_end <= F.col("watermark"))
    return late.select("receipt", "received", "timestamp", "watermark", decode_utf8("value").alias("line"))


def late_line_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Sets the relay's late text lines aside in a stored table, and returns it."""
    received = messages.topic(read_table(spark, tables, RELAY_TABLE), messages.TEXT_TOPIC)
    return stored(spark, late_lines(received), "late_lines")


def contact_match_live(spark: SparkSession, tables: str, stops: int = 3) -> DataFrame:
    """Matches the relay's contact records as they were received; the job is stopped and resumed between ``stops`` lots.

    Every record has the watermark that a job with 2-second micro-batches had when the relay received it.
    """
    run = run_folder(spark, "contact_match_live")
    received = messages.topic(read_table(spark, tables, RELAY_TABLE), messages.CONTACT_TOPIC)
    marked = received.withColumn("batch_start", bucket_start("received", BATCH_SECONDS)).join(
        watermarks(received, ALLOWED_DELAY_SECONDS), "batch_start").select("received", "timestamp", "value", "watermark")
    for lot in arrivals(stored(spark, marked, "relayed_contacts"), "received", stops):
        lot.write.mode("append").parquet(f"{run}/received")
        stream = spark.readStream.schema(marked.schema).option("maxFileAge", MAX_FILE_AGE).parquet(f"{run}/received")
        run_available(match_contacts(stream, run, watermark="watermark"), f"{run}/checkpoint")
    return matches(spark, run, ended=True)
