"""Per-batch word count exports of the text-lines topic, and their backfill.

Each 2-second batch gets its own folder; writing replaces exactly the batches
written, all at once, so a retry or a backfill adds no duplicates and leaves
other batches untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import words
from rivulet.plans import feed
from rivulet.session import run_folder
from rivulet.sinks import files as file_sinks
from rivulet.sources import messages


def counts_between(spark: SparkSession, tables: str, from_us: int, to_us: int) -> DataFrame:
    """Per-batch word counts of batches starting in ``[from_us, to_us)``.

    Both bounds are multiples of the batch length, so filtering on the
    creation time selects whole batches; the filter reaches the Parquet scan.
    """
    log = feed.message_log(spark, tables).where(
        (F.col("timestamp") >= F.timestamp_micros(F.lit(from_us)))
        & (F.col("timestamp") < F.timestamp_micros(F.lit(to_us))))
    lines = messages.lines(log, feed.BATCH_SECONDS).select("batch_start", "line")
    return words.count_words(lines, by=["batch_start"])


def backfill_counts(spark: SparkSession, tables: str, root: str, from_us: int, to_us: int) -> DataFrame:
    """Recompute batches in ``[from_us, to_us)`` and replace their folders under ``root``.

    A stored batch that no longer has any word is dropped.
    Returns the stored counts of those batches.
    """
    step = feed.BATCH_SECONDS * 1_000_000
    if from_us % step or to_us % step:
        raise ValueError("from and to must be multiples of the batch length")
    counts = counts_between(spark, tables, from_us, to_us)
    file_sinks.write_count_folders(counts, root, replaced_us=(from_us, to_us))
    return file_sinks.read_count_folders(spark, root, from_us, to_us)


def batch_count_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill every batch of the log, from its first to its last, into a fresh count store."""
    from_us, to_us = feed.batch_range(spark, tables)
    return backfill_counts(spark, tables, run_folder(spark, "batch_count_backfill"), from_us, to_us)


def count_parquet_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write per-batch counts as Parquet folders and read them back."""
    root = run_folder(spark, "count_parquet_export")
    file_sinks.write_count_folders(feed.topic_word_count(spark, tables), root)
    return file_sinks.read_count_folders(spark, root)


def export_text(spark: SparkSession, tables: str) -> str:
    root = run_folder(spark, "count_text_export")
    file_sinks.write_count_text(feed.topic_word_count(spark, tables), root)
    return root


def count_text_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write per-batch ``(word,count)`` text folders and return their lines: ``batch_start, text``."""
    return file_sinks.text_rows(spark, export_text(spark, tables))


def count_text_readback(spark: SparkSession, tables: str) -> DataFrame:
    """Export per-batch counts as text, then parse the lines back: ``batch_start, word, count``."""
    return file_sinks.read_count_text(spark, export_text(spark, tables))
