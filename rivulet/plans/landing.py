"""Jobs over a landing folder of text files, as batch queries over its stored versions.

Only visible files count (names not starting with ``_`` or ``.``) and each
path is read once, at its earliest version, as a file stream reads a folder.
A line's time is its file's modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.timing import bucket_start
from rivulet.operators import words
from rivulet.sources import files
from rivulet.sources.tables import table_path

BATCH_SECONDS = 2
WINDOW_SECONDS = 30
SLIDE_SECONDS = 10
FILES_TABLE = "inbox_files"


def inventory(spark: SparkSession, tables: str) -> DataFrame:
    return files.read_inventory(spark, table_path(tables, FILES_TABLE))


def file_lines_read(spark: SparkSession, tables: str) -> DataFrame:
    """One row per line of each file: ``path, modification_time, line_no, line``."""
    return files.landing_lines(inventory(spark, tables))


def lines_modified_after(spark: SparkSession, tables: str, start_us: int) -> DataFrame:
    """Lines of files first written after ``start_us`` (microseconds since the epoch).

    Versions up to the start instant are ignored, as a stream that skips the
    files already in the folder; among later versions each path is read once.
    """
    newer = inventory(spark, tables).where(F.col("modificationTime") > F.timestamp_micros(F.lit(start_us)))
    return files.landing_lines(newer)


def midpoint_us(spark: SparkSession, tables: str) -> int:
    """The instant halfway through the folder's modification times; the epoch if it has no files."""
    span = inventory(spark, tables).agg(F.min("modificationTime").alias("lo"), F.max("modificationTime").alias("hi"))
    row = span.select(F.unix_micros("lo").alias("lo"), F.unix_micros("hi").alias("hi")).first()
    return (row["lo"] + row["hi"]) // 2 if row["lo"] is not None else 0


def file_lines_read_new_only(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of files modified after the middle of the folder's time span."""
    return lines_modified_after(spark, tables, midpoint_us(spark, tables))


def file_batch_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts per 2-second batch of file modification time."""
    lines = file_lines_read(spark, tables).select(
        bucket_start("modification_time", BATCH_SECONDS).alias("batch_start"), "line")
    return words.count_words(lines, by=["batch_start"])


def file_running_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Total of every word over all lines read: ``word, count``."""
    return words.count_words(file_lines_read(spark, tables).select("line"))


def file_sliding_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts over 30-second windows sliding by 10 seconds, by file modification time."""
    lines = file_lines_read(spark, tables).select(F.col("modification_time").alias("ts"), "line")
    return words.sliding_word_counts(lines, "ts", WINDOW_SECONDS, SLIDE_SECONDS)
