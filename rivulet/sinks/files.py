"""Word counts as files: per-batch folders of text or Parquet, and the folders of micro-batches.

Per-batch folders are named ``batch_ms=<epoch milliseconds of the batch start>`` and published as :mod:`rivulet.sinks.published`
says: a retried or backfilled batch replaces its own counts and leaves other batches untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import count_line, count_line_count, count_line_word
from rivulet.sinks.published import BATCH_FOLDER, publish, read_published, valid_files


def _batch_ms(batch: str) -> F.Column:
    return F.expr(f"unix_micros({batch}) div 1000").alias(BATCH_FOLDER)


def _batch_start() -> F.Column:
    return F.timestamp_micros(F.col(BATCH_FOLDER) * 1000).alias("batch_start")


def write_count_folders(counts: DataFrame, root: str, part: int = 0, replaced_us: tuple[int, int] | None = None) -> None:
    """Write ``batch_start, word, count`` rows as Parquet, one folder per batch.

    A stream gives its micro-batch as ``part``. Stored batches of the range ``replaced_us`` that have no counts any more are dropped.
    """
    replaced_ms = (replaced_us[0] // 1000, replaced_us[1] // 1000) if replaced_us else None
    publish(counts.select("batch_start", "word", "count", _batch_ms("batch_start")), root, part=part, replaced_ms=replaced_ms)


def read_count_folders(spark: SparkSession, root: str, from_us: int | None = None,
                       to_us: int | None = None) -> DataFrame:
    """Read Parquet count folders back as ``batch_start, word, count``.

    With a ``[from_us, to_us)`` range only the files of batches starting in it are read. A batch
    that several micro-batches of a stream had rows for has its words several times.
    """
    files = valid_files(spark, root)
    if from_us is not None:
        files = files.where(F.col(BATCH_FOLDER) >= from_us // 1000)
    if to_us is not None:
        files = files.where(F.col(BATCH_FOLDER) < to_us // 1000)
    return read_published(files, root, "word string, count long").select(_batch_start(), "word", "count")


def write_count_text(counts: DataFrame, root: str, part: int = 0) -> None:
    """Write ``(word,count)`` lines, one text folder per batch; a stream gives its micro-batch as ``part``."""
    publish(counts.select(count_line("word", "count").alias("value"), _batch_ms("batch_start")), root, text=True, part=part)


def read_count_text(spark: SparkSession, root: str) -> DataFrame:
    """Read text count folders back as ``batch_start, word, count``.

    Lines are split only at LF (words may hold a carriage return) and each
    line at its last comma, since words may hold commas and parentheses. A
    word holding a line feed cannot round-trip through this format; the
    typed folders keep every word exactly.
    """
    return text_rows(spark, root).select(
        "batch_start", count_line_word("text").alias("word"), count_line_count("text").alias("count"))


def text_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored text lines with their batch: ``batch_start, text``."""
    return read_published(valid_files(spark, root), root, "text string", text=True).select(_batch_start(), "text")


def write_epoch_folder(df: DataFrame, root: str, epoch: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's result to ``root/epoch=<id>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if fmt == "text":
        writer = writer.option("lineSep", "\n")
    writer.format(fmt).save(f"{root}/epoch={int(epoch)}")
