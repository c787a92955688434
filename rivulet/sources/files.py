"""Landing folders of text files.

A folder is read with Spark's ``binaryFile`` source, one row per file:
``path, modificationTime, length, content``. A stored inventory of file
versions with the same columns is handled the same way, so a backfill over
the stored versions and a live file stream share every transform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import decode_utf8, file_lines, file_text
from rivulet.sources.tables import MAX_FILE_AGE

FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

#: Lines of files, as :func:`lines` gives them.
LINE_SCHEMA = "path string, modification_time timestamp, line_no long, line string"

# A file whose name starts with "_" or "." is in flight or a side file.
_HIDDEN_NAME = r"(\A|/)[_.][^/]*\z"


def read_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every file in ``folder`` as a row; Spark itself skips ``_`` and ``.`` names."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def stream_folder(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    modified_after_us: int | None = None,
) -> DataFrame:
    """New files of ``folder`` as a stream, files already present included.

    The file source remembers the paths it has read, so a rewrite of a path
    already read is not read again, and a restart from the checkpoint neither
    rereads nor misses a file. ``modified_after_us`` keeps only files modified
    after that instant (microseconds since the epoch), as when a stream should
    ignore what was in the folder before it started. Writers should make a
    file appear whole (write it elsewhere or under a ``_``/``.`` name, then
    move or rename it in), or a stream may read it half written.
    """
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = reader.load(folder)
    if modified_after_us is not None:
        files = files.where(F.col("modificationTime") > F.timestamp_micros(F.lit(modified_after_us)))
    return files


def _text_lines(reader, folder: str) -> DataFrame:
    return reader.format("text").load(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        decode_utf8("value").alias("line"),
    )


def read_folder_lines(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every line of the folder's files as ``path, modification_time, line``, without line numbers.

    Spark's text source splits large files across tasks, so a multi-gigabyte
    file is read in parallel; it splits lines at LF, CR LF or CR, drops a
    leading byte-order mark and adds no line after a final break. Use
    :func:`lines` where line numbers are needed (each file is then one row,
    up to 2 GB).
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _text_lines(reader, folder)


def stream_folder_lines(spark: SparkSession, folder: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None,
                        modified_after_us: int | None = None) -> DataFrame:
    """Lines of new files in ``folder`` as a stream: ``path, modification_time, line``.

    Like :func:`stream_folder`, each path is read once and the list of files
    read is kept in the checkpoint; large files are split across tasks.
    ``modified_after_us`` keeps only files modified after that instant.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = _text_lines(reader, folder)
    if modified_after_us is not None:
        lines = lines.where(F.col("modification_time") > F.timestamp_micros(F.lit(modified_after_us)))
    return lines


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """A stored inventory of file versions with the folder's columns."""
    return spark.read.schema(FILE_SCHEMA).parquet(path)


def visible(files: DataFrame) -> DataFrame:
    """Drop in-flight and side files, whose names start with ``_`` or ``.``."""
    return files.where(~F.col("path").rlike(_HIDDEN_NAME))


def first_versions(files: DataFrame) -> DataFrame:
    """Keep only the earliest version of each path, as a file stream reads it.

    The earliest modification time per path is found on the narrow
    ``(path, modificationTime)`` projection and joined back with a left semi
    join, so file contents never move through an aggregation; adaptive query
    execution broadcasts the small side when its measured size allows.
    """
    earliest = files.groupBy("path").agg(F.min("modificationTime").alias("modificationTime"))
    return files.join(earliest, ["path", "modificationTime"], "left_semi")


def lines(files: DataFrame) -> DataFrame:
    """One row per line: ``path, modification_time, line_no, line``.

    Content is decoded as UTF-8 (invalid bytes as U+FFFD, a leading byte-order
    mark dropped) and split at LF, CR LF or CR; ``line_no`` counts from 1.
    """
    return files.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        F.posexplode(file_lines(file_text("content"))).alias("pos", "line"),
    ).select(
        "path",
        "modification_time",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def landing_lines(files: DataFrame) -> DataFrame:
    """Lines of the visible files, each path read once at its earliest version."""
    return lines(first_versions(visible(files)))
