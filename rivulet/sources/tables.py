"""Stored tables in a folder, one Parquet file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


#: A file stream skips files that are older than this against the newest one it has seen. Spark's own
#: limit is a week, after which a late upload would be lost without an error.
MAX_FILE_AGE = "36500d"


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system (one status call)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(conf).getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a stored table as a file stream, file by file in modification order.

    A table stored as a folder of files is streamed as that folder; a table
    stored as a single file is streamed from its parent folder, filtered to
    that file's name (a file stream reads folders, not single files).
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def arrivals(df: DataFrame, time: str, parts: int) -> list[DataFrame]:
    """The rows in about ``parts`` ranges of ``time``, earliest first, each with a similar number of rows.

    Rows of the same time stay together. ``time`` is never null.
    """
    shares = [part / parts for part in range(1, parts)]
    cuts = df.agg(F.percentile_approx(F.unix_micros(time), shares)).first()[0] or []
    cuts = [F.timestamp_micros(F.lit(cut)) for cut in sorted(set(cuts))]
    return [df.where((F.col(time) > low if low is not None else F.lit(True)) & (F.col(time) <= high if high is not None else F.lit(True)))
            for low, high in zip([None, *cuts], [*cuts, None], strict=True)]
