"""Text sockets: one row per received line with its receive time.

The socket source cannot replay, so it suits previews and demos; stored
copies of received lines (``value, timestamp``) replay through a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sources.tables import MAX_FILE_AGE

SOCKET_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def socket_source_options(host: str, port: int) -> dict[str, str]:
    """Options for ``readStream.format("socket")`` with receive times."""
    return {"host": host, "port": str(int(port)), "includeTimestamp": "true"}


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Live lines from a text socket, as ``value, timestamp``."""
    return spark.readStream.format("socket").options(**socket_source_options(host, port)).load()


def read_received(spark: SparkSession, path: str) -> DataFrame:
    """Stored received lines."""
    return spark.read.schema(SOCKET_SCHEMA).parquet(path)


def stream_received(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """Replay stored received lines as a stream."""
    reader = spark.readStream.schema(SOCKET_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def lines(received: DataFrame) -> DataFrame:
    """Received rows as ``ts, line``."""
    return received.select(F.col("timestamp").alias("ts"), F.col("value").alias("line"))
