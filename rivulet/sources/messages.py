"""The message log: Kafka topics, or a stored copy of their records.

Rows have the Kafka source's shape (``key``/``value`` as bytes plus topic,
partition, offset and creation time), so the same transforms run on a live
``readStream.format("kafka")`` and on a stored table of the same records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import decode_utf8
from rivulet.functions.timing import bucket_start
from rivulet.sources.tables import MAX_FILE_AGE

# Topics of the message log: one line of prose per message, and tagged contact records.
TEXT_TOPIC = "text-lines"
CONTACT_TOPIC = "contact-records"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Consumer settings a streaming query must not carry: offsets live in the query
# checkpoint and columns are cast instead of deserialized (Spark refuses these),
# and a fixed group id would make concurrent queries share offsets (use
# group_id_prefix instead).
_REJECTED_KAFKA_OPTIONS = (
    "kafka.key.deserializer",
    "kafka.value.deserializer",
    "kafka.key.serializer",
    "kafka.value.serializer",
    "kafka.enable.auto.commit",
    "kafka.auto.offset.reset",
    "kafka.group.id",
)


def kafka_source_options(
    bootstrap_servers: str,
    topics: str | list[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    group_id_prefix: str | None = None,
    **extra: str,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` subscribing to ``topics``.

    ``starting_offsets`` applies only when the query has no checkpoint yet;
    afterwards the checkpoint decides where reading resumes.
    """
    if isinstance(topics, (list, tuple)):
        topics = ",".join(topics)
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if group_id_prefix is not None:
        opts["groupIdPrefix"] = group_id_prefix
    for k, v in extra.items():
        if k in _REJECTED_KAFKA_OPTIONS:
            raise ValueError(f"option {k!r} is managed by the stream checkpoint; drop it")
        opts[k] = str(v)
    return opts


def kafka_stream(spark: SparkSession, **options: str) -> DataFrame:
    """A live message stream; see :func:`kafka_source_options` for the options."""
    return spark.readStream.format("kafka").options(**kafka_source_options(**options)).load()


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A stored message log (Parquet files of Kafka-shaped rows)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_log(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay a stored message log folder as a stream, file by file in arrival order."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def topic(messages: DataFrame, name: str | None) -> DataFrame:
    """Records of one topic, or all with None; on a stored log the filter reaches the Parquet scan."""
    return messages if name is None else messages.where(F.col("topic") == name)


def lines(messages: DataFrame, batch_seconds: int | None = None, name: str | None = TEXT_TOPIC) -> DataFrame:
    """Records of the text topic ``name`` (None: of all topics read) as ``partition, offset, ts, line`` (+ ``batch_start``).

    ``line`` is the value decoded as UTF-8, invalid bytes replaced, nothing
    trimmed; null values stay null. With ``batch_seconds`` each row also gets
    the start of the epoch-aligned batch holding its creation time.
    """
    cols = [
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("ts"),
        decode_utf8("value").alias("line"),
    ]
    if batch_seconds:
        cols.insert(0, bucket_start("timestamp", batch_seconds).alias("batch_start"))
    return topic(messages, name).select(*cols)


def contact_values(messages: DataFrame, batch_seconds: int | None = None,
                   name: str | None = CONTACT_TOPIC) -> DataFrame:
    """Records of the contact topic ``name`` (None: of all topics read) as ``partition, offset, ts, value`` (decoded) (+ ``batch_start``)."""
    cols = [
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("ts"),
        decode_utf8("value").alias("value"),
    ]
    if batch_seconds:
        cols.insert(0, bucket_start("timestamp", batch_seconds).alias("batch_start"))
    return topic(messages, name).select(*cols)
