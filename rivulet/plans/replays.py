"""Streaming jobs replayed over stored tables.

Each function streams a stored table through the same streaming job that
runs on a live source, with a fresh checkpoint under the shared folder,
processes everything available, and returns what the job's sinks stored.
Runs that show recovery start the query a second time on the same
checkpoint: it resumes after the last committed micro-batch, so nothing is
read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from rivulet.operators import words
from rivulet.plans import feed
from rivulet.session import run_folder
from rivulet.sinks import files as file_sinks
from rivulet.sinks import tables as keyed
from rivulet.sources import files, messages, socket
from rivulet.sources.tables import MAX_FILE_AGE, arrivals, read_table, stream_table, table_path
from rivulet.streaming import jobs
from rivulet.streaming.recovery import restore_totals
from rivulet.streaming.runner import run_available
from rivulet.streaming.timings import read_timings, timed

LOG_TABLE = "feed_messages"
SOCKET_TABLE = "socket_lines"
FILES_TABLE = "inbox_files"

COUNT_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])


def _log_stream(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, tables, LOG_TABLE, messages.MESSAGE_SCHEMA, max_files_per_trigger)


def _received_stream(spark: SparkSession, tables: str) -> DataFrame:
    return stream_table(spark, tables, SOCKET_TABLE, socket.SOCKET_SCHEMA)


def _run_twice(writer_factory, checkpoint: str) -> None:
    """Run to completion, then restart on the same checkpoint (which finds nothing new)."""
    run_available(writer_factory(), checkpoint)
    run_available(writer_factory(), checkpoint)


def _stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """The word counts per batch that a job's micro-batches stored, summed up if there are several micro-batches.

    One micro-batch stores each word of a batch once, so its counts are read as they are.
    """
    stored = jobs.read_epochs(spark, root, COUNT_SCHEMA)
    if stored.select("epoch").distinct().count() <= 1:
        return stored.drop("epoch")
    return stored.groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count"))


def topic_word_count(spark: SparkSession, tables: str, preview: bool = True,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-batch word counts of the text-lines topic from its stream, previewed per batch.

    Each micro-batch stores its own counts; a batch whose records arrive in
    several micro-batches is summed on read, so late records still count.
    """
    run = run_folder(spark, "topic_word_count")
    lines = messages.lines(_log_stream(spark, tables, max_files_per_trigger)).select("ts", "line")
    run_available(jobs.batch_word_counts(lines, f"{run}/out", preview=preview), f"{run}/checkpoint")
    return _stored_counts(spark, f"{run}/out")


def topic_lines_read(spark: SparkSession, tables: str) -> DataFrame:
    """Text-lines records as typed rows, read as a stream into the exactly-once file sink.

    Without a checkpoint the stream starts from the earliest records; the
    file sink's commit log makes the stored rows exactly those of committed
    micro-batches.
    """
    run = run_folder(spark, "topic_lines_read")
    lines = messages.lines(_log_stream(spark, tables))
    run_available(lines.writeStream.format("parquet").option("path", f"{run}/out"), f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").select("partition", "offset", "ts", "line")


def socket_word_count(spark: SparkSession, tables: str, preview: bool = True) -> DataFrame:
    """Per-batch word counts of received lines, replayed as a line stream and previewed per batch."""
    run = run_folder(spark, "socket_word_count")
    lines = socket.lines(_received_stream(spark, tables))
    run_available(jobs.batch_word_counts(lines, f"{run}/out", preview=preview), f"{run}/checkpoint")
    return _stored_counts(spark, f"{run}/out")


def topic_running_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Running totals of the text-lines topic, checkpointed; stopped and resumed once."""
    run = run_folder(spark, "topic_running_word_count")
    lines = messages.lines(_log_stream(spark, tables)).select("line")
    _run_twice(lambda: jobs.running_word_counts(lines, f"{run}/totals"), f"{run}/checkpoint")
    return keyed.read_keyed(spark, f"{run}/totals", "word").select("word", "count")


def running_word_count_history(spark: SparkSession, tables: str, lateness: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Each batch's words with their running totals, from per-batch counts kept in stream state.

    The stream upserts each (batch, word) count into a stored table as it
    changes; the running totals are then summed over that table in batch
    order, so late records still land in their own batch. A replay of stored
    records counts every one of them; ``lateness`` (a watermark delay) bounds
    the state of a long-running stream at the cost of ignoring records later
    than that.
    """
    run = run_folder(spark, "running_word_count_history")
    lines = messages.lines(_log_stream(spark, tables, max_files_per_trigger)).select("ts", "line")
    run_available(jobs.batch_counts_upserted(lines, f"{run}/per_batch", lateness), f"{run}/checkpoint")
    per_batch = keyed.read_keyed(spark, f"{run}/per_batch", ["batch_start", "word"]).select("batch_start", "word", "count")
    return words.running_totals(per_batch, "word", "batch_start", chunk=feed.hour_of("batch_start"),
                                materialize=False).select("batch_start", "word", "count")


def socket_running_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Running totals of received lines, emitted in full per batch; stopped and resumed once."""
    run = run_folder(spark, "socket_running_word_count")
    received = _received_stream(spark, tables)
    lines = socket.lines(received).select("line")
    _run_twice(lambda: jobs.running_word_counts(lines, f"{run}/totals"), f"{run}/checkpoint")
    return keyed.read_keyed(spark, f"{run}/totals", "word").select("word", "count")


def running_count_table_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Changed running totals upserted per micro-batch into a table keyed by word."""
    run = run_folder(spark, "running_count_table_merge")
    lines = messages.lines(_log_stream(spark, tables)).select("ts", "line")
    _run_twice(lambda: jobs.running_totals_with_last_batch(lines, f"{run}/table"), f"{run}/checkpoint")
    return keyed.read_keyed(spark, f"{run}/table", "word").select("word", "count", "last_batch")


def keyed_state_record_count(spark: SparkSession, tables: str, lateness: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running routed-record count per name from custom keyed state, upserted per (batch, name)."""
    run = run_folder(spark, "keyed_state_record_count")
    values = messages.contact_values(_log_stream(spark, tables, max_files_per_trigger))
    run_available(jobs.keyed_record_counts(values, f"{run}/table", lateness), f"{run}/checkpoint")
    return keyed.read_keyed(spark, f"{run}/table", ["batch_start", "name"]).select("batch_start", "name", "count")


def topic_contact_join(spark: SparkSession, tables: str, print_lines: bool = True) -> DataFrame:
    """Contact lines of same-batch address/phone pairs from the contact topic's stream."""
    run = run_folder(spark, "topic_contact_join")
    values = messages.contact_values(_log_stream(spark, tables))
    run_available(jobs.contact_join(values, f"{run}/out", f"{run}/quarantine", print_lines),
                  f"{run}/checkpoint")
    schema = T.StructType([T.StructField("batch_start", T.TimestampType()),
                           T.StructField("line", T.StringType())])
    return jobs.read_epochs(spark, f"{run}/out", schema).select("batch_start", "line")


def contact_event_time_join(spark: SparkSession, tables: str, watermark: str = "30 seconds") -> DataFrame:
    """Addresses and phones of a name joined within one 2-second event-time window."""
    run = run_folder(spark, "contact_event_time_join")
    values = messages.contact_values(_log_stream(spark, tables))
    run_available(jobs.event_time_contact_join(values, f"{run}/out", watermark), f"{run}/checkpoint")
    schema = T.StructType([T.StructField("batch_start", T.TimestampType()),
                           T.StructField("name", T.StringType()),
                           T.StructField("address", T.StringType()),
                           T.StructField("phone", T.StringType())])
    return jobs.read_epochs(spark, f"{run}/out", schema).select("batch_start", "name", "address", "phone")


WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])


def _latest_epoch(df: DataFrame) -> DataFrame:
    last = df.agg(F.max("epoch").alias("epoch"))
    return df.join(F.broadcast(last), "epoch", "left_semi")


def sliding_word_count_watermarked(spark: SparkSession, tables: str, watermark: str = "30 seconds") -> DataFrame:
    """Sliding 30/10-second counts in append mode: each window once, after the watermark passes it."""
    run = run_folder(spark, "sliding_word_count_watermarked")
    lines = messages.lines(_log_stream(spark, tables)).select("ts", "line")
    run_available(jobs.sliding_word_counts(lines, f"{run}/out", watermark=watermark, mode="append", dump=False),
                  f"{run}/checkpoint")
    return jobs.read_epochs(spark, f"{run}/out", WINDOW_SCHEMA).drop("epoch")


def socket_sliding_word_count(spark: SparkSession, tables: str, dump: bool = True) -> DataFrame:
    """Sliding 30/10-second counts of received lines; every result printed between banners."""
    run = run_folder(spark, "socket_sliding_word_count")
    received = _received_stream(spark, tables)
    lines = socket.lines(received).select("ts", "line")
    run_available(jobs.sliding_word_counts(lines, f"{run}/out", mode="complete", dump=dump), f"{run}/checkpoint")
    return _latest_epoch(jobs.read_epochs(spark, f"{run}/out", WINDOW_SCHEMA)).drop("epoch")


def file_lines_read(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of the folder's files, present ones first and then arrivals, each path read once."""
    return _file_lines(spark, tables, run_folder(spark, "file_lines_read"))


def _file_lines(spark: SparkSession, tables: str, run: str) -> DataFrame:
    rows = stream_table(spark, tables, FILES_TABLE, files.FILE_SCHEMA)
    run_available(jobs.stored_file_lines(rows, f"{run}/lines"), f"{run}/lines-checkpoint")
    return spark.read.schema(files.LINE_SCHEMA).parquet(f"{run}/lines").drop("epoch")


def file_running_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Word totals over the folder's files; totals and files read are checkpointed, and the run resumes once."""
    run = run_folder(spark, "file_running_word_count")
    _file_lines(spark, tables, run)
    _run_twice(lambda: _line_totals(spark, run), f"{run}/checkpoint")
    return keyed.read_keyed(spark, f"{run}/totals", "word").select("word", "count")


def _line_totals(spark: SparkSession, run: str) -> DataStreamWriter:
    """Running totals of the words in the lines that :func:`_file_lines` stored for this run."""
    lines = spark.readStream.schema(files.LINE_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(f"{run}/lines")
    return jobs.running_word_counts(lines.select("line"), f"{run}/totals")


def file_running_word_count_stream(spark: SparkSession, tables: str, stops: int = 4) -> DataFrame:
    """Word totals of a landing folder that fills while the job is stopped and resumed.

    The files land in order of their modification time, in ``stops`` lots. For each lot the job resumes from its
    checkpoint, reads the paths it has not read before, emits all totals, and stops.
    """
    run = run_folder(spark, "file_running_word_count_stream")
    for landed in arrivals(read_table(spark, tables, FILES_TABLE), "modificationTime", stops):
        landed.write.mode("append").parquet(table_path(run, FILES_TABLE))
        _file_lines(spark, run, run)
        run_available(_line_totals(spark, run), f"{run}/checkpoint")
    return keyed.read_keyed(spark, f"{run}/totals", "word").select("word", "count")


def file_word_count_saved(spark: SparkSession, tables: str, preview: bool = True) -> DataFrame:
    """Per-batch word counts of arriving files: printed, saved as text and as typed files."""
    run = run_folder(spark, "file_word_count_saved")
    rows = stream_table(spark, tables, FILES_TABLE, files.FILE_SCHEMA)
    run_available(jobs.saved_file_counts(rows, f"{run}/text", f"{run}/typed", preview=preview),
                  f"{run}/checkpoint")
    stored = file_sinks.read_count_folders(spark, f"{run}/typed")
    return stored.groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count"))


RELAY_SCHEMA = "receipt long, received timestamp, key binary, value binary, topic string, timestamp timestamp"


def contact_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Each name's current address and phone, merged into a stored table as records arrive; resumed once."""
    run = run_folder(spark, "contact_directory")
    values = messages.contact_values(_log_stream(spark, tables))
    _run_twice(lambda: jobs.contact_book(values, f"{run}/book"), f"{run}/checkpoint")
    return keyed.read_keyed(spark, f"{run}/book", "name").select("name", "address", "phone", "updated")


def topic_word_count_late_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts per batch of creation time from a relay, and how many tokens came in a later batch."""
    run = run_folder(spark, "topic_word_count_late_rows")
    relayed = stream_table(spark, tables, "relayed_messages", T.StructType.fromDDL(RELAY_SCHEMA))
    run_available(jobs.counts_with_late_rows(messages.topic(relayed, messages.TEXT_TOPIC), f"{run}/out"), f"{run}/checkpoint")
    stored = spark.read.parquet(f"{run}/out")
    return stored.groupBy("batch_start", "word").agg(F.sum("count").alias("count"), F.sum("late_count").alias("late_count"))


def running_totals_restored(spark: SparkSession, tables: str) -> DataFrame:
    """Running word totals of the text topic, rebuilt from the checkpoint of the job after its table was lost."""
    run = run_folder(spark, "running_totals_restored")
    lines = messages.lines(_log_stream(spark, tables)).select("line")
    run_available(jobs.running_word_counts(lines, f"{run}/lost", mode="update", preview=False), f"{run}/checkpoint")
    restore_totals(spark, f"{run}/checkpoint", f"{run}/restored")
    return keyed.read_keyed(spark, f"{run}/restored", "word").select("word", "count")


def micro_batch_timings(spark: SparkSession, tables: str, lots: int = 5) -> DataFrame:
    """Start, duration, rate and state size of each micro-batch of the running word count, over a log that comes in ``lots``."""
    run = run_folder(spark, "micro_batch_timings")
    with timed(spark, f"{run}/timings"):
        for lot in arrivals(read_table(spark, tables, LOG_TABLE), "timestamp", lots):
            lot.write.mode("append").parquet(table_path(run, LOG_TABLE))
            lines = messages.lines(_log_stream(spark, run)).select("line")
            run_available(jobs.running_word_counts(lines, f"{run}/totals", mode="update", preview=False), f"{run}/checkpoint",
                          name="running-word-count")
    return read_timings(spark, f"{run}/timings")
