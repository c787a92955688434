"""Jobs over lines received on a text socket, as batch queries over a stored copy.

Batches are the 2-second intervals from the epoch holding each line's
receive time; exact repeats of a line count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.functions.text import count_line
from rivulet.functions.timing import bucket_start
from rivulet.operators import words
from rivulet.plans.materialize import stored
from rivulet.sinks import console
from rivulet.sources import socket
from rivulet.sources.tables import table_path

BATCH_SECONDS = 2
SOCKET_TABLE = "socket_lines"


def received_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``batch_start, ts, line`` of every received line."""
    lines = socket.lines(socket.read_received(spark, table_path(tables, SOCKET_TABLE)))
    return lines.select(bucket_start("ts", BATCH_SECONDS).alias("batch_start"), "ts", "line")


def batch_counts(spark: SparkSession, tables: str) -> DataFrame:
    return words.count_words(received_lines(spark, tables).select("batch_start", "line"), by=["batch_start"])


def socket_word_count(spark: SparkSession, tables: str, preview: bool = True) -> DataFrame:
    """Word counts per 2-second batch, with a preview of each batch printed."""
    counts = stored(spark, batch_counts(spark, tables), "socket_word_count")
    if preview:
        console.print_preview(counts, "batch_start", count_line("word", "count"), ["word"],
                              batches=received_lines(spark, tables))
    return counts


def console_preview(spark: SparkSession, tables: str) -> DataFrame:
    """At most ten word counts of each batch, printed under a header with the batch time."""
    shown = stored(spark, console.preview_rows(batch_counts(spark, tables), "batch_start", ["word"]),
                   "console_preview")
    console.print_preview(shown, "batch_start", count_line("word", "count"), ["word"])
    return shown


def batch_full_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Every word count of each batch between begin and end banners, printed and returned.

    Every batch that received lines is shown, even one whose lines hold no
    words (only spaces): its banners then have nothing between them.
    """
    received = received_lines(spark, tables).select("batch_start")
    rows = stored(spark, console.dump_rows(batch_counts(spark, tables), batches=received), "batch_full_dump")
    console.print_dump(rows)
    return rows.select("batch_start", "text")


def socket_tumbling_line_count(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and tokens received per 2-second batch: ``batch_start, lines, tokens``."""
    return words.token_totals(received_lines(spark, tables), ["batch_start"])


# DuckDB statements of the socket results over ``socket_lines``.
_SOCKET_WORDS = """
WITH lines AS (
  SELECT epoch_us("timestamp") AS us, value AS line FROM socket_lines
), words AS (
  SELECT us,
         unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines
)
"""
SOCKET_WORD_COUNT_SQL = _SOCKET_WORDS + (
    "SELECT make_timestamp(us // 2000000 * 2000000)::TIMESTAMPTZ AS batch_start, word, "
    "CAST(count(*) AS BIGINT) AS count FROM words GROUP BY ALL")
SOCKET_RUNNING_WORD_COUNT_SQL = _SOCKET_WORDS + (
    "SELECT word, CAST(count(*) AS BIGINT) AS count FROM words GROUP BY ALL")
SOCKET_SLIDING_WORD_COUNT_SQL = _SOCKET_WORDS + (
    "SELECT make_timestamp((us // 10000000 - k.i) * 10000000)::TIMESTAMPTZ AS window_start, "
    "make_timestamp((us // 10000000 - k.i) * 10000000 + 30000000)::TIMESTAMPTZ AS window_end, "
    "word, CAST(count(*) AS BIGINT) AS count FROM words, range(3) k(i) GROUP BY ALL")
SOCKET_TUMBLING_LINE_COUNT_SQL = """
SELECT make_timestamp(epoch_us("timestamp") // 2000000 * 2000000)::TIMESTAMPTZ AS batch_start,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN value = '' THEN 1
                     WHEN rtrim(value, ' ') = '' THEN 0
                     ELSE len(string_split(rtrim(value, ' '), ' ')) END) AS BIGINT) AS tokens
FROM socket_lines GROUP BY ALL
"""
