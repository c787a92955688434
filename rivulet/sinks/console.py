"""Console sinks: a bounded preview per batch, and a full dump between banners.

Text reaches the Spark driver in compressed blocks of many lines, one partition
at a time, so printing a whole result costs the driver little memory and traffic.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import count_line

# Banners printed before and after each batch's full result, as written.
BEGIN_BANNER = "===begin to show results ==="
END_BANNER = "=== ending show result ==="
# Rows shown per batch in a preview, and the rule around a preview's time header.
PREVIEW_ROWS = 10
_RULE = "-" * 43


def _packing():
    """Joins the lines of an input partition to compressed blocks of about four million bytes.

    Built inside a function so that it is shipped to the Python workers by value.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 9)

        def block() -> pa.RecordBatch:
            packed = codec.compress(b"".join(held), asbytes=True)
            return pa.RecordBatch.from_arrays([pa.array([packed], pa.binary()), pa.array([size], pa.int64())], ["block", "size"])

        held, size = [], 0
        for batch in batches:
            for line in batch.column(0).to_pylist():
                held.append(line + b"\n")
                size += len(held[-1])
                if size >= 4_000_000:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    return pack


def text_blocks(rows: DataFrame, text: str) -> RDD:
    """One column of every row as compressed blocks, each with the size of its text.

    Rows of a DataFrame reach Python with two bytes for every byte from 128 on, which makes compressed
    text half as long again. As plain Python values the blocks keep their length.
    """
    lines = rows.select(F.coalesce(F.col(text).cast("string"), F.lit("None")).cast("binary"))
    return lines.mapInArrow(_packing(), "block binary, size long").rdd.map(lambda row: (bytes(row["block"]), row["size"]))


def _print_column(rows: DataFrame, text: str, out) -> None:
    """Print one column of every row, in the order of ``rows``."""
    out = out or sys.stdout
    codec = pa.Codec("zstd")
    for block, size in text_blocks(rows, text).toLocalIterator(prefetchPartitions=True):
        out.write(codec.decompress(block, size, asbytes=True).decode(errors="replace"))
    out.flush()


def preview_rows(df: DataFrame, batch: str, order: Sequence[str], rows: int = PREVIEW_ROWS) -> DataFrame:
    """At most ``rows`` rows of each batch.

    The ``row_number() <= rows`` filter is planned as a window group limit,
    applied before the shuffle as well as after it, so even a batch holding
    most of the data sends only ``rows`` rows per map task.
    """
    w = Window.partitionBy(batch).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= rows).drop("__rn")


def preview_blocks(df: DataFrame, batch: str, line: Column, order: Sequence[str],
                   rows: int = PREVIEW_ROWS, batches: DataFrame | None = None) -> DataFrame:
    """One printable block per batch: a header with the batch time, then its first rows.

    A block gathers at most ``rows`` rows, so it is built on the executors
    and the Spark driver only receives one string per batch. ``batches``
    lists the batches to show (by default those with rows); a listed batch
    without rows gets its header alone.
    """
    limited = preview_rows(df, batch, order, rows).select(
        batch, F.struct(*[F.col(c) for c in order], line.alias("__line")).alias("__row"))
    body = limited.groupBy(batch).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("__row")), lambda r: r["__line"]), "\n")
        .alias("__body"))
    if batches is not None:
        body = batches.select(batch).distinct().join(body, batch, "left")
    ms = (F.unix_micros(batch) / 1000).cast("bigint") if dict(df.dtypes)[batch].startswith("timestamp") \
        else F.col(batch).cast("bigint")
    header = F.concat(F.lit(f"{_RULE}\nTime: "), ms.cast("string"), F.lit(f" ms\n{_RULE}"))
    block = F.when(F.col("__body").isNull(), header).otherwise(F.concat(header, F.lit("\n"), F.col("__body")))
    return body.select(batch, block.alias("block"))


def print_preview(df: DataFrame, batch: str, line: Column, order: Sequence[str],
                  rows: int = PREVIEW_ROWS, out=None, batches: DataFrame | None = None) -> None:
    """Print a time header and at most ``rows`` rows of each batch, batch by batch."""
    _print_column(preview_blocks(df, batch, line, order, rows, batches).orderBy(batch), "block", out)


def dump_rows(counts: DataFrame, batch: str = "batch_start", batches: DataFrame | None = None) -> DataFrame:
    """The full dump of word counts as ``batch, text, __seq``: banners around each batch's lines.

    ``batches`` lists the batches to show (by default those with counts); a
    listed batch without counts gets its two banners with nothing between.
    """
    body = counts.select(batch, count_line("word", "count").alias("text"), F.lit(1).alias("__seq"))
    batches = (batches if batches is not None else counts).select(batch).distinct()
    begin = batches.select(batch, F.lit(BEGIN_BANNER).alias("text"), F.lit(0).alias("__seq"))
    end = batches.select(batch, F.lit(END_BANNER).alias("text"), F.lit(2).alias("__seq"))
    return begin.unionByName(body).unionByName(end)


def print_dump(rows: DataFrame, batch: str = "batch_start", out=None) -> None:
    """Print dump rows in batch order, each batch's lines between its banners.

    Lines in alphabetical order also compress best.
    """
    _print_column(rows.orderBy(batch, "__seq", "text"), "text", out)


def print_lines(df: DataFrame, text: str = "text", order: Sequence[str] = (), out=None) -> None:
    """Print one column of every row."""
    _print_column(df.orderBy(*order) if order else df, text, out)
