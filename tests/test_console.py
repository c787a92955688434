"""Console sinks: preview header and row limit, dump banners."""

from __future__ import annotations

import io

from pyspark.sql import functions as F

from rivulet.functions.text import count_line
from rivulet.sinks import console


def test_preview_prints_header_and_at_most_ten_rows(spark):
    rows = [(0, f"w{i:02d}", i) for i in range(15)] + [(2_000_000, "x", 1)]
    df = spark.createDataFrame(rows, "us long, word string, count long").select(
        F.timestamp_micros("us").alias("batch_start"), "word", "count")
    out = io.StringIO()
    console.print_preview(df, "batch_start", count_line("word", "count"), ["word"], out=out)
    lines = out.getvalue().splitlines()
    rule = "-" * 43
    assert lines[:3] == [rule, "Time: 0 ms", rule]
    assert lines[3:13] == [f"(w{i:02d},{i})" for i in range(10)]
    assert lines[13:] == [rule, "Time: 2000 ms", rule, "(x,1)"]


def test_dump_banners_wrap_each_batch(spark):
    counts = spark.createDataFrame([(0, "a", 2), (0, "b", 1)], "us long, word string, count long").select(
        F.timestamp_micros("us").alias("batch_start"), "word", "count")
    batches = spark.createDataFrame([(0,), (2_000_000,)], "us long").select(
        F.timestamp_micros("us").alias("batch_start"))
    out = io.StringIO()
    console.print_dump(console.dump_rows(counts, batches=batches), out=out)
    lines = out.getvalue().splitlines()
    assert lines[0] == console.BEGIN_BANNER and lines[3] == console.END_BANNER
    assert sorted(lines[1:3]) == ["(a,2)", "(b,1)"]
    assert lines[4:] == [console.BEGIN_BANNER, console.END_BANNER]


def test_preview_shows_a_header_for_a_batch_without_rows(spark):
    df = spark.createDataFrame([(0, "a", 1)], "us long, word string, count long").select(
        F.timestamp_micros("us").alias("batch_start"), "word", "count")
    batches = spark.createDataFrame([(0,), (4_000_000,)], "us long").select(
        F.timestamp_micros("us").alias("batch_start"))
    out = io.StringIO()
    console.print_preview(df, "batch_start", count_line("word", "count"), ["word"], out=out, batches=batches)
    rule = "-" * 43
    assert out.getvalue().splitlines() == [rule, "Time: 0 ms", rule, "(a,1)", rule, "Time: 4000 ms", rule]


def test_printed_text_reaches_the_driver_compressed(spark):
    lines = [f"(word{n % 50:02d},{n % 7})" for n in range(30_000)] + ["地址,电话", "", "tab\tand\rreturn"]
    df = spark.createDataFrame(list(enumerate(lines)), "n long, text string")
    sizes = []

    class Out(io.StringIO):
        def write(self, text):
            sizes.append(len(text))
            return super().write(text)

    out = Out(newline="")
    console.print_lines(df, order=["n"], out=out)
    assert out.getvalue() == "".join(f"{line}\n" for line in lines)
    # A block holds many lines; sent one by one they would not compress.
    assert len(sizes) < 100


def test_compressed_text_keeps_its_length_on_the_way_to_the_driver(spark):
    # Digits made up for the test, which compress to bytes of all values.
    df = spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1)
    blocks = console.text_blocks(df, "text")
    sent = sum(len(bytes(part)) for part in blocks._jrdd.collect())
    assert sent < 1.01 * sum(len(block) for block, _ in blocks.collect())
