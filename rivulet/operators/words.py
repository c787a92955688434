"""Word counting: per key, per batch, running and over sliding windows.

All counts are built-in aggregates, planned as a partial (map-side) hash
aggregate, one exchange on the grouping keys and a final aggregate, so a
very frequent word costs no more shuffle than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import tokens
from rivulet.functions.timing import MICROS_PER_SECOND, bucket_index, epoch_micros, floor_div
from rivulet.session import checkpoint_root

# Panes of a key that are sorted together for its sliding windows: an hour, if one starts every 10 seconds.
PANES_PER_CHUNK = 360


def words(lines: DataFrame, keep: Sequence[str] = (), line: str = "line", wordless: bool = False) -> DataFrame:
    """One row per token of each line, as ``*keep, word``; with ``wordless`` a null word for a line without any."""
    explode = F.explode_outer if wordless else F.explode
    return lines.select(*keep, explode(tokens(line)).alias("word"))


def positioned_tokens(lines: DataFrame, keep: Sequence[str] = (), line: str = "line") -> DataFrame:
    """One row per token with its position from 0, as ``*keep, pos, token``."""
    return lines.select(*keep, F.posexplode(tokens(line)).alias("pos", "token"))


def count_words(lines: DataFrame, by: Sequence[str] = (), line: str = "line", wordless: bool = False) -> DataFrame:
    """Token counts per ``(*by, word)``: ``*by, word, count``.

    With ``wordless``, lines without words show up as a null word with count 0.
    """
    return words(lines, by, line, wordless).groupBy(*by, "word").agg(F.count("word").alias("count"))


def token_totals(lines: DataFrame, by: Sequence[str], line: str = "line") -> DataFrame:
    """Lines and tokens per ``by``: ``*by, lines, tokens`` (a null line is not counted)."""
    n = F.when(F.col(line).isNull(), F.lit(0)).otherwise(F.size(tokens(line)))
    return lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(n).cast("bigint").alias("tokens"),
    )


def running_totals(counts: DataFrame, key: str, order: str, value: str = "count",
                   chunk: Column | None = None, materialize: bool = True) -> DataFrame:
    """Replace ``value`` by its running sum per ``key`` in ``order``.

    Rows are already counted per ``(order, key)``, so a key has at most one
    row per batch. With ``chunk`` (a coarser, order-preserving grouping of
    ``order``, such as the hour of a batch) the sum is taken in two levels so
    that no single task sees all of a frequent key's history: a running sum
    within each ``(key, chunk)``, plus the total of the key's earlier chunks,
    which come from a window over one row per chunk. Both levels read
    ``counts``, whose keys and batches are never null; with ``materialize`` it is computed once and checkpointed
    first (leave it off when ``counts`` is a stored table).
    """
    if chunk is None:
        w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return counts.withColumn(value, F.sum(value).over(w).cast("bigint"))
    chunked = counts.withColumn("__chunk", chunk)
    if materialize:
        chunked = reliable_checkpoint(chunked)
    within = Window.partitionBy(key, "__chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = chunked.withColumn("__within", F.sum(value).over(within))
    earlier = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        chunked.groupBy(key, "__chunk").agg(F.sum(value).alias("__chunk_total"))
        .select(F.col(key).alias("__key"), F.col("__chunk").alias("__c"),
                F.coalesce(F.sum("__chunk_total").over(earlier), F.lit(0)).alias("__offset"))
    )
    joined = running.join(
        offsets, (F.col(key) == F.col("__key")) & (F.col("__chunk") == F.col("__c")), "inner")
    return joined.withColumn(value, (F.col("__within") + F.col("__offset")).cast("bigint")).drop(
        "__chunk", "__within", "__key", "__c", "__offset")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared checkpoint folder."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/rdd")
    return df.checkpoint(eager=True)


def snapshots(counts: DataFrame, batch: str, last_batch: Column | int, key: str = "word",
              value: str = "count") -> DataFrame:
    """Totals of every key seen so far, after each batch up to ``last_batch``.

    Each per-batch row is credited to its own and every later snapshot, then
    summed; a key stays in later snapshots even when absent from a batch.
    Suited to a bounded number of snapshots, as the expansion is per batch.
    """
    last = F.lit(last_batch) if isinstance(last_batch, int) else last_batch
    expanded = counts.select(
        F.explode(F.sequence(F.col(batch), last.cast(counts.schema[batch].dataType))).alias(batch),
        key,
        value,
    )
    return expanded.groupBy(batch, key).agg(F.sum(value).cast("bigint").alias(value))


def pane_sliding_counts(counts: DataFrame, pane: str, panes_per_window: int, key: str = "word",
                        value: str = "count") -> DataFrame:
    """Sliding-window sums from per-pane counts, which have at most one row per ``(pane, key)``.

    A window of ``panes_per_window`` panes starts at every pane. The first of its panes that has the key gives the
    window's row, with the sum of its own count and those of the later panes. The panes of a key are sorted for
    this, so its counts are shuffled once each and not once per window. They are sorted in chunks, so that no single
    task sees all panes of a frequent key; a pane also goes to the chunk before if windows that start there hold it.
    """
    last = panes_per_window - 1
    chunks = F.sequence(floor_div(F.col(pane) - last, PANES_PER_CHUNK), floor_div(F.col(pane), PANES_PER_CHUNK))
    chunked = counts.select(pane, key, value, F.explode_outer(chunks).alias("__chunk"))
    in_order = Window.partitionBy(key, "__chunk").orderBy(pane)
    sums = F.array(*[F.sum(value).over(in_order.rangeBetween(0, last - back)) for back in range(panes_per_window)])
    # A count without a pane is in no window; it stays one row, counted as often as if it were.
    sums = F.when(F.col(pane).isNull(), F.array(F.col(value) * panes_per_window)).otherwise(sums)
    summed = chunked.select(pane, key, "__chunk", F.lag(pane).over(in_order).alias("__previous"), sums.alias("__sums"))
    start = F.col(pane) - F.col("__back")
    own = (start > F.col("__previous")) & (floor_div(start, PANES_PER_CHUNK) == F.col("__chunk"))
    windows = summed.select("*", F.posexplode("__sums").alias("__back", value)).where(F.coalesce(own, F.lit(True)))
    return windows.select(start.alias("window_pane"), key, F.col(value).cast("bigint").alias(value))


def sliding_word_counts(lines: DataFrame, ts: str = "ts", window_seconds: int = 30,
                        slide_seconds: int = 10, line: str = "line") -> DataFrame:
    """Counts per half-open window ``[s, s + window)`` with ``s`` a multiple of the slide.

    Returns ``window_start, window_end, word, count``; each token is counted
    in every window holding its time. The window must be a whole number of
    slides.
    """
    return window_counts(pane_word_counts(lines, ts, slide_seconds, line), window_seconds, slide_seconds)


def pane_word_counts(lines: DataFrame, ts: str = "ts", slide_seconds: int = 10, line: str = "line") -> DataFrame:
    """Counts per pane, the part of a window up to the start of the next: ``pane, word, count``."""
    panes = lines.select(bucket_index(epoch_micros(ts), slide_seconds).alias("pane"), line)
    return count_words(panes, by=["pane"], line=line)


def window_counts(pane_counts: DataFrame, window_seconds: int = 30, slide_seconds: int = 10) -> DataFrame:
    """The windows of :func:`sliding_word_counts` from counts per pane."""
    if window_seconds % slide_seconds:
        raise ValueError("window_seconds must be a multiple of slide_seconds")
    windows = pane_sliding_counts(pane_counts, "pane", window_seconds // slide_seconds)
    start_us = F.col("window_pane") * F.lit(slide_seconds * MICROS_PER_SECOND)
    return windows.select(
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(window_seconds * MICROS_PER_SECOND)).alias("window_end"),
        "word",
        "count",
    )
