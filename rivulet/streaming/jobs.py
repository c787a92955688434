"""Streaming jobs: the batch transforms applied to live micro-batches.

Each job takes a streaming DataFrame from one of the sources and folders for
its checkpoint and outputs, and returns a started query (or runs a bounded
replay with :func:`rivulet.streaming.runner.run_available`).

Per-batch work runs in ``foreachBatch``: the micro-batch is computed once,
persisted, handed to every writer, and unpersisted. Outputs of micro-batch
``n`` either go to ``epoch=n`` folders that a retry of the same micro-batch
replaces, or are absolute values upserted into a keyed table, so retries
never duplicate or double-count rows. Running totals, per-batch counts,
windows and keyed state live in the state store, inside the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.functions.text import count_line, decode_utf8
from rivulet.functions.timing import bucket_start, interval
from rivulet.operators import joins, tagged, words
from rivulet.sinks import console, files as file_sinks, tables
from rivulet.sources import files as file_source
from rivulet.streaming.matches import closed_batch, keep_open_records, new_pairs, open_records, open_until

BATCH_SECONDS = 2


def _fan_out(df: DataFrame, writers: list[Callable[[DataFrame], None]]) -> None:
    """Hand one computed micro-batch to each writer; it is computed once, not per writer."""
    if len(writers) == 1:
        writers[0](df)
        return
    df.persist()
    try:
        for w in writers:
            w(df)
    finally:
        df.unpersist()


def batch_word_counts(lines: DataFrame, out_root: str | None = None, preview: bool = True,
                      batch_seconds: int = BATCH_SECONDS, ts: str = "ts") -> DataStreamWriter:
    """Word counts of every batch of ``lines`` (``ts, line``), previewed and stored.

    Counts restart from zero for every batch; nothing is kept between
    micro-batches. Stored rows are ``batch_start, word, count`` under
    ``out_root/epoch=<micro-batch>``.
    """
    def per_batch(df: DataFrame, epoch: int) -> None:
        stamped = df.select(bucket_start(ts, batch_seconds).alias("batch_start"), "line")
        # Every batch that received lines gets a header, even one without words.
        counts = words.count_words(stamped, by=["batch_start"], wordless=preview)
        writers = []
        if preview:
            writers.append(lambda c: console.print_preview(
                c.where("word is not null"), "batch_start", count_line("word", "count"), ["word"], batches=c))
        if out_root:
            writers.append(lambda c: file_sinks.write_epoch_folder(c.where("word is not null"), out_root, epoch))
        _fan_out(counts, writers)

    return lines.writeStream.foreachBatch(per_batch)


def running_word_counts(lines: DataFrame, table_root: str, mode: str = "complete",
                        preview: bool = True) -> DataStreamWriter:
    """Running totals of every word since the start, kept in the state store.

    ``complete`` emits every word seen so far after each micro-batch, as the
    totals are defined; ``update`` emits only the words that changed, which
    costs far less for a large vocabulary. A complete snapshot replaces the
    stored table; changed totals are upserted into it by word. Either way
    replaying a micro-batch after a restart changes nothing.
    """
    totals = words.words(lines.select("line")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def per_batch(df: DataFrame, epoch: int) -> None:
        if mode == "complete":
            writers = [lambda c: tables.replace_all(c, table_root)]
        else:
            writers = [lambda c: tables.merge_by_key(c, table_root, "word", epoch)]
        if preview:
            writers.insert(0, lambda c: _print_snapshot_preview(c, epoch))
        _fan_out(df, writers)

    return totals.writeStream.outputMode(mode).foreachBatch(per_batch)


def _print_snapshot_preview(df: DataFrame, epoch: int) -> None:
    print(f"{'-' * 43}\nBatch: {epoch}\n{'-' * 43}")
    for r in df.limit(console.PREVIEW_ROWS).toLocalIterator():
        print(f"({r['word']},{r['count']})")


def running_totals_with_last_batch(lines: DataFrame, table_root: str,
                                   batch_seconds: int = BATCH_SECONDS) -> DataStreamWriter:
    """Upsert changed words' running totals and latest batch into a table keyed by word.

    Runs in ``update`` mode: each micro-batch merges only the words it saw.
    """
    tokens = words.words(lines.select(bucket_start("ts", batch_seconds).alias("batch_start"), "line"),
                         keep=["batch_start"])
    totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"),
                                        F.max("batch_start").alias("last_batch"))

    def per_batch(df: DataFrame, epoch: int) -> None:
        _fan_out(df, [lambda c: tables.merge_by_key(c, table_root, "word", epoch)])

    return totals.writeStream.outputMode("update").foreachBatch(per_batch)


def batch_counts_upserted(lines: DataFrame, table_root: str, lateness: str | None = None,
                          batch_seconds: int = BATCH_SECONDS) -> DataStreamWriter:
    """Keep each word's count per batch in the state store and upsert changed counts into a table.

    The table, keyed by ``(batch_start, word)``, always holds every batch's
    complete counts, however late its records arrive; running totals per
    batch are then a batch query over it. With ``lateness`` (a watermark
    delay) the state of batches older than the watermark is dropped, which
    bounds the state; records arriving later than that are not counted.
    """
    src = lines.withWatermark("ts", lateness) if lateness else lines
    counts = (
        words.words(src.select("ts", "line"), keep=["ts"])
        .groupBy(F.window("ts", interval(batch_seconds)).alias("batch"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("batch.start").alias("batch_start"), "word", "count")
    )

    def per_batch(df: DataFrame, epoch: int) -> None:
        _fan_out(df, [lambda c: tables.merge_by_key(c, table_root, ["batch_start", "word"], epoch)])

    return counts.writeStream.outputMode("update").foreachBatch(per_batch)


class MalformedRecordError(ValueError):
    """A micro-batch held records that cannot be parsed, and the job was told to stop on them."""


def contact_join(values: DataFrame, out_root: str, quarantine_root: str, print_lines: bool = True,
                 batch_seconds: int = BATCH_SECONDS, on_malformed: str = "quarantine", delay_seconds: int = 600) -> DataStreamWriter:
    """Join addresses and phones of a name arriving in the same batch; print contact lines.

    ``values`` has ``partition, offset, ts, value`` (decoded). Each micro-batch
    is parsed once and persisted. A batch may be cut into several micro-batches: its routed records are
    kept under ``out_root-records`` until it is ``delay_seconds`` behind the latest record, and each micro-batch reads
    only what the one before it kept. Malformed records go to the quarantine with their reason, and so do later ones,
    as ``late``.
    With ``on_malformed="fail"`` the query stops at the first micro-batch
    holding a malformed record instead (after quarantining it), so it can be
    fixed and the micro-batch replayed from the checkpoint.
    """
    if on_malformed not in ("quarantine", "fail"):
        raise ValueError("on_malformed must be 'quarantine' or 'fail'")
    records_root = f"{out_root.rstrip('/')}-records"
    delay = F.expr(f"interval {interval(delay_seconds)}")

    def per_batch(df: DataFrame, epoch: int) -> None:
        old, latest = open_records(df.sparkSession, records_root, epoch - 1)
        parsed = tagged.parse(df.withColumn("batch_start", bucket_start("ts", batch_seconds)))
        parsed.persist()
        try:
            bad = tagged.malformed(parsed).select("partition", "offset", "value", "reason")
            late = closed_batch(latest - delay, batch_seconds)
            too_late = tagged.route(parsed).where(late).select("partition", "offset", "value", F.lit("late").alias("reason"))
            file_sinks.write_epoch_folder(bad.unionByName(too_late), quarantine_root, epoch)
            if on_malformed == "fail" and not bad.isEmpty():
                raise MalformedRecordError(f"micro-batch {epoch} holds malformed contact records; "
                                           f"see {quarantine_root}/epoch={int(epoch)}")
            new = tagged.route(parsed).where(~late).select("batch_start", "name", "payload", "tag")
            joined = new_pairs(new, old).select("batch_start", joins.contact_line().alias("line"))
            file_sinks.write_epoch_folder(joined, out_root, epoch)
            keep_open_records(old.unionByName(new), parsed.select(F.greatest(F.max("ts"), latest).alias("latest")), records_root, epoch,
                              delay, batch_seconds)
        finally:
            parsed.unpersist()
        if print_lines:
            stored = df.sparkSession.read.parquet(f"{out_root}/epoch={int(epoch)}")
            console.print_lines(stored, "line", order=["batch_start"])

    return values.writeStream.foreachBatch(per_batch)


def contact_book(values: DataFrame, table_root: str) -> DataStreamWriter:
    """Keep each name's latest address and phone in a table keyed by name.

    The latest record of a kind is the one with the highest time, then partition, then offset, whenever it arrives.
    """
    records = tagged.route(tagged.parse(values.withColumn("batch_start", F.col("ts"))))
    place = F.struct("ts", "partition", "offset")
    latest = [F.max(F.when(F.col("tag") == tag, F.struct(place.alias("place"), "payload"))).alias(name)
              for tag, name in ((0, "address"), (1, "phone"))]
    book = records.groupBy("name").agg(*latest).select(
        "name", F.col("address.payload").alias("address"), F.col("phone.payload").alias("phone"),
        F.greatest("address.place.ts", "phone.place.ts").alias("updated"))

    def per_batch(df: DataFrame, epoch: int) -> None:
        tables.merge_by_key(df, table_root, "name", epoch)

    return book.writeStream.outputMode("update").foreachBatch(per_batch)


def counts_with_late_rows(relayed: DataFrame, out_root: str, batch_seconds: int = BATCH_SECONDS) -> DataStreamWriter:
    """Store each micro-batch's word counts per batch of creation time, with the share received in a later batch.

    Summed over the stored micro-batches they are exact, however late messages arrive; a repeated micro-batch
    replaces its own counts.
    """
    def per_batch(df: DataFrame, epoch: int) -> None:
        batch = bucket_start("timestamp", batch_seconds)
        lines = df.select(batch.alias("batch_start"), (bucket_start("received", batch_seconds) > batch).alias("late"),
                          decode_utf8("value").alias("line"))
        counts = words.count_words(lines, by=["batch_start", "late"]).groupBy("batch_start", "word").agg(
            F.sum("count").alias("count"), F.sum(F.when(F.col("late"), F.col("count")).otherwise(0)).alias("late_count"))
        file_sinks.write_epoch_folder(counts, out_root, epoch)

    return relayed.writeStream.foreachBatch(per_batch)


def unread_files(file_rows: DataFrame, read_root: str, epoch: int) -> DataFrame:
    """The visible files of a micro-batch at their earliest version, without paths that an earlier one had.

    The paths are noted under ``read_root``. A live folder source skips rewritten files by itself; a
    stored inventory lists them again.
    """
    new = file_source.first_versions(file_source.visible(file_rows))
    if epoch > 0:
        read = file_rows.sparkSession.read.schema("path string, epoch long").parquet(read_root)
        new = new.join(read.where(F.col("epoch") < epoch), "path", "left_anti")
    file_sinks.write_epoch_folder(new.select("path"), read_root, epoch)
    return new


def stored_file_lines(file_rows: DataFrame, out_root: str) -> DataStreamWriter:
    """Store the lines of arriving files, each path once: ``path, modification_time, line_no, line``."""
    def per_batch(df: DataFrame, epoch: int) -> None:
        new = unread_files(df, f"{out_root.rstrip('/')}-read", epoch)
        file_sinks.write_epoch_folder(file_source.lines(new), out_root, epoch)

    return file_rows.writeStream.foreachBatch(per_batch)


def saved_file_counts(file_rows: DataFrame, text_root: str, parquet_root: str, preview: bool = True,
                      batch_seconds: int = BATCH_SECONDS,
                      lines_of: Callable[[DataFrame], DataFrame] | None = file_source.lines,
                      ) -> DataStreamWriter:
    """Word counts per batch of arriving files, printed and saved as text and typed files.

    ``file_rows`` are whole files (:func:`rivulet.sources.files.stream_folder`),
    turned into lines per micro-batch by ``lines_of``; or, with ``lines_of``
    None, already lines (:func:`rivulet.sources.files.stream_folder_lines`).
    A line's time is its file's modification time. All three outputs are
    written from the same persisted batch result, into one folder per batch. A repeated
    micro-batch replaces what it wrote before.
    """
    def per_batch(df: DataFrame, epoch: int) -> None:
        lines = lines_of(unread_files(df, f"{parquet_root.rstrip('/')}-read", epoch)) if lines_of else df
        counts = words.count_words(
            lines.select(bucket_start("modification_time", batch_seconds).alias("batch_start"), "line"),
            by=["batch_start"])
        writers = []
        if preview:
            writers.append(lambda c: console.print_preview(c, "batch_start", count_line("word", "count"), ["word"]))
        writers.append(lambda c: file_sinks.write_count_text(c, text_root, part=epoch + 1))
        writers.append(lambda c: file_sinks.write_count_folders(c, parquet_root, part=epoch + 1))
        _fan_out(counts, writers)

    return file_rows.writeStream.foreachBatch(per_batch)


def sliding_word_counts(lines: DataFrame, out_root: str, window_seconds: int = 30, slide_seconds: int = 10,
                        watermark: str | None = None, mode: str = "complete",
                        dump: bool = True) -> DataStreamWriter:
    """Word counts over sliding windows of ``ts``, kept in the state store.

    ``complete`` emits every window after each micro-batch, and keeps counts per
    slide in state, from which the windows are summed on output; with a
    ``watermark`` delay, ``append`` emits each window once the watermark has
    passed its end and drops rows arriving after all their windows closed,
    which bounds the state (:func:`closed_window_counts`). Each emitted result is printed between banners
    (with ``dump``) and stored in the micro-batch's folder.
    """
    if mode == "append" and watermark:
        return closed_window_counts(lines, out_root, watermark, window_seconds, slide_seconds, dump)
    src = lines.withWatermark("ts", watermark) if watermark else lines
    by_pane = mode == "complete"
    if by_pane:
        counts = words.pane_word_counts(src, "ts", slide_seconds)
    else:
        counts = (
            words.words(src.select("ts", "line"), keep=["ts"])
            .groupBy(F.window("ts", interval(window_seconds), interval(slide_seconds)), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "word", "count")
        )

    def per_batch(df: DataFrame, epoch: int) -> None:
        if by_pane:
            df = words.window_counts(df, window_seconds, slide_seconds)
        file_sinks.write_epoch_folder(df, out_root, epoch)
        if dump:
            # Tasks that read the micro-batch itself, cached or not, each report the figures of every state partition.
            _print_windows(df.sparkSession.read.schema(df.schema).parquet(f"{out_root}/epoch={int(epoch)}"))

    return counts.writeStream.outputMode(mode).foreachBatch(per_batch)


def _print_windows(stored: DataFrame) -> None:
    """Print the stored window counts of a micro-batch, each window between banners."""
    console.print_dump(console.dump_rows(stored.withColumnRenamed("window_start", "batch_start")), "batch_start")


def closed_window_counts(lines: DataFrame, out_root: str, watermark: str, window_seconds: int = 30, slide_seconds: int = 10,
                         dump: bool = True) -> DataStreamWriter:
    """Word counts of each sliding window, stored once, by the micro-batch with which the watermark passes its end.

    The watermark is the latest ``ts`` so far less the delay ``watermark``. Between micro-batches only counts per slide are kept, under
    ``out_root-panes``, and only those of windows still open. Micro-batch ``n`` is made from what ``n - 1`` kept, so a repeated
    one gives the same rows. A late token counts in those of its windows that are still open.
    """
    panes_root = f"{out_root.rstrip('/')}-panes"
    delay = F.expr(f"interval {watermark}")

    def passed(end_us: Column, latest: Column) -> Column:
        return F.coalesce(end_us <= F.unix_micros(latest - delay), F.lit(False))

    def per_batch(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        before = open_until(spark, panes_root, epoch - 1) if epoch else F.lit(None).cast("timestamp")
        file_sinks.write_epoch_folder(df.select(F.greatest(F.max("ts"), before).alias("latest")), f"{panes_root}/latest", epoch)
        latest = open_until(spark, panes_root, epoch)
        panes = words.pane_word_counts(df, "ts", slide_seconds)
        if epoch:
            panes = panes.unionByName(spark.read.schema(panes.schema).parquet(f"{panes_root}/open/epoch={epoch - 1}"))
            panes = panes.groupBy("pane", "word").agg(F.sum("count").alias("count"))
        end = F.unix_micros("window_end")
        closed = words.window_counts(panes, window_seconds, slide_seconds).where(~passed(end, before) & passed(end, latest))
        file_sinks.write_epoch_folder(closed, out_root, epoch)
        # The last window with a pane starts with it.
        last_end = F.col("pane") * (slide_seconds * 1_000_000) + window_seconds * 1_000_000
        file_sinks.write_epoch_folder(panes.where(~passed(last_end, latest)), f"{panes_root}/open", epoch)
        if dump:
            _print_windows(spark.read.schema(closed.schema).parquet(f"{out_root}/epoch={int(epoch)}"))

    return lines.writeStream.foreachBatch(per_batch)


_KEYED_EMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_us", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
KEYED_STATE_SCHEMA = T.StructType(
    [
        T.StructField("base", T.LongType()),
        T.StructField("batches", T.ArrayType(T.LongType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
    ]
)


def running_count_folder(batch_us: int, watermarked: bool):
    """The state function of :func:`keyed_record_counts`, for batches of ``batch_us`` microseconds.

    ``watermarked`` says whether the input stream has a watermark to close batches by.

    Built inside this factory so that it is shipped to the Python workers by
    value and needs nothing but pandas there.
    """
    def fold_counts(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # A name's state: the total of batches closed by the watermark, and a
        # count per batch still open. A batch is closed once its end is at or
        # behind the watermark; records of closed batches are too late and ignored.
        watermark_us = max(state.getCurrentWatermarkMs(), 0) * 1000 if watermarked else 0
        new: dict = {}
        # Most names bring a few rows only, for which a pandas aggregation costs more than the sums.
        for chunk in chunks:
            for b, n in zip(chunk["batch_us"], chunk["n"]):
                if b + batch_us > watermark_us:
                    new[b] = new.get(b, 0) + n
        base, open_counts = 0, {}
        if state.exists:
            base, batches, counts = state.get
            open_counts = dict(zip(batches, counts))
        for b, n in new.items():
            open_counts[b] = open_counts.get(b, 0) + n
        rows = []
        if new:
            # Running totals from the earliest batch that changed onward.
            first = min(new)
            running = base
            for b in sorted(open_counts):
                running += open_counts[b]
                if b >= first:
                    rows.append((b, key[0], running))
        for b in [b for b in open_counts if b + batch_us <= watermark_us]:
            base += open_counts.pop(b)
        ordered = sorted(open_counts)
        state.update((base, ordered, [open_counts[b] for b in ordered]))
        yield pd.DataFrame(rows, columns=["batch_us", "name", "count"])

    return fold_counts


def partial_counts():
    """Counts the records of each name and batch in an input partition; ``ts`` is the latest time of each.

    Built inside a function, like :func:`running_count_folder`, so that it is shipped by value.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = pa.Table.from_batches([batch]).append_column("n", pa.array([1] * batch.num_rows, pa.int64()))
            both = new if held is None else pa.concat_tables([held, new])
            sums = both.group_by(["batch_us", "name"]).aggregate([("ts", "max"), ("n", "sum")])
            held = sums.rename_columns({"ts_max": "ts", "n_sum": "n"}).select(["ts", "batch_us", "name", "n"])
        if held is not None:
            yield from held.to_batches()

    return count


def keyed_record_counts(values: DataFrame, table_root: str, lateness: str | None = None,
                        batch_seconds: int = BATCH_SECONDS) -> DataStreamWriter:
    """Running count of routed records per name, kept in custom keyed state.

    Emits, for each name with records in a micro-batch, its running count
    after each batch it occurs in, and upserts those rows into a table keyed
    by ``(batch_start, name)``; names without records are not emitted. A
    record arriving after later batches of its name also updates their
    counts, so the table holds each batch's exact running count. With
    ``lateness`` (a watermark delay) batches behind the watermark are folded
    into one total per name, which bounds the state.
    """
    routed = tagged.route(tagged.parse(values.withColumn("batch_start", bucket_start("ts", batch_seconds))))
    # A record without a time is in no batch.
    records = routed.where(F.col("ts").isNotNull()).select("ts", F.unix_micros("batch_start").alias("batch_us"), "name")
    # A frequent name reaches its state function as a row per batch and input partition, not per record.
    records = records.mapInArrow(partial_counts(), "ts timestamp, batch_us long, name string, n long")
    # ``ts`` carries the watermark into the state function's input. Each column there is converted to pandas once per name.
    records = records.withWatermark("ts", lateness) if lateness else records.drop("ts")
    fold = running_count_folder(batch_seconds * 1_000_000, watermarked=lateness is not None)
    emitted = records.groupBy("name").applyInPandasWithState(
        fold, _KEYED_EMIT_SCHEMA, KEYED_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    counts = emitted.select(F.timestamp_micros("batch_us").alias("batch_start"), "name", "count")

    def per_batch(df: DataFrame, epoch: int) -> None:
        _fan_out(df, [lambda c: tables.merge_by_key(c, table_root, ["batch_start", "name"], epoch)])

    return counts.writeStream.outputMode("update").foreachBatch(per_batch)


def event_time_contact_join(values: DataFrame, out_root: str, watermark: str = "30 seconds",
                            batch_seconds: int = BATCH_SECONDS) -> DataStreamWriter:
    """Stream-stream join of addresses and phones of a name within one event-time batch.

    Both sides carry a watermark on their creation time and the join key
    includes the batch window, so state for a batch is dropped once the
    watermark passes its end; records later than that are not joined.
    """
    routed = tagged.route(tagged.parse(values)).withWatermark("ts", watermark)
    win = F.window("ts", interval(batch_seconds))
    addresses = routed.where(F.col("route") == "address").select(
        win.alias("a_win"), F.col("name").alias("a_name"), F.col("payload").alias("address"), F.col("ts").alias("a_ts"))
    phones = routed.where(F.col("route") == "phone").select(
        win.alias("p_win"), F.col("name").alias("p_name"), F.col("payload").alias("phone"), F.col("ts").alias("p_ts"))
    joined = addresses.join(
        phones, (F.col("a_name") == F.col("p_name")) & (F.col("a_win") == F.col("p_win")), "inner"
    ).select(F.col("a_win.start").alias("batch_start"), F.col("a_name").alias("name"), "address", "phone")

    def per_batch(df: DataFrame, epoch: int) -> None:
        file_sinks.write_epoch_folder(df, out_root, epoch)

    return joined.writeStream.outputMode("append").foreachBatch(per_batch)


def read_epochs(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows a job stored under ``root/epoch=<n>`` folders, with the ``epoch`` column."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    return spark.read.schema(full).parquet(root)

