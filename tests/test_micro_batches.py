"""Streams give the same result however their input is cut into micro-batches."""

from __future__ import annotations

import os
import time
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.operators.joins import contact_line
from rivulet.plans import contacts, feed, landing, relay, replays
from rivulet.sinks import files as file_sinks
from rivulet.sources import files, messages
from rivulet.streaming import jobs
from rivulet.streaming.runner import run_available
from tests import brute, logs


def _in_order(frame, folder: str, name: str, parts: int, order: list[str]) -> None:
    """Stores a table as a folder of ``parts`` files with rising modification times."""
    target = f"{folder}/{name}.parquet"
    numbered = frame.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for part in range(1, parts + 1):
        numbered.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(target)
        for file in os.listdir(target):
            path = os.path.join(target, file)
            if os.path.getmtime(path) > time.time() - 50_000:
                os.utime(path, (time.time() - 100_000 + part * 10,) * 2)


def test_stored_counts_are_summed_only_over_several_micro_batches(spark, scratch):
    rows = logs.log_rows([(0, "a b a"), (1, "b"), (2, "")]), logs.log_rows([(1, "a")], first_offset=3)
    for parts in (1, 2):
        logs.write_batches(f"{scratch}/{parts}/feed_messages.parquet", [[*rows[0], *rows[1]]] if parts == 1 else rows)
        counts = replays.topic_word_count(spark, f"{scratch}/{parts}", preview=False, max_files_per_trigger=1)
        assert Counter((brute.micros(r["batch_start"]) - brute.micros(logs.BASE), r["word"], r["count"]) for r in counts.collect()) == {
            (0, "a", 3): 1, (0, "b", 2): 1, (2_000_000, "", 1): 1}
        assert ("Aggregate" in counts._jdf.queryExecution().optimizedPlan().toString()) == (parts > 1)


def test_contact_join_over_several_micro_batches(spark, odd_dir, scratch):
    _in_order(feed.message_log(spark, odd_dir), scratch, "feed_messages", 5, ["timestamp", "partition", "offset"])
    values = messages.contact_values(messages.stream_log(spark, f"{scratch}/feed_messages.parquet", max_files_per_trigger=1))
    run_available(jobs.contact_join(values, f"{scratch}/out", f"{scratch}/bad", print_lines=False), f"{scratch}/cp")
    found = spark.read.parquet(f"{scratch}/out")
    assert found.select("epoch").distinct().count() > 1
    want = feed.contact_batch_join(spark, odd_dir).select("batch_start", contact_line().alias("line"))
    assert found.select("batch_start", "line").exceptAll(want).isEmpty() and want.exceptAll(found.drop("epoch")).isEmpty()


def test_a_rewritten_file_counts_once(spark, scratch):
    # Made-up landing files for the test: the second version of "a" comes with a later micro-batch.
    versions = [("a.txt", 10, b"first"), ("b.txt", 11, b"other"), ("a.txt", 12, b"second"), ("_c.txt", 13, b"hidden")]
    frame = spark.createDataFrame(versions, "path string, at long, content binary").select(
        "path", F.timestamp_seconds("at").alias("modificationTime"), F.length("content").cast("long").alias("length"), "content")
    _in_order(frame, scratch, "inbox_files", 4, ["modificationTime"])
    rows = (spark.readStream.schema(files.FILE_SCHEMA).option("maxFileAge", "900d").option("maxFilesPerTrigger", 1)
            .parquet(f"{scratch}/inbox_files.parquet"))
    run_available(jobs.saved_file_counts(rows, f"{scratch}/text", f"{scratch}/typed", preview=False), f"{scratch}/cp")
    assert {r.word for r in file_sinks.read_count_folders(spark, f"{scratch}/typed").collect()} == {"first", "other"}


def test_file_streams_equal_their_batch_forms(spark, small_dir):
    for stream, batch in ((replays.file_lines_read, landing.file_lines_read),
                          (replays.file_running_word_count, landing.file_running_word_count)):
        got, want = stream(spark, small_dir), batch(spark, small_dir)
        assert got.columns == want.columns
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_folder_totals_over_stops_and_restarts(spark, odd_dir, scratch, monkeypatch):
    monkeypatch.setattr(replays, "run_folder", lambda spark, job: f"{scratch}/{job}")
    got, want = replays.file_running_word_count_stream(spark, odd_dir), landing.file_running_word_count(spark, odd_dir)
    assert not want.isEmpty() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert spark.read.parquet(f"{scratch}/file_running_word_count_stream/lines").select("epoch").distinct().count() > 2


def test_late_lines_against_the_rule_row_by_row(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/relayed_messages.parquet").where("topic = 'text-lines'").selectExpr(
        "receipt", "unix_micros(received) div 2000000 as batch", "unix_micros(timestamp) as at").collect()
    want, highest, pending, batch = {}, None, None, None
    for row in sorted(rows, key=lambda row: row.batch):
        if row.batch != batch:
            highest, batch = pending, row.batch
        if highest is not None and row.at // 10_000_000 * 10_000_000 + 30_000_000 <= highest - 600_000_000:
            want[row.receipt] = highest - 600_000_000
        pending = row.at if pending is None else max(pending, row.at)
    got = relay.late_line_quarantine(spark, small_dir).selectExpr("receipt", "unix_micros(watermark)").collect()
    assert want and len(got) == len(want) and dict(map(tuple, got)) == want


def test_publish_report_and_rejects(spark, scratch):
    # Made-up contacts for the test, one for each outcome.
    names = [("ann", "1 Low Road"), ("ann", "1 Low Road"), ("", ""), (None, None), ("bo", None), ("c\td", "x\ty"), ("eve", "x\ty")]
    for table, column in (("contact_addresses", "address"), ("contact_phones", "phone")):
        spark.createDataFrame(names, f"name string, {column} string").write.parquet(f"{scratch}/{table}.parquet")
    each = {"published": 3, "null_name": 1, "null_payload": 1, "tab_in_name": 1, "tab_in_payload": 1}
    got = {(r.tag, r.outcome): r["count"] for r in contacts.contact_publish_report(spark, scratch).collect()}
    assert got == {(tag, outcome): count for tag in (0, 1) for outcome, count in each.items()}
    sent = contacts.publish_contacts(spark, scratch, rejects_path=f"{scratch}/rejects", topic="other")
    assert sent.count() == 6 and spark.read.parquet(f"{scratch}/rejects").groupBy("outcome").count().count() == 4


def test_an_old_file_that_arrives_late_is_read(spark, scratch):
    os.makedirs(land := os.path.join(scratch, "land"))
    out, now = os.path.join(scratch, "out"), time.time()
    for name, age in (("new.txt", 0), ("old.txt", 10 * 86_400)):
        with open(os.path.join(land, name), "w") as file:
            file.write(name)
        os.utime(os.path.join(land, name), (now - age, now - age))
        stream = files.stream_folder_lines(spark, land)
        run_available(stream.writeStream.format("parquet").option("path", out), os.path.join(scratch, "cp"))
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == ["new.txt", "old.txt"]


def test_records_of_any_topic_name(spark, scratch):
    logs.write_batches(scratch, [logs.log_rows([(0, "a b")])])
    renamed = messages.read_log(spark, scratch).withColumn("topic", F.lit("my-lines"))
    assert [messages.lines(renamed, name=name).count() for name in ("my-lines", None, messages.TEXT_TOPIC)] == [1, 1, 0]


def test_backfill_empties_batches_without_words(spark, scratch):
    second = 1_000_000
    old = spark.createDataFrame([(2, "gone", 1), (4, "stays", 1), (60, "outside", 1)], "s long, word string, count long")
    file_sinks.write_count_folders(old.select(F.timestamp_seconds("s").alias("batch_start"), "word", "count"), scratch)
    new = spark.createDataFrame([(4, "stays", 2)], "s long, word string, count long").select(
        F.timestamp_seconds("s").alias("batch_start"), "word", "count")
    file_sinks.write_count_folders(new, scratch, replaced_us=(0, 10 * second))
    assert {(r.word, r["count"]) for r in file_sinks.read_count_folders(spark, scratch).collect()} == {("stays", 2), ("outside", 1)}


def test_malformed_records_are_set_aside(spark, odd_dir, monkeypatch, scratch):
    monkeypatch.setattr(feed, "run_folder", lambda spark, job: f"{scratch}/{job}")
    feed.tagged_record_parse(spark, odd_dir)
    stored, want = spark.read.parquet(f"{scratch}/tagged_record_parse/quarantine"), feed.tagged_record_quarantine(spark, odd_dir)
    assert not want.isEmpty() and stored.exceptAll(want).isEmpty() and want.exceptAll(stored).isEmpty()


def test_log_jobs_against_sql(spark, odd_dir):
    """Retries, unmatched records and the contact book, restated in SQL."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW feed_messages AS SELECT * FROM '{odd_dir}/feed_messages.parquet'")
    # Routed records as parsed by the library, so that these statements are about the jobs alone.
    routed = feed.tagged.route(feed.parsed_contacts(spark, odd_dir)).selectExpr(
        "unix_micros(batch_start) b", "unix_micros(ts) ts", "partition p", "offset o", "name", "tag", "payload").toPandas()
    con.register("r", routed)
    same = lambda frame, sql: Counter(map(tuple, frame.collect())) == Counter(con.execute(sql).fetchall())
    assert same(feed.message_retries_removed(spark, odd_dir).selectExpr("topic", "partition", "offset", "copies"), """
        SELECT topic, partition, min("offset"), count(*) FROM feed_messages GROUP BY topic, partition, key, value, timestamp""")
    assert same(feed.contact_unmatched_records(spark, odd_dir).selectExpr("partition", "offset", "name", "tag", "payload", "elsewhere"), """
        SELECT p, o, name, tag, payload, EXISTS (FROM r x WHERE x.name = r.name AND x.tag <> r.tag) FROM r
        WHERE NOT EXISTS (FROM r x WHERE x.name = r.name AND x.tag <> r.tag AND x.b = r.b)""")
    assert same(replays.contact_directory(spark, odd_dir).selectExpr("name", "address", "phone", "unix_micros(updated)"), """
        SELECT name, arg_max(payload, (ts, p, o)) FILTER (tag = 0), arg_max(payload, (ts, p, o)) FILTER (tag = 1), max(ts)
        FROM r GROUP BY name""")


def test_counts_of_late_rows_row_by_row(spark, odd_dir):
    counts, late = Counter(), Counter()
    for r in brute.text_lines(brute.rows(f"{odd_dir}/relayed_messages.parquet")):
        batch = brute.bucket(r["timestamp"], 2)
        words = Counter((batch, word) for word in brute.jsplit(brute.decode(r["value"]), " "))
        counts += words
        late += words if brute.bucket(r["received"], 2) > batch else Counter()
    found = replays.topic_word_count_late_rows(spark, odd_dir).selectExpr("unix_micros(batch_start)", "word", "count", "late_count")
    assert late and sorted(map(tuple, found.collect())) == sorted((*key, n, late[key]) for key, n in counts.items())


def test_counts_from_a_start_instant_row_by_row(spark, odd_dir):
    log = [r for r in brute.rows(f"{odd_dir}/feed_messages.parquet") if r["topic"] == "text-lines"]
    start, first = feed.start_micros("2024-03-03T00:00:00"), {}
    for r in log:
        if brute.micros(r["timestamp"]) >= start:
            first[r["partition"]] = min(r["offset"], first.get(r["partition"], r["offset"]))
    read = [r for r in log if r["partition"] in first and r["offset"] >= first[r["partition"]]]
    found = feed.topic_word_count_from_start(spark, odd_dir).selectExpr("unix_micros(batch_start)", "word", "count")
    assert 0 < len(read) < len(log)
    assert sorted(map(tuple, found.collect())) == sorted((*key, n) for key, n in brute.batch_word_count(read).items())
