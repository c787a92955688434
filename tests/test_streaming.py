"""Streaming jobs replayed from files, one file per micro-batch, with restarts."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.plans.replays import COUNT_SCHEMA, WINDOW_SCHEMA
from rivulet.sinks import files as file_sinks
from rivulet.sources import files, messages
from rivulet.streaming import jobs
from rivulet.streaming.runner import run_available
from tests import brute, logs


def _lines(spark, folder):
    return messages.lines(messages.stream_log(spark, folder, max_files_per_trigger=1)).select("ts", "line")


def test_per_batch_counts_reset_each_batch(spark, scratch, capsys):
    src, cp, out = (os.path.join(scratch, p) for p in ("src", "cp", "out"))
    logs.write_batches(src, [logs.log_rows([(0, "a b a")]), logs.log_rows([(2, "b c")], first_offset=1),
                             logs.log_rows([(6, "a")], first_offset=2)])
    run_available(jobs.batch_word_counts(_lines(spark, src), out), cp)
    rows = jobs.read_epochs(spark, out, COUNT_SCHEMA)
    got = {(r["epoch"], brute.micros(r["batch_start"]) - brute.micros(logs.BASE), r["word"]): r["count"]
           for r in rows.collect()}
    assert got == {(0, 0, "a"): 2, (0, 0, "b"): 1, (1, 2_000_000, "b"): 1, (1, 2_000_000, "c"): 1,
                   (2, 6_000_000, "a"): 1}
    printed = capsys.readouterr().out
    assert printed.count("Time: ") == 3 and "(a,2)" in printed


def test_sliding_append_emits_closed_windows_and_drops_late_rows(spark, scratch):
    src, cp, out = (os.path.join(scratch, p) for p in ("src", "cp", "out"))
    base = brute.micros(logs.BASE)
    # Seconds relative to a base instant that is a multiple of 10 s.
    logs.write_batches(src, [logs.log_rows([(1, "a")]), logs.log_rows([(9, "a b")], first_offset=1),
                             logs.log_rows([(10, "a")], first_offset=2), logs.log_rows([(35, "b")], first_offset=3)])
    run_available(jobs.sliding_word_counts(_lines(spark, src), out, watermark="0 seconds", mode="append",
                                           dump=False), cp)
    got = {((brute.micros(r["window_start"]) - base) // 1_000_000, r["word"]): r["count"]
           for r in jobs.read_epochs(spark, out, WINDOW_SCHEMA).collect()}
    closed = {(-20, "a"): 2, (-20, "b"): 1, (-10, "a"): 3, (-10, "b"): 1, (0, "a"): 3, (0, "b"): 1}
    assert {k: v for k, v in got.items() if k[0] < 10} == closed
    assert all(k[0] < 10 for k in got)

    src2, cp2, out2 = (os.path.join(scratch, p) for p in ("src2", "cp2", "out2"))
    logs.write_batches(src2, [logs.log_rows([(1, "a")]), logs.log_rows([(100, "b")], first_offset=1),
                              logs.log_rows([(101, "b")], first_offset=2), logs.log_rows([(2, "late")], first_offset=3)])
    run_available(jobs.sliding_word_counts(_lines(spark, src2), out2, watermark="0 seconds", mode="update",
                                           dump=False), cp2)
    words = {r["word"] for r in jobs.read_epochs(spark, out2, WINDOW_SCHEMA).collect()}
    assert "late" not in words and {"a", "b"} <= words


def test_complete_sliding_counts_total_three_per_token(spark, scratch, capsys):
    src, cp, out = (os.path.join(scratch, p) for p in ("src", "cp", "out"))
    logs.write_batches(src, [logs.log_rows([(1, "a"), (9, "a b")]), logs.log_rows([(10, "a"), (35, "b")], first_offset=2)])
    run_available(jobs.sliding_word_counts(_lines(spark, src), out, mode="complete"), cp)
    rows = jobs.read_epochs(spark, out, WINDOW_SCHEMA)
    last = rows.where(F.col("epoch") == rows.agg(F.max("epoch")).first()[0]).collect()
    assert sum(r["count"] for r in last) == 3 * 5
    printed = capsys.readouterr().out
    assert printed.count("===begin to show results ===") == printed.count("=== ending show result ===") >= 2


def test_windows_are_printed_from_their_stored_counts(spark, scratch, monkeypatch, capsys):
    src, cp, out = (os.path.join(scratch, p) for p in ("src", "cp", "out"))
    logs.write_batches(src, [logs.log_rows([(1, "a"), (9, "a b")])])
    monkeypatch.setattr(jobs.console, "print_dump", lambda rows, *_: rows.explain())
    run_available(jobs.sliding_word_counts(_lines(spark, src), out, mode="complete"), cp)
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and "StateStore" not in plan


def _contact_rows(records, first_offset: int = 0):
    return logs.log_rows(records, topic="contact-records", first_offset=first_offset)


def test_join_scope_and_repeated_keys(spark, scratch):
    # Made-up contact records for the test.
    rows = _contact_rows([(100, "ann\tN\t0"), (100, "bo\tS\t0"), (100, "bo\tE\t0"),
                          (101, "ann\t01\t1"), (101, "bo\t02\t1"), (101, "bo\t03\t1"), (101, "cy\tN\t0"),
                          (101, "di\t05\t1"), (102, "cy\t04\t1"), (102.5, "bad"), (103, None)])
    src, cp, out, bad = (os.path.join(scratch, p) for p in ("src", "cp", "out", "bad"))
    logs.write_batches(src, [rows])
    values = messages.contact_values(messages.stream_log(spark, src))
    run_available(jobs.contact_join(values, out, bad, print_lines=False), cp)
    got = collections.Counter(r["line"] for r in jobs.read_epochs(
        spark, out, T.StructType([T.StructField("batch_start", T.TimestampType()),
                                  T.StructField("line", T.StringType())])).collect())
    assert got == collections.Counter([
        "姓名:ann,地址:N,电话:01", "姓名:bo,地址:S,电话:02", "姓名:bo,地址:S,电话:03",
        "姓名:bo,地址:E,电话:02", "姓名:bo,地址:E,电话:03"])
    reasons = sorted(r["reason"] for r in spark.read.parquet(bad).collect())
    assert reasons == ["missing_field", "null_value"]


def test_contact_join_keeps_open_batches_only(spark, scratch):
    # The second phone still meets its batch, the third comes when that is long closed.
    lots = [[(0, "ann\tN\t0"), (1, "ann\t01\t1")], [(1.5, "ann\t02\t1"), (30, "bo\tS\t0")], [(40, "x\ty\t9")],
            [(1, "ann\t03\t1"), (31, "bo\t04\t1")]]
    src, cp, out, bad = (os.path.join(scratch, p) for p in ("src", "cp", "out", "bad"))
    logs.write_batches(src, [_contact_rows(lot, first_offset=10 * i) for i, lot in enumerate(lots)])
    values = messages.contact_values(messages.stream_log(spark, src, max_files_per_trigger=1))
    run_available(jobs.contact_join(values, out, bad, print_lines=False, delay_seconds=20), cp)
    lines = {r["line"] for r in spark.read.parquet(out).collect()}
    assert lines == {"姓名:ann,地址:N,电话:01", "姓名:ann,地址:N,电话:02", "姓名:bo,地址:S,电话:04"}
    assert [(r["offset"], r["reason"]) for r in spark.read.parquet(bad).collect()] == [(30, "late")]
    assert [spark.read.parquet(f"{out}-records/open/epoch={epoch}").count() for epoch in range(4)] == [2, 1, 1, 2]


def test_event_time_join_matches_same_window(spark, scratch):
    rows = _contact_rows([(100, "ann\tN\t0"), (101, "ann\t01\t1"), (101, "cy\tN\t0"), (102, "cy\t04\t1")])
    src, cp, out = (os.path.join(scratch, p) for p in ("src", "cp", "out"))
    logs.write_batches(src, [rows[:2], rows[2:]])
    values = messages.contact_values(messages.stream_log(spark, src, max_files_per_trigger=1))
    run_available(jobs.event_time_contact_join(values, out, watermark="10 seconds"), cp)
    got = [(r["name"], r["address"], r["phone"]) for r in spark.read.parquet(out).collect()]
    assert got == [("ann", "N", "01")]


def _write_file(folder, name, content: bytes, mtime: float):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(content)
    os.utime(path, (mtime, mtime))


def test_folder_stream_reads_each_file_once_and_skips_hidden(spark, scratch, capsys):
    land, cp, text_root, typed_root = (os.path.join(scratch, p) for p in ("land", "cp", "text", "typed"))
    os.makedirs(land)
    # Made-up landing files for the test.
    _write_file(land, "20240301000000.txt", b"The mill sold 1,200 sacks.\nthe mill grew 7%", 1_709_251_200)
    _write_file(land, "_inflight.txt", b"ignored words", 1_709_251_200)
    _write_file(land, ".hidden.txt", b"ignored too", 1_709_251_200)
    rows = files.stream_folder(spark, land, max_files_per_trigger=1)
    run_available(jobs.saved_file_counts(rows, text_root, typed_root), cp)
    _write_file(land, "20240301000003.txt", b"\"It's the mill\"", 1_709_251_203)
    run_available(jobs.saved_file_counts(files.stream_folder(spark, land), text_root, typed_root), cp)
    typed = file_sinks.read_count_folders(spark, typed_root)
    got = {(brute.micros(r["batch_start"]) // 1_000_000 - 1_709_251_200, r["word"]): r["count"] for r in typed.collect()}
    assert got == {(0, "The"): 1, (0, "mill"): 2, (0, "sold"): 1, (0, "1,200"): 1, (0, "sacks."): 1,
                   (0, "the"): 1, (0, "grew"): 1, (0, "7%"): 1,
                   (2, '"It\'s'): 1, (2, "the"): 1, (2, 'mill"'): 1}
    text_lines = sorted(r["text"] for r in file_sinks.text_rows(spark, text_root).collect())
    assert "(1,200,1)" in text_lines and "(mill,2)" in text_lines
    assert "ignored" not in capsys.readouterr().out


def test_published_contacts_join_in_one_batch_only(spark, scratch):
    # Seven made-up contact messages: three addresses, then four phones (one without an address).
    addresses = ["ada\tMill Lane 4\t0", "ben\t青岛\t0", "cleo\tOld Quay\t0"]
    phones = ["ada\t0150-77\t1", "ben\t+49 30 5\t1", "cleo\t00123\t1", "dora\t999\t1"]
    expected = {"姓名:ada,地址:Mill Lane 4,电话:0150-77", "姓名:ben,地址:青岛,电话:+49 30 5",
                "姓名:cleo,地址:Old Quay,电话:00123"}
    for name, seconds in (("same", [0.1] * 7), ("split", [0.1] * 3 + [2.1] * 4)):
        src, cp, out, bad = (os.path.join(scratch, name, p) for p in ("src", "cp", "out", "bad"))
        logs.write_batches(src, [_contact_rows(list(zip(seconds, addresses + phones)))])
        values = messages.contact_values(messages.stream_log(spark, src))
        run_available(jobs.contact_join(values, out, bad, print_lines=False), cp)
        lines = {r["line"] for r in spark.read.parquet(out).collect()}
        assert lines == (expected if name == "same" else set())


def test_lines_of_control_characters(spark):
    # Made-up received lines: "sign=" followed by one character, control characters included.
    from rivulet.operators import words as word_ops

    received = ["sign=A", "sign= ", "sign=\t", "sign=", "", "sign=\x01"]
    df = spark.createDataFrame([(s,) for s in received], "line string")
    got = collections.Counter(r["word"] for r in word_ops.words(df).collect())
    assert got == collections.Counter(["sign=A", "sign=", "sign=\t", "sign=", "", "sign=\x01"])


def test_event_time_join_drops_state_behind_the_watermark(spark, scratch):
    src, cp, out = (os.path.join(scratch, p) for p in ("src", "cp", "out"))
    logs.write_batches(src, [_contact_rows([(100, "ann\tN\t0"), (100.5, "bo\tS\t0"), (101, "cy\t1\t1")]),
                             _contact_rows([(1000, "ann\tM\t0"), (1001, "ann\t02\t1")], first_offset=3)])
    values = messages.contact_values(messages.stream_log(spark, src, max_files_per_trigger=1))
    query = run_available(jobs.event_time_contact_join(values, out, watermark="10 seconds"), cp)
    last = query.recentProgress[-1]["stateOperators"][0]
    assert last["numRowsRemoved"] >= 3 and last["numRowsTotal"] <= 2
    assert [(r["name"], r["address"], r["phone"]) for r in spark.read.parquet(out).collect()] == [("ann", "M", "02")]


def test_contact_join_can_stop_on_malformed_records(spark, scratch):
    import pytest
    from pyspark.errors import StreamingQueryException

    # Made-up contact records for the test, one deliberately malformed.
    src, cp, out, bad = (os.path.join(scratch, p) for p in ("src", "cp", "out", "bad"))
    logs.write_batches(src, [_contact_rows([(0, "ann\tN\t0"), (0.5, "ann\t1\tx")])])
    values = messages.contact_values(messages.stream_log(spark, src))
    with pytest.raises(StreamingQueryException, match="malformed"):
        run_available(jobs.contact_join(values, out, bad, print_lines=False, on_malformed="fail"), cp)
    assert [r["reason"] for r in spark.read.parquet(bad).collect()] == ["bad_tag"]


def test_late_tokens_count_in_the_windows_still_open(spark, scratch):
    src, cp, out = (os.path.join(scratch, p) for p in ("src", "cp", "out"))
    base = brute.micros(logs.BASE)
    # After second 25 the windows from -20 (to 10) and -10 (to 20) are closed, and the one from 0 is open.
    logs.write_batches(src, [logs.log_rows([(1, "a"), (25, "b")]), logs.log_rows([(2, "a late")], first_offset=2),
                             logs.log_rows([(70, "c")], first_offset=3)])
    run_available(jobs.sliding_word_counts(_lines(spark, src), out, watermark="0 seconds", mode="append", dump=False), cp)
    got = sorted(((brute.micros(r["window_start"]) - base) // 1_000_000, r["word"], r["count"])
                 for r in jobs.read_epochs(spark, out, WINDOW_SCHEMA).collect())
    assert got == [(-20, "a", 1), (-10, "a", 1), (0, "a", 2), (0, "b", 1), (0, "late", 1), (10, "b", 1), (20, "b", 1)]
    # What is kept between micro-batches is a count per slide, and none of closed windows.
    kept = spark.read.parquet(f"{out}-panes/open").where("epoch = 2")
    assert [(r["word"], r["count"]) for r in kept.collect()] == [("c", 1)]
