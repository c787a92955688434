"""Message-log jobs against plain-Python statements of their results, on the odd tables
(nulls, repeated rows and keys, invalid UTF-8, malformed records)."""

from __future__ import annotations

import collections
import os

import pytest

from rivulet.plans import exports, feed, replays
from tests import brute


@pytest.fixture(scope="module")
def log_rows(odd_dir):
    return brute.rows(os.path.join(odd_dir, "feed_messages.parquet"))


def _us(ts):
    return brute.micros(ts)


def test_word_count_matches_plain_count(spark, odd_dir, log_rows):
    got = {r["word"]: r["count"] for r in feed.word_count(spark, odd_dir).collect()}
    expected = brute.word_count(log_rows)
    assert got == dict(expected)
    assert sum(got.values()) == sum(expected.values())


def test_topic_word_count_per_batch(spark, odd_dir, log_rows):
    got = {(_us(r["batch_start"]), r["word"]): r["count"] for r in feed.topic_word_count(spark, odd_dir).collect()}
    assert got == dict(brute.batch_word_count(log_rows))


def test_streamed_batch_counts_equal_table_form(spark, odd_dir):
    streamed = replays.topic_word_count(spark, odd_dir, preview=False)
    table = feed.topic_word_count(spark, odd_dir)
    assert streamed.exceptAll(table).count() == 0 and table.exceptAll(streamed).count() == 0


def test_lines_read_keeps_values_whole(spark, odd_dir, log_rows):
    got = {(r["partition"], r["offset"]): r["line"] for r in feed.topic_lines_read(spark, odd_dir).collect()}
    expected = {(r["partition"], r["offset"]): brute.decode(r["value"])
                for r in log_rows if r["topic"] == "text-lines"}
    assert got == expected


def test_line_tokenize_positions(spark, odd_dir, log_rows):
    got = collections.Counter((r["partition"], r["offset"], r["pos"], r["token"])
                              for r in feed.line_tokenize(spark, odd_dir).collect())
    expected = collections.Counter()
    for r in brute.text_lines(log_rows):
        for i, t in enumerate(brute.jsplit(brute.decode(r["value"]), " ")):
            expected[(r["partition"], r["offset"], i, t)] += 1
    assert got == expected


def test_tumbling_message_count_sums_to_rows(spark, odd_dir, log_rows):
    got = {(r["topic"], _us(r["batch_start"])): r["count"]
           for r in feed.tumbling_message_count(spark, odd_dir).collect()}
    expected = collections.Counter((r["topic"], brute.bucket(r["timestamp"], 2)) for r in log_rows)
    assert got == dict(expected)
    assert sum(got.values()) == len(log_rows)


def test_running_history_last_row_is_total(spark, odd_dir, log_rows):
    hist = feed.running_word_count_history(spark, odd_dir).collect()
    per_batch = brute.batch_word_count(log_rows)
    running = collections.Counter()
    expected = {}
    for (b, w) in sorted(per_batch):
        running[w] += per_batch[(b, w)]
        expected[(b, w)] = running[w]
    assert {(_us(r["batch_start"]), r["word"]): r["count"] for r in hist} == expected


def test_sliding_counts_three_windows_per_token(spark, odd_dir, log_rows):
    got = {(_us(r["window_start"]), r["word"]): r["count"] for r in feed.sliding_word_count(spark, odd_dir).collect()}
    expected = collections.Counter()
    for r in brute.text_lines(log_rows):
        pane = brute.bucket(r["timestamp"], 10)
        for w in brute.jsplit(brute.decode(r["value"]), " "):
            for k in range(3):
                expected[(pane - k * 10_000_000, w)] += 1
    assert got == dict(expected)
    assert sum(got.values()) == 3 * sum(brute.word_count(log_rows).values())


def test_parse_quarantine_route_validate(spark, odd_dir, log_rows):
    parsed = {(r["partition"], r["offset"]): brute.parse_record(r["value"]) for r in brute.contacts(log_rows)}
    got_parse = {(r["partition"], r["offset"]): (r["name"], r["payload"], r["tag"])
                 for r in feed.tagged_record_parse(spark, odd_dir).collect()}
    assert got_parse == {k: v[1:] for k, v in parsed.items() if v[0] not in ("null_value", "missing_field", "bad_tag")}
    got_bad = {(r["partition"], r["offset"]): r["reason"] for r in feed.tagged_record_quarantine(spark, odd_dir).collect()}
    assert got_bad == {k: v[0] for k, v in parsed.items() if v[0] in ("null_value", "missing_field", "bad_tag")}
    got_route = {(r["partition"], r["offset"]): (r["name"], r["payload"], r["route"])
                 for r in feed.tagged_record_route(spark, odd_dir).collect()}
    assert got_route == {k: (v[1], v[2], v[0]) for k, v in parsed.items() if v[0] in ("address", "phone")}
    got_reasons = {r["reason"]: r["count"] for r in feed.tagged_record_validate(spark, odd_dir).collect()}
    assert got_reasons == dict(collections.Counter(v[0] for v in parsed.values()))
    assert sum(got_reasons.values()) == len(brute.contacts(log_rows))


def _brute_join(log_rows):
    sides = collections.defaultdict(lambda: ([], []))
    for r in brute.contacts(log_rows):
        reason, name, payload, _ = brute.parse_record(r["value"])
        if reason in ("address", "phone"):
            sides[(brute.bucket(r["timestamp"], 2), name)][reason == "phone"].append(payload)
    out = collections.Counter()
    for (b, name), (addrs, phones) in sides.items():
        for a in addrs:
            for p in phones:
                out[(b, name, a, p)] += 1
    return out


def test_contact_batch_join_pairs_within_batch(spark, odd_dir, log_rows):
    got = collections.Counter((_us(r["batch_start"]), r["name"], r["address"], r["phone"])
                              for r in feed.contact_batch_join(spark, odd_dir).collect())
    assert got == _brute_join(log_rows)


def test_topic_contact_join_lines(spark, odd_dir, log_rows):
    got = collections.Counter((_us(r["batch_start"]), r["line"])
                              for r in replays.topic_contact_join(spark, odd_dir, print_lines=False).collect())
    expected = collections.Counter()
    for (b, n, a, p), k in _brute_join(log_rows).items():
        expected[(b, f"姓名:{n},地址:{a},电话:{p}")] += k
    assert got == expected


def test_keyed_state_counts(spark, odd_dir, log_rows):
    per = collections.Counter()
    for r in brute.contacts(log_rows):
        reason, name, _, _ = brute.parse_record(r["value"])
        if reason in ("address", "phone"):
            per[(brute.bucket(r["timestamp"], 2), name)] += 1
    running = collections.Counter()
    expected = {}
    for (b, n) in sorted(per, key=lambda k: (k[1], k[0])):
        running[n] += per[(b, n)]
        expected[(b, n)] = running[n]
    got = {(_us(r["batch_start"]), r["name"]): r["count"]
           for r in replays.keyed_state_record_count(spark, odd_dir).collect()}
    assert got == expected
    assert got == {(_us(r["batch_start"]), r["name"]): r["count"]
                   for r in feed.keyed_record_totals(spark, odd_dir).collect()}


def test_running_snapshot_and_merge_table(spark, odd_dir, log_rows):
    total = dict(brute.word_count(log_rows))
    snap = {r["word"]: r["count"] for r in replays.topic_running_word_count(spark, odd_dir).collect()}
    assert snap == total
    merged = replays.running_count_table_merge(spark, odd_dir).collect()
    last = {}
    for r in brute.text_lines(log_rows):
        for w in brute.jsplit(brute.decode(r["value"]), " "):
            last[w] = max(last.get(w, 0), brute.bucket(r["timestamp"], 2))
    assert {r["word"]: (r["count"], _us(r["last_batch"])) for r in merged} == {
        w: (n, last[w]) for w, n in total.items()}


def test_exports_read_back_equal_counts(spark, scratch):
    # Made-up messages for the test: words with commas, parentheses, tabs and carriage returns.
    log = tables_with_log(scratch, [
        (0.5, b"a,b (c) a,b"), (1.9, b"x\t y\r"), (2.0, b"(1,200,1) ,"), (2.1, None),
        (7.0, b""), (7.5, b"   "), (9.9, b"\xff\xfe bad"), (9.95, b"a,b"),
    ])
    expected = dict(brute.batch_word_count(log))
    back = {(_us(r["batch_start"]), r["word"]): r["count"] for r in exports.count_text_readback(spark, scratch).collect()}
    assert back == expected
    texts = collections.Counter((_us(r["batch_start"]), r["text"]) for r in exports.count_text_export(spark, scratch).collect())
    assert texts == collections.Counter({(b, f"({w},{n})"): 1 for (b, w), n in expected.items()})
    typed = {(_us(r["batch_start"]), r["word"]): r["count"]
             for r in exports.count_parquet_export(spark, scratch).collect()}
    assert typed == expected
    backfill = {(_us(r["batch_start"]), r["word"]): r["count"]
                for r in exports.batch_count_backfill(spark, scratch).collect()}
    assert backfill == expected


def test_backfill_replaces_only_its_range(spark, scratch):
    base = tables_with_log(scratch, [(0.5, b"a b"), (2.5, b"c"), (4.5, b"d d")])[0]["timestamp"]
    t0 = brute.bucket(base, 2)
    root = os.path.join(scratch, "store")
    exports.backfill_counts(spark, scratch, root, t0, t0 + 6_000_000)
    before = sorted(os.listdir(root))
    tables_with_log(scratch, [(0.5, b"a b"), (2.5, b"e e"), (4.5, b"d d")])
    again = exports.backfill_counts(spark, scratch, root, t0 + 2_000_000, t0 + 4_000_000)
    assert {(r["word"], r["count"]) for r in again.collect()} == {("e", 2)}
    assert sorted(os.listdir(root)) == before
    everything = {(_us(r["batch_start"]) - t0, r["word"], r["count"]) for r in
                  exports.file_sinks.read_count_folders(spark, root).collect()}
    assert everything == {(0, "a", 1), (0, "b", 1), (2_000_000, "e", 2), (4_000_000, "d", 2)}
    # Running the same backfill again leaves the same folders and rows.
    exports.backfill_counts(spark, scratch, root, t0 + 2_000_000, t0 + 4_000_000)
    assert sorted(os.listdir(root)) == before
    assert {(_us(r["batch_start"]) - t0, r["word"], r["count"]) for r in
            exports.file_sinks.read_count_folders(spark, root).collect()} == everything


def tables_with_log(folder: str, messages: list[tuple[float, bytes | None]]) -> list[dict]:
    """Write a text-lines log of (second, value) messages as the folder's feed_messages table."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from datetime import datetime, timedelta, timezone

    base = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = [
        {"key": None, "value": v, "topic": "text-lines", "partition": 0, "offset": i,
         "timestamp": base + timedelta(seconds=s), "timestampType": 0}
        for i, (s, v) in enumerate(messages)
    ]
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, "feed_messages.parquet"))
    return rows


def test_replay_of_a_table_stored_as_a_folder(spark, odd_dir, scratch, log_rows):
    log = spark.read.parquet(os.path.join(odd_dir, "feed_messages.parquet"))
    log.repartition(3).write.parquet(os.path.join(scratch, "feed_messages.parquet"))
    snap = {r["word"]: r["count"] for r in replays.topic_running_word_count(spark, scratch).collect()}
    assert snap == dict(brute.word_count(log_rows))


def test_streamed_history_equals_batch_history(spark, odd_dir):
    streamed = replays.running_word_count_history(spark, odd_dir)
    table = feed.running_word_count_history(spark, odd_dir)
    assert streamed.exceptAll(table).count() == 0 and table.exceptAll(streamed).count() == 0


def test_streamed_lines_equal_stored_lines(spark, odd_dir):
    streamed = replays.topic_lines_read(spark, odd_dir)
    table = feed.topic_lines_read(spark, odd_dir)
    assert streamed.count() == table.count()
    assert streamed.exceptAll(table).count() == 0 and table.exceptAll(streamed).count() == 0


def test_replays_are_exact_when_batches_straddle_micro_batches(spark, odd_dir, scratch):
    # Spread every 2-second batch over five files, read one file per micro-batch.
    log = spark.read.parquet(os.path.join(odd_dir, "feed_messages.parquet"))
    log.repartition(5).write.parquet(os.path.join(scratch, "feed_messages.parquet"))
    table = feed.topic_word_count(spark, odd_dir)
    streamed = replays.topic_word_count(spark, scratch, preview=False, max_files_per_trigger=1)
    assert streamed.exceptAll(table).count() == 0 and table.exceptAll(streamed).count() == 0
    history = feed.running_word_count_history(spark, odd_dir)
    streamed = replays.running_word_count_history(spark, scratch, lateness=None, max_files_per_trigger=1)
    assert streamed.exceptAll(history).count() == 0 and history.exceptAll(streamed).count() == 0
    totals = feed.keyed_record_totals(spark, odd_dir)
    streamed = replays.keyed_state_record_count(spark, scratch, max_files_per_trigger=1)
    assert streamed.exceptAll(totals).count() == 0 and totals.exceptAll(streamed).count() == 0
