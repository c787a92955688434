"""Landing-folder, socket and contact jobs on the odd tables, against plain Python and SQL."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from rivulet.plans import contacts, landing, replays, socket
from rivulet.sinks import console
from tests import brute


def _us(ts):
    return brute.micros(ts)


@pytest.fixture(scope="module")
def inventory(odd_dir):
    return brute.rows(os.path.join(odd_dir, "inbox_files.parquet"))


def test_file_lines_read(spark, odd_dir, inventory):
    got = collections.Counter((r["path"], _us(r["modification_time"]), r["line_no"], r["line"])
                              for r in landing.file_lines_read(spark, odd_dir).collect())
    expected = collections.Counter((p, _us(m), n, line) for p, m, n, line in brute.file_lines(inventory))
    assert got == expected


def test_file_lines_new_only(spark, odd_dir, inventory):
    start = landing.midpoint_us(spark, odd_dir)
    got = collections.Counter((r["path"], r["line_no"], r["line"])
                              for r in landing.lines_modified_after(spark, odd_dir, start).collect())
    newer = [f for f in inventory if _us(f["modificationTime"]) > start]
    assert got == collections.Counter((p, n, line) for p, _, n, line in brute.file_lines(newer))


def test_file_counts_by_batch_window_and_total(spark, odd_dir, inventory):
    lines = brute.file_lines(inventory)
    per_batch, total, windows = collections.Counter(), collections.Counter(), collections.Counter()
    for _, m, _, line in lines:
        for w in brute.jsplit(line, " "):
            per_batch[(brute.bucket(m, 2), w)] += 1
            total[w] += 1
            for k in range(3):
                windows[(brute.bucket(m, 10) - k * 10_000_000, w)] += 1
    saved = {(_us(r["batch_start"]), r["word"]): r["count"]
             for r in replays.file_word_count_saved(spark, odd_dir, preview=False).collect()}
    assert saved == dict(per_batch)
    assert {(_us(r["batch_start"]), r["word"]): r["count"]
            for r in landing.file_batch_counts(spark, odd_dir).collect()} == dict(per_batch)
    assert {r["word"]: r["count"] for r in landing.file_running_word_count(spark, odd_dir).collect()} == dict(total)
    assert {(_us(r["window_start"]), r["word"]): r["count"]
            for r in landing.file_sliding_word_count(spark, odd_dir).collect()} == dict(windows)


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("socket_lines", "contact_addresses", "contact_phones"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    return con


def _same(rows, expected):
    def norm(v):
        if hasattr(v, "astimezone"):
            return _us(v)
        return v
    return collections.Counter(tuple(norm(x) for x in r) for r in rows) == collections.Counter(
        tuple(norm(x) for x in r) for r in expected)


def test_socket_jobs_equal_their_sql(spark, odd_dir, duck):
    assert _same(socket.socket_word_count(spark, odd_dir, preview=False).collect(),
                 duck.execute(socket.SOCKET_WORD_COUNT_SQL).fetchall())
    assert _same(replays.socket_word_count(spark, odd_dir, preview=False).collect(),
                 duck.execute(socket.SOCKET_WORD_COUNT_SQL).fetchall())
    assert _same(socket.socket_tumbling_line_count(spark, odd_dir).collect(),
                 duck.execute(socket.SOCKET_TUMBLING_LINE_COUNT_SQL).fetchall())
    assert _same(replays.socket_running_word_count(spark, odd_dir).collect(),
                 duck.execute(socket.SOCKET_RUNNING_WORD_COUNT_SQL).fetchall())
    assert _same(replays.socket_sliding_word_count(spark, odd_dir, dump=False).collect(),
                 duck.execute(socket.SOCKET_SLIDING_WORD_COUNT_SQL).fetchall())


def test_preview_shows_batches_with_words_and_dump_all(spark, odd_dir, capsys):
    counts = socket.batch_counts(spark, odd_dir)
    per_batch = collections.Counter(_us(r["batch_start"]) for r in counts.collect())
    shown = socket.console_preview(spark, odd_dir).collect()
    assert collections.Counter(_us(r["batch_start"]) for r in shown) == {
        b: min(10, n) for b, n in per_batch.items()}
    full = {(_us(r["batch_start"]), r["word"]): r["count"] for r in counts.collect()}
    assert all(full[(_us(r["batch_start"]), r["word"])] == r["count"] for r in shown)
    received = {brute.bucket(r["timestamp"], 2) for r in brute.rows(os.path.join(odd_dir, "socket_lines.parquet"))}
    out = capsys.readouterr().out
    assert out.count("Time: ") == len(per_batch)  # a batch without words has no preview

    assert set(per_batch) < received  # some batches hold only lines of spaces
    dump = socket.batch_full_dump(spark, odd_dir).collect()
    texts = collections.Counter(r["text"] for r in dump)
    assert texts[console.BEGIN_BANNER] == texts[console.END_BANNER] == len(received)
    assert len(dump) == len(full) + 2 * len(received)
    printed = capsys.readouterr().out.splitlines()
    assert printed.count(console.BEGIN_BANNER) == len(received)
    depth = 0
    for line in printed:
        if line == console.BEGIN_BANNER:
            depth += 1
        elif line == console.END_BANNER:
            depth -= 1
        else:
            assert depth == 1
        assert depth in (0, 1)


def test_tagged_union_and_publish(spark, odd_dir, duck):
    union = contacts.tagged_union(spark, odd_dir).collect()
    assert _same(union, duck.execute(contacts.TAGGED_UNION_SQL).fetchall())
    published = contacts.contact_publish(spark, odd_dir).collect()
    ok = [r for r in union if r["name"] is not None and r["payload"] is not None
          and "\t" not in r["name"] and "\t" not in r["payload"]]
    assert collections.Counter((r["key"], r["value"]) for r in published) == collections.Counter(
        (r["name"], f"{r['name']}\t{r['payload']}\t{r['tag']}") for r in ok)
    for r in published:
        assert brute.parse_record(r["value"].encode())[1:] == tuple(
            [r["value"].split("\t")[0], r["value"].split("\t")[1], int(r["value"].split("\t")[2])])


def test_text_source_lines_equal_whole_file_lines(spark, scratch, inventory):
    from rivulet.sources import files

    # Write the odd inventory's earliest visible versions as real files (made-up landing folder).
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    firsts = {}
    for f in inventory:
        name = f["path"].rsplit("/", 1)[-1]
        if not (name.startswith("_") or name.startswith(".")):
            if f["path"] not in firsts or f["modificationTime"] < firsts[f["path"]]["modificationTime"]:
                firsts[f["path"]] = f
    for i, f in enumerate(firsts.values()):
        with open(os.path.join(land, f"{i:05d}.txt"), "wb") as fh:
            fh.write(bytes(f["content"]))
    whole = collections.Counter(r["line"] for r in files.lines(files.read_folder(spark, land)).collect())
    split = collections.Counter(r["line"] for r in files.read_folder_lines(spark, land).collect())
    assert split == whole
