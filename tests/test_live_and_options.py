"""Live jobs that need no server, and the option sets of the Kafka and socket connectors."""

from __future__ import annotations

import os

import pytest

from rivulet.plans import run as batch_run
from rivulet.sinks import messages as message_sink
from rivulet.sources import messages, socket
from rivulet.streaming import live


def test_live_folder_job_counts_arriving_files(spark, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    # The landing file written below is made up for the test.
    query = live.folder_word_count_saved(spark, land, os.path.join(scratch, "text"), os.path.join(scratch, "typed"),
                                         os.path.join(scratch, "cp"), interval="1 second")
    try:
        with open(os.path.join(land, "20240301000000.txt"), "w") as fh:
            fh.write("b a b\n")
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r["word"], r["count"]) for r in spark.read.parquet(os.path.join(scratch, "typed")).collect()}
    assert got == {("a", 1), ("b", 2)}


def test_command_line_knows_every_job():
    assert set(live.JOBS) == {"socket-word-count", "topic-word-count", "topic-running-word-count",
                              "topic-contact-join", "folder-word-count-saved", "folder-running-word-count",
                              "socket-sliding-word-count"}
    with pytest.raises(SystemExit):
        live.main(["no-such-job", "--checkpoint", "/x"])


def test_kafka_source_options():
    opts = messages.kafka_source_options("b1:9092,b2:9092", ["text-lines", "contact-records"],
                                         max_offsets_per_trigger=1000, group_id_prefix="counts")
    assert opts == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "text-lines,contact-records",
                    "startingOffsets": "earliest", "failOnDataLoss": "true", "maxOffsetsPerTrigger": "1000",
                    "groupIdPrefix": "counts"}
    for managed in ("kafka.group.id", "kafka.enable.auto.commit", "kafka.value.deserializer"):
        with pytest.raises(ValueError):
            messages.kafka_source_options("b:9092", "t", **{managed: "x"})


def test_kafka_sink_and_socket_options():
    assert message_sink.kafka_sink_options("b:9092", "contact-records") == {
        "kafka.bootstrap.servers": "b:9092", "topic": "contact-records", "kafka.acks": "all"}
    assert socket.socket_source_options("localhost", 9999) == {
        "host": "localhost", "port": "9999", "includeTimestamp": "true"}


def test_message_schema_matches_the_kafka_source():
    assert [f.name for f in messages.MESSAGE_SCHEMA.fields] == [
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def test_batch_command_line_writes_a_result(spark, small_dir, scratch, capsys):
    from rivulet.plans import run

    run.main(["--list"])
    assert "word_count" in capsys.readouterr().out.split()
    out = os.path.join(scratch, "wc")
    run.run(spark, "tagged_union", small_dir, out)
    assert spark.read.parquet(out).count() == run.JOBS["tagged_union"](spark, small_dir).count()


def test_folder_lines_stream_skips_files_before_the_start(spark, scratch):
    from rivulet.sources import files
    from rivulet.streaming.runner import run_available

    land = os.path.join(scratch, "land")
    os.makedirs(land)
    # Made-up landing files for the test: one old, one new.
    for name, text, mtime in (("old.txt", "old words\n", 1_700_000_000), ("new.txt", "new\r\nwords", 1_700_000_100)):
        path = os.path.join(land, name)
        with open(path, "w", newline="") as fh:
            fh.write(text)
        os.utime(path, (mtime, mtime))
    lines = files.stream_folder_lines(spark, land, modified_after_us=1_700_000_050_000_000)
    out = os.path.join(scratch, "out")
    run_available(lines.writeStream.format("parquet").option("path", out), os.path.join(scratch, "cp"))
    assert sorted(r["line"] for r in spark.read.parquet(out).collect()) == ["new", "words"]


@pytest.mark.parametrize("job", sorted(batch_run.JOBS))
def test_every_batch_job_runs(spark, small_dir, job, capsys):
    df = batch_run.run(spark, job, small_dir)
    assert df.columns and df.count() > 0
