"""The end-to-end streaming jobs, wired to live sources, with a command line.

Each function starts a query on a live source and returns it; the caller
awaits or stops it. Every job cuts 2-second micro-batches by default, keeps
its progress in its own checkpoint folder and resumes from it when started
again on the same folder.

Command line::

    python -m rivulet.streaming.live socket-word-count --host h --port 9999 \\
        --out /shared/out --checkpoint /shared/cp
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.plans.feed import start_micros
from rivulet.session import get_session
from rivulet.sources import files, messages, socket
from rivulet.streaming import jobs
from rivulet.streaming.runner import BATCH_INTERVAL, start_live


def _topic(spark: SparkSession, servers: str, topic: str, start: str, max_offsets: int | None) -> DataFrame:
    """The records of ``topic``; a run without a checkpoint begins at ``start``.

    That is ``earliest``, ``latest``, offsets as JSON, or an ISO instant.
    """
    return messages.kafka_stream(spark, bootstrap_servers=servers, topics=topic, max_offsets_per_trigger=max_offsets,
                                 **start_options(start))


def start_options(start: str) -> dict[str, str]:
    """Source options for a start position. A partition without a record since the instant begins at its end."""
    if start in ("earliest", "latest") or start.startswith("{"):
        return {"starting_offsets": start}
    return {"starting_offsets": "latest", "startingTimestamp": str(start_micros(start) // 1000),
            "startingOffsetsByTimestampStrategy": "latest"}


def socket_word_count(spark: SparkSession, host: str, port: int, out: str, checkpoint: str,
                      interval: str = BATCH_INTERVAL) -> StreamingQuery:
    """Per-batch word counts of a text socket, previewed and stored per micro-batch."""
    lines = socket.lines(socket.socket_stream(spark, host, port))
    return start_live(jobs.batch_word_counts(lines, out), checkpoint, interval)


def topic_word_count(spark: SparkSession, servers: str, topic: str, out: str, checkpoint: str,
                     interval: str = BATCH_INTERVAL, max_offsets: int | None = None,
                     start: str = "latest") -> StreamingQuery:
    """Per-batch word counts of a text topic, previewed and stored per micro-batch."""
    lines = messages.lines(_topic(spark, servers, topic, start, max_offsets), name=None)
    return start_live(jobs.batch_word_counts(lines.select("ts", "line"), out), checkpoint, interval)


def topic_running_word_count(spark: SparkSession, servers: str, topic: str, table: str, checkpoint: str,
                             mode: str = "complete", interval: str = BATCH_INTERVAL,
                             max_offsets: int | None = None,
                     start: str = "latest") -> StreamingQuery:
    """Running word totals of a text topic, kept in state and stored in a table keyed by word."""
    lines = messages.lines(_topic(spark, servers, topic, start, max_offsets), name=None)
    return start_live(jobs.running_word_counts(lines.select("line"), table, mode), checkpoint, interval)


def topic_contact_join(spark: SparkSession, servers: str, topic: str, out: str, quarantine: str,
                       checkpoint: str, interval: str = BATCH_INTERVAL,
                       max_offsets: int | None = None,
                     start: str = "latest") -> StreamingQuery:
    """Join address and phone records of a name arriving in the same batch; print contact lines."""
    values = messages.contact_values(_topic(spark, servers, topic, start, max_offsets), name=None)
    return start_live(jobs.contact_join(values, out, quarantine), checkpoint, interval)


def folder_word_count_saved(spark: SparkSession, folder: str, text_out: str, typed_out: str,
                            checkpoint: str, interval: str = BATCH_INTERVAL,
                            max_files: int | None = None) -> StreamingQuery:
    """Per-batch word counts of files arriving in a folder: printed, saved as text and as typed files."""
    lines = files.stream_folder_lines(spark, folder, max_files_per_trigger=max_files)
    return start_live(jobs.saved_file_counts(lines, text_out, typed_out, lines_of=None), checkpoint, interval)


def folder_running_word_count(spark: SparkSession, folder: str, table: str, checkpoint: str,
                              mode: str = "complete", interval: str = BATCH_INTERVAL,
                              max_files: int | None = None) -> StreamingQuery:
    """Running word totals over files arriving in a folder, resumable.

    The folder source records the files it has read in the checkpoint, so a
    restart neither rereads a file (nor a rewrite of its path) nor misses one.
    """
    lines = files.stream_folder_lines(spark, folder, max_files_per_trigger=max_files)
    return start_live(jobs.running_word_counts(lines.select("line"), table, mode), checkpoint, interval)


def socket_sliding_word_count(spark: SparkSession, host: str, port: int, out: str, checkpoint: str,
                              watermark: str | None = None, interval: str = BATCH_INTERVAL) -> StreamingQuery:
    """Word counts over 30-second windows sliding by 10 seconds, each result dumped in full.

    Lines are stamped with their receive time. Without a watermark every
    window is kept and re-emitted (complete mode); with one, each window is
    emitted once it closes and its state dropped (append mode).
    """
    lines = socket.lines(socket.socket_stream(spark, host, port))
    mode = "append" if watermark else "complete"
    return start_live(jobs.sliding_word_counts(lines, out, watermark=watermark, mode=mode), checkpoint, interval)


JOBS = {
    "socket-word-count": socket_word_count,
    "topic-word-count": topic_word_count,
    "topic-running-word-count": topic_running_word_count,
    "topic-contact-join": topic_contact_join,
    "folder-word-count-saved": folder_word_count_saved,
    "folder-running-word-count": folder_running_word_count,
    "socket-sliding-word-count": socket_sliding_word_count,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rivulet.streaming.live", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--host")
    parser.add_argument("--port", type=int)
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--topic")
    parser.add_argument("--folder")
    parser.add_argument("--out")
    parser.add_argument("--text-out")
    parser.add_argument("--typed-out")
    parser.add_argument("--table")
    parser.add_argument("--quarantine")
    parser.add_argument("--watermark")
    parser.add_argument("--mode", choices=["complete", "update"], help="output mode of running totals")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--interval", default=BATCH_INTERVAL)
    parser.add_argument("--max-offsets", type=int, help="at most this many Kafka records per micro-batch")
    parser.add_argument("--start", help="where a first run begins: latest (default), earliest, offsets as JSON, or an ISO instant")
    parser.add_argument("--max-files", type=int, help="at most this many new files per micro-batch")
    args = parser.parse_args(argv)
    spark = get_session(f"rivulet-{args.job}")
    given = {k: v for k, v in vars(args).items() if v is not None and k != "job"}
    fn = JOBS[args.job]
    wanted = fn.__code__.co_varnames[1:fn.__code__.co_argcount]
    query = fn(spark, **{k: given[k] for k in wanted if k in given})
    query.awaitTermination()


if __name__ == "__main__":
    main()
