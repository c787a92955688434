"""Run one job over a folder of stored tables and write its result as Parquet.

Command line::

    python -m rivulet.plans.run word_count --tables /data/tables --out /data/results/word_count
    python -m rivulet.plans.run contact_publish_report --tables /data/tables --servers broker:9092 --topic contacts
    python -m rivulet.plans.run --list
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans import contacts, exports, feed, landing, relay, replays, socket
from rivulet.session import get_session

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "word_count": feed.word_count,
    "topic_word_count": feed.topic_word_count,
    "topic_word_count_stream": replays.topic_word_count,
    "topic_running_word_count": replays.topic_running_word_count,
    "topic_contact_join": replays.topic_contact_join,
    "topic_lines_read": feed.topic_lines_read,
    "line_tokenize": feed.line_tokenize,
    "tumbling_message_count": feed.tumbling_message_count,
    "running_word_count_history": feed.running_word_count_history,
    "running_word_count_history_stream": replays.running_word_count_history,
    "running_count_table_merge": replays.running_count_table_merge,
    "sliding_word_count": feed.sliding_word_count,
    "sliding_word_count_watermarked": replays.sliding_word_count_watermarked,
    "keyed_state_record_count": replays.keyed_state_record_count,
    "keyed_record_totals": feed.keyed_record_totals,
    "tagged_record_parse": feed.tagged_record_parse,
    "tagged_record_quarantine": feed.tagged_record_quarantine,
    "tagged_record_route": feed.tagged_record_route,
    "tagged_record_validate": feed.tagged_record_validate,
    "contact_batch_join": feed.contact_batch_join,
    "contact_event_time_join": replays.contact_event_time_join,
    "batch_count_backfill": exports.batch_count_backfill,
    "count_text_export": exports.count_text_export,
    "count_text_readback": exports.count_text_readback,
    "count_parquet_export": exports.count_parquet_export,
    "contact_publish": contacts.contact_publish,
    "contact_publish_report": contacts.contact_publish_report,
    "tagged_union": contacts.tagged_union,
    "socket_word_count": socket.socket_word_count,
    "socket_running_word_count": replays.socket_running_word_count,
    "socket_sliding_word_count": replays.socket_sliding_word_count,
    "socket_tumbling_line_count": socket.socket_tumbling_line_count,
    "batch_full_dump": socket.batch_full_dump,
    "message_retries_removed": feed.message_retries_removed,
    "contact_unmatched_records": feed.contact_unmatched_records,
    "topic_word_count_from_start": feed.topic_word_count_from_start,
    "contact_directory": replays.contact_directory,
    "topic_word_count_late_rows": replays.topic_word_count_late_rows,
    "late_line_quarantine": relay.late_line_quarantine,
    "contact_match_live": relay.contact_match_live,
    "running_totals_restored": replays.running_totals_restored,
    "micro_batch_timings": replays.micro_batch_timings,
    "console_preview": socket.console_preview,
    "file_lines_read": replays.file_lines_read,
    "file_lines_read_new_only": landing.file_lines_read_new_only,
    "file_word_count_saved": replays.file_word_count_saved,
    "file_running_word_count": replays.file_running_word_count,
    "file_running_word_count_stream": replays.file_running_word_count_stream,
    "file_sliding_word_count": landing.file_sliding_word_count,
    "file_batch_counts": landing.file_batch_counts,
}
#: Jobs that publish to Kafka if they are given its servers.
PUBLISHING = ("contact_publish", "contact_publish_report")


def run(spark: SparkSession, job: str, tables: str, out: str | None = None, **options: str) -> DataFrame:
    """Run ``job`` over ``tables``; with ``out`` write the result there (replacing it)."""
    result = JOBS[job](spark, tables, **options)
    if out:
        result.write.mode("overwrite").parquet(out)
    return result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rivulet.plans.run", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("--tables", help="folder holding the stored tables")
    parser.add_argument("--out", help="folder to write the result to (Parquet)")
    parser.add_argument("--servers", help="Kafka bootstrap servers to publish to (default: a stored log)")
    parser.add_argument("--topic", help="topic to publish to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if not args.tables:
        parser.error("--tables is required")
    options = {name: value for name in ("servers", "topic") if (value := getattr(args, name))}
    if options and args.job not in PUBLISHING:
        parser.error(f"--servers and --topic are for {' and '.join(PUBLISHING)}")
    spark = get_session(f"rivulet-{args.job}")
    result = run(spark, args.job, args.tables, args.out, **options)
    if not args.out:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
