"""Starting streaming queries: live, or as a bounded replay of what is available.

Every query runs with its own checkpoint folder. Restarting on the same
folder resumes from the last committed micro-batch: sources continue from
their recorded offsets or file lists and stateful operators from their
state, so nothing is read twice or missed.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_INTERVAL = "2 seconds"


def start_live(writer: DataStreamWriter, checkpoint: str, interval: str = BATCH_INTERVAL,
               name: str | None = None) -> StreamingQuery:
    """Start a query that cuts a micro-batch every ``interval``; the caller awaits or stops it."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source's rate limits give, then stop."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
