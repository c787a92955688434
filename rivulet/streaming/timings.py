"""A stored log of how long micro-batches take, to see whether live jobs keep within their interval."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from rivulet.sinks.published import locate

_LOGGED = "job string, run string, micro_batch long, started string, duration_ms long, rows long, state_rows long, state_bytes long"


class TimingLog(StreamingQueryListener):
    """Writes a small file per finished micro-batch of every streaming query in the session."""

    def __init__(self, root: str) -> None:
        self.store, self.at = locate(root)
        self.store.create_dir(self.at, recursive=True)
        self.running, self.changed = 0, threading.Condition()

    def _count(self, change: int) -> None:
        with self.changed:
            self.running += change
            self.changed.notify_all()

    def onQueryStarted(self, event) -> None:
        self._count(1)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        state = progress.stateOperators
        row = {"job": progress.name or str(progress.id), "run": str(progress.runId), "micro_batch": progress.batchId,
               "started": progress.timestamp, "duration_ms": progress.batchDuration, "rows": progress.numInputRows,
               "state_rows": sum(part.numRowsTotal for part in state), "state_bytes": sum(part.memoryUsedBytes for part in state)}
        with self.store.open_output_stream(f"{self.at}/{progress.runId}-{progress.batchId}.json") as file:
            file.write(json.dumps(row).encode())

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._count(-1)

    def wait(self, seconds: float = 60) -> None:
        """Waits until the last event of every query has come; they follow the queries with a short delay."""
        with self.changed:
            self.changed.wait_for(lambda: not self.running, seconds)


@contextmanager
def timed(spark: SparkSession, root: str) -> Iterator[None]:
    """Logs the micro-batches of all queries that run inside this block to ``root``."""
    log = TimingLog(root)
    spark.streams.addListener(log)
    try:
        yield
        log.wait()
    finally:
        spark.streams.removeListener(log)


def read_timings(spark: SparkSession, root: str, interval_ms: int = 2000) -> DataFrame:
    """Each logged micro-batch: when it started, its duration, rows a second, state size, and whether it kept ``within`` the interval."""
    logged = spark.read.schema(_LOGGED).json(root)
    return logged.select("job", "run", "micro_batch", F.to_timestamp("started").alias("started"), "duration_ms", "rows",
                         F.try_divide(1000 * F.col("rows"), F.col("duration_ms")).alias("rows_per_second"), "state_rows", "state_bytes",
                         (F.col("duration_ms") <= interval_ms).alias("within"))
