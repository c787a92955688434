"""Small stored inputs that tests build: message logs, received lines and landing files."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

BASE = datetime(2024, 3, 1, tzinfo=timezone.utc)

LOG_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def at(seconds: float) -> datetime:
    return BASE + timedelta(seconds=seconds)


def log_rows(messages, topic: str = "text-lines", first_offset: int = 0) -> list[dict]:
    """Rows of (second after the base instant, value) messages on one topic."""
    out = []
    for i, (sec, value) in enumerate(messages):
        if isinstance(value, str):
            value = value.encode()
        out.append({"key": None, "value": value, "topic": topic, "partition": 0,
                    "offset": first_offset + i, "timestamp": at(sec), "timestampType": 0})
    return out


def write_log_file(path: str, rows: list[dict], mtime: float | None = None) -> None:
    pq.write_table(pa.Table.from_pylist(rows, schema=LOG_SCHEMA), path)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def write_batches(folder: str, batches: list[list[dict]], start: int = 0) -> None:
    """One log file per batch, modified one second apart so a file stream reads them in order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=start):
        write_log_file(os.path.join(folder, f"part-{i:04d}.parquet"), rows, mtime=1_700_000_000 + i)
