"""Plain-Python statements of the job results, row by row, for comparison in tests.

Slow and single-machine on purpose: each rule is written the obvious way.
"""

from __future__ import annotations

import collections
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def jsplit(s: str, sep: str) -> list[str]:
    """The JDK's String.split for a one-character separator."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(b) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", "replace")


def micros(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    d = ts - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def bucket(ts: datetime, seconds: int) -> int:
    """Start of the epoch-aligned bucket, in microseconds."""
    step = seconds * 1_000_000
    return (micros(ts) // step) * step


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def text_lines(feed: list[dict]) -> list[dict]:
    return [r for r in feed if r["topic"] == "text-lines" and r["value"] is not None]


def word_count(feed: list[dict]) -> collections.Counter:
    c = collections.Counter()
    for r in text_lines(feed):
        c.update(jsplit(decode(r["value"]), " "))
    return c


def batch_word_count(feed: list[dict]) -> collections.Counter:
    c = collections.Counter()
    for r in text_lines(feed):
        b = bucket(r["timestamp"], 2)
        for w in jsplit(decode(r["value"]), " "):
            c[(b, w)] += 1
    return c


_TAG = re.compile(r"\A[+-]?[0-9]+\Z")


def parse_record(value) -> tuple[str, str | None, str | None, int | None]:
    """(reason, name, payload, tag) of one contact record."""
    if value is None:
        return ("null_value", None, None, None)
    fields = jsplit(decode(value), "\t")
    if len(fields) < 3:
        return ("missing_field", None, None, None)
    t = fields[2]
    if not _TAG.match(t) or not (-(2**31) <= int(t) < 2**31):
        return ("bad_tag", None, None, None)
    tag = int(t)
    reason = {0: "address", 1: "phone"}.get(tag, "other_tag")
    return (reason, fields[0], fields[1], tag)


def contacts(feed: list[dict]) -> list[dict]:
    return [r for r in feed if r["topic"] == "contact-records"]


def file_lines(files: list[dict]) -> list[tuple]:
    """(path, modificationTime, line_no, line) of visible files, each path at its earliest version."""
    first: dict[str, dict] = {}
    for f in files:
        name = f["path"].rsplit("/", 1)[-1]
        if name.startswith("_") or name.startswith("."):
            continue
        if f["path"] not in first or f["modificationTime"] < first[f["path"]]["modificationTime"]:
            first[f["path"]] = f
    out = []
    for f in first.values():
        text = bytes(f["content"]).decode("utf-8", "replace")
        if text.startswith("\ufeff"):
            text = text[1:]
        if text == "":
            continue
        text = re.sub(r"(\r\n|\r|\n)\Z", "", text, count=1)
        for i, line in enumerate(re.split(r"\r\n|\r|\n", text)):
            out.append((f["path"], f["modificationTime"], i + 1, line))
    return out
