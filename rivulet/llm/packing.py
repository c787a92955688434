"""Packing documents into training sequences by multiway number differencing.

Differencing (Karmarkar and Karp) starts with one partial partition per piece and
merges the two with the largest imbalance, fullest window onto emptiest, until one partition
with nearly equal windows is left. If a window exceeds the capacity, the number of windows
rises and the merging starts again.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rivulet.llm.texts import blocks, keyed_texts
from rivulet.llm.tokens import encoder


def differenced(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size, such that the sums of the windows are nearly equal."""
    if windows == 1 or not len(sizes):
        return np.zeros(len(sizes), np.int64)
    order = count()
    heap, merges = [], []
    for size in sizes.tolist():
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, next(order), sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, most = heapq.heappop(heap)
        _, b, next_most = heapq.heappop(heap)
        sums = most + next_most[::-1]
        rank = np.argsort(-sums, kind="stable")
        sums = sums[rank]
        merges.append((a, b, rank))
        heapq.heappush(heap, (int(sums[-1] - sums[0]), next(order), sums))
    # From the last merge back: slot i of a merged partition is slot i of the first and
    # slot windows - 1 - i of the second, before the sums were ranked.
    slots = {heap[0][1]: np.arange(windows)}
    found = np.zeros(len(sizes), np.int64)
    for at in range(len(merges) - 1, -1, -1):
        a, b, rank = merges[at]
        placed = np.empty(windows, np.int64)
        placed[rank] = slots.pop(len(sizes) + at)
        for part, own in ((a, placed), (b, placed[::-1])):
            if part < len(sizes):
                found[part] = own[0]
            else:
                slots[part] = own
    return found


def near_equal_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, none over ``capacity``, in as few windows as differencing allows."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found = differenced(sizes, windows)
        most = int(np.bincount(found, sizes, minlength=windows).max()) if len(sizes) else 0
        if most <= capacity:
            return found
        windows += max(1, windows * (most - capacity) // (2 * capacity))


def _cut(lengths: np.ndarray, capacity: int, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and size of each piece: whole sequences first, then near-equal parts of at most ``piece``."""
    full = lengths // capacity
    rest = lengths - full * capacity
    parts = -(-rest // piece)
    document = np.repeat(np.arange(len(lengths)), full + parts)
    number = np.arange(len(document)) - np.repeat(np.cumsum(full + parts) - full - parts, full + parts)
    past = number - full[document]
    begin = rest[document] * past // np.maximum(parts[document], 1)
    end = rest[document] * (past + 1) // np.maximum(parts[document], 1)
    start = np.where(past < 0, number * capacity, full[document] * capacity + begin)
    return document, start, np.where(past < 0, capacity, end - begin)


def _packed(keys: pa.Array, ids: np.ndarray, lengths: np.ndarray, capacity: int, piece: int,
            first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of some documents, each with its place, and the number of sequences they fill."""
    document, start, size = _cut(lengths, capacity, piece)
    sequence = np.empty(len(size), np.int64)
    whole = size == capacity
    sequence[whole] = np.arange(int(whole.sum()))
    sequence[~whole] = int(whole.sum()) + near_equal_windows(size[~whole], capacity)
    by_sequence = np.argsort(sequence, kind="stable")
    before = np.cumsum(size[by_sequence]) - size[by_sequence]
    first = np.searchsorted(sequence[by_sequence], sequence[by_sequence])
    offset = np.empty(len(size), np.int64)
    offset[by_sequence] = before - before[first]
    ends = np.concatenate([[0], np.cumsum(size * 4)]).astype(np.int64)
    body = pa.Array.from_buffers(pa.large_binary(), len(size),
                                 [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
    columns = {
        "key": keys.take(pa.array(document)), "start": start, "length": size, "doc_tokens": lengths[document],
        "sequence_id": first_sequence + sequence, "offset": offset, "ids": body.cast(pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns), int(sequence.max()) + 1


def pack(df: DataFrame, key: str, text: str, tokenizer: str, end_id: int, capacity: int = 4096,
         piece: int = 512, windows: int = 256) -> DataFrame:
    """Packs the token ids of every text into sequences of at most ``capacity`` ids.

    A document's ids, closed by ``end_id``, fill whole sequences first; the rest is cut into equal
    parts of at most ``piece`` ids. A task packs the parts of about ``windows`` sequences at a time, so its
    memory is bounded, and nothing is shuffled. Smaller parts leave less padding (0.4 % at 512 ids,
    2.5 % without further cuts).

    Returns a row per piece: ``key``, ``start`` in its document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` there, and ``ids`` as little-endian unsigned 32-bit integers. A null or empty
    text is one piece that holds the end id. Rows with equal or null keys are packed each by itself.
    Only ``key`` and ``text`` are read, so other columns may have any name.
    """
    def tasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        sequence = TaskContext.get().partitionId() << 32

        def emptied() -> pa.RecordBatch:
            nonlocal sequence
            keys, ids, lengths = zip(*held, strict=True)
            held.clear()
            out, used = _packed(pa.concat_arrays(keys), np.concatenate(ids), np.concatenate(lengths),
                                capacity, piece, sequence)
            sequence += used
            return out

        waiting = 0
        for part, texts in blocks(batches):
            ids, lengths = encode(texts, end_id)
            if waiting >= windows * capacity:
                yield emptied()
                waiting = 0
            held.append((part.column("key"), ids, lengths))
            waiting += len(ids)
        if held:
            yield emptied()

    schema = T.StructType([
        T.StructField("key", df.schema[key].dataType),
        *(T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")),
        T.StructField("ids", T.BinaryType()),
    ])
    return keyed_texts(df, key, text).mapInArrow(tasks, schema)
