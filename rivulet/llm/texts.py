"""Whole texts inside Python tasks: bounded blocks of UTF-8 bytes, and numbered words.

Texts travel as binary columns: splitting and lower-casing ASCII is fastest on
bytes, and bytes that are no valid UTF-8 cannot break a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.shipping import ship_package

BLOCK_BYTES = 4 << 20

#: The white space that separates words: space and the characters 9 to 13.
SPACES = " \t\n\x0b\x0c\r"


def keyed_texts(df: DataFrame, key: str, text: str, *more: Column) -> DataFrame:
    """``key``, the bytes of ``text`` as ``body`` (null: empty) and ``more``, as input of Python tasks."""
    ship_package(df.sparkSession)
    body = F.coalesce(df[text].cast("binary"), F.lit(b"")).alias("body")
    return df.select(df[key].alias("key"), body, *more)


def blocks(batches: Iterable[pa.RecordBatch], text: str = "body",
           block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches whose texts hold about ``block_bytes``; a longer text is a slice of its own."""
    for batch in batches:
        column = batch.column(text)
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
            part = batch.slice(start, stop - start)
            yield part, [value or b"" for value in part.column(text).to_pylist()]
            start = stop


_IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts with A-Z as a-z and one space between words, and where their words are.

    Returns the bytes, the start and end of each word, and each text's number of words.
    """
    joined = np.frombuffer(b" ".join(texts).lower() + b" ", np.uint8)
    space = _IS_SPACE[joined]
    kept = ~space
    kept[1:] |= ~space[:-1]
    kept[0] = not space[0]
    buffer = np.where(space[kept], np.uint8(32), joined[kept])
    ends = np.flatnonzero(space[kept])
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    # The words that end before the end of each text.
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    all_ends = np.flatnonzero(space & kept)
    counts = np.diff(np.searchsorted(all_ends, text_ends), prepend=0)
    return buffer, starts, ends, counts


class WordNumbers:
    """Numbers words in the order they are first seen and keeps what was worked out for each.

    ``describe`` gets the new words and returns arrays with one entry per word.
    Once more than ``limit`` words are held, all are forgotten, which bounds the memory
    and changes no result: a word met again is described again.
    """

    def __init__(self, describe: Callable[[list[bytes]], tuple[np.ndarray, ...]], limit: int = 1_000_000) -> None:
        self.describe, self.limit = describe, limit
        self.known: dict[bytes, int] = {}
        self.columns: tuple[np.ndarray, ...] = ()

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, an index into each of ``columns``; valid until the next call."""
        if len(self.known) > self.limit:
            self.known, self.columns = {}, ()
        found = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0)
        if len(missing):
            unseen = [words[i] for i in missing.tolist()]
            new = list(dict.fromkeys(unseen))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            added = self.describe(new)
            self.columns = tuple(map(np.concatenate, zip(self.columns, added, strict=True))) if self.columns else added
            found[missing] = np.fromiter(map(self.known.__getitem__, unseen), np.int64, len(unseen))
        return found


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(int(ends[-1]) if len(ends) else 0)
