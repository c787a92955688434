"""Verbatim matches between a corpus and a set of test items, by suffix arrays of the corpus.

Each block of documents is a shard with its own suffix array: the places of its words, in the order of the words that
follow. The text from every place of every test item on is looked up there by binary search, and neighbouring hits
are joined to the longest match.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.texts import blocks, keyed_texts, ranges

#: In ASCII, all but letters and digits separates words; A-Z become a-z.
_WORD_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()

#: Words that a suffix must have in common with some window to be sorted at all.
_HEAD = 4


def words(text: bytes) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split()


def _heads(columns: list[np.ndarray]) -> np.ndarray:
    """A slot below 2 ** 20 for the first words of each row."""
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed = (mixed + column.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed & np.uint64((1 << 20) - 1)).astype(np.int64)


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as strings of bytes with the same order."""
    rows = np.ascontiguousarray(rows.astype(">u4"))
    return rows.view(f"S{rows.shape[1] * 4}").ravel()


class Items:
    """Test items as numbered words, with a search key for each of their windows."""

    def __init__(self, rows: list[tuple[int | None, bytes]], window: int) -> None:
        #: The ids in order, null last. Matches name an item by its place here.
        self.ids = sorted({name for name, _ in rows}, key=lambda name: (name is None, name or 0))
        number = {name: place for place, name in enumerate(self.ids)}
        split = [(number[name], words(text)) for name, text in rows]
        vocabulary = sorted({word for _, item in split for word in item})
        self.numbers = {word: number for number, word in enumerate(vocabulary, 1)}
        found = [(name, place, [self.numbers[word] for word in item[place:place + window]])
                 for name, item in split for place in range(max(len(item) - window + 1, min(len(item), 1)))]
        self.names, self.places, self.lengths = (
            np.array(x, np.int64) for x in ([f[0] for f in found], [f[1] for f in found], [len(f[2]) for f in found]))
        self.width = int(self.lengths.max(initial=0))
        self.head = min(_HEAD, int(self.lengths.min(initial=_HEAD)))
        padded = [[own + [pad] * (self.width - len(own)) for _, _, own in found] for pad in (0, 2**32 - 1)]
        if found:
            first, last = (np.array(rows, np.int64) for rows in padded)
            self.first, self.last = _sortable(first), _sortable(last)
            self.heads = np.zeros(1 << 20, bool)
            self.heads[_heads(list(first.T[:self.head]))] = True

    def matches(self, split: list[list[bytes]]) -> np.ndarray:
        """The longest matches in texts given as words, sorted by text and place.

        A match is a row of text, its first word there, item, its first word there, and the number of words.
        """
        counts = np.array([len(text) for text in split], np.int64)
        starts = np.concatenate([[0], np.cumsum(counts + 1)])
        # A zero ends each text, and stands for each word that no item has.
        flat = np.zeros(int(starts[-1]) + self.width, np.int64)
        flat[ranges(starts[:-1], counts)] = np.fromiter(
            map(self.numbers.get, chain.from_iterable(split), repeat(0)), np.int64, int(counts.sum()))
        if not self.width:
            return np.zeros((0, 5), np.int64)
        size = int(starts[-1])
        suffixes = np.flatnonzero(self.heads[_heads([flat[i:size + i] for i in range(self.head)])] & (flat[:size] > 0))
        keys = _sortable(flat[suffixes[:, None] + np.arange(self.width)])
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        low, high = np.searchsorted(keys, self.first, "left"), np.searchsorted(keys, self.last, "right")
        hit = np.repeat(np.arange(len(low)), high - low)
        at = suffixes[ranges(low, high - low)]
        name, place, length = self.names[hit], self.places[hit], self.lengths[hit]
        order = np.lexsort((place, at - place, name))
        name, place, length, at = name[order], place[order], length[order], at[order]
        goes_on = (np.diff(name) == 0) & (np.diff(at) == 1) & (np.diff(place) == 1)
        begin = np.flatnonzero(np.concatenate([[True], ~goes_on])[:len(name)])
        end = np.concatenate([begin[1:], [len(name)]])[:len(begin)] - 1
        text = np.searchsorted(starts, at[begin], "right") - 1
        found = np.stack([text, at[begin] - starts[text], name[begin], place[begin],
                          place[end] - place[begin] + length[end]], axis=1)
        return found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]


_MATCH = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "item", "item_start", "words")])


def verbatim_matches(df: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str,
                     window: int = 13, item_bytes: int = 64 << 20) -> DataFrame:
    """The longest runs of words that each text shares with the items, of ``window`` words or more.

    An item with fewer words, but not none, matches as a whole. ``item`` is a column of integers; items whose id is null
    are searched too, and their matches have a null ``item``. An item that is there twice matches once. Texts are never
    shuffled: each task searches the items in its own suffix arrays. More than about ``item_bytes`` of items are searched
    in several passes, so what is sent to each task is bounded.

    Returns ``key``, ``n_words`` and ``matches``, an array of ``start``, ``item``, ``item_start`` and ``words``,
    per row. A null or empty text has no words.
    """
    tests = items.select(items[item].cast("long").alias("item"), items[item_text].cast("binary").alias("body"))
    tests = tests.where("body is not null").distinct()
    total = tests.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    passes = -(-total // item_bytes) or 1
    texts = keyed_texts(df, key, text, F.monotonically_increasing_id().alias("row"))
    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField("key", df.schema[key].dataType),
        T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(_MATCH))])

    def search(found: Items):
        def tasks(batches):
            for part, bodies in blocks(batches):
                split = [words(body) for body in bodies]
                rows = found.matches(split)
                offsets = np.searchsorted(rows[:, 0], np.arange(len(split) + 1)).astype(np.int32)
                start, item, *rest = map(pa.array, rows.T[1:])
                each = pa.StructArray.from_arrays([start, pa.array(found.ids, pa.int64()).take(item), *rest], _MATCH.names)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("key"), pa.array([len(own) for own in split], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), each)], schema.names)
        return texts.mapInArrow(tasks, schema)

    result = None
    for number in range(passes):
        own = tests.where(F.pmod(F.xxhash64("item", "body"), F.lit(passes)) == number).collect()
        part = search(Items([(row.item, bytes(row.body)) for row in own], window))
        result = part if result is None else result.unionByName(part)
    if passes > 1:
        result = result.groupBy("row").agg(F.first("key").alias("key"), F.first("n_words").alias("n_words"),
                                           F.flatten(F.collect_list("matches")).alias("matches"))
    return result.drop("row")


def words_hit(matches: Column) -> Column:
    """The number of words that lie in any of the matches of a text."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], (m["start"] + m["words"]).alias("end"))))
    seen = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))
    return F.aggregate(
        spans, seen,
        lambda so_far, span: F.struct(
            F.greatest(so_far["end"], span["end"]).alias("end"),
            (so_far["hit"] + F.greatest(F.lit(0), span["end"] - F.greatest(so_far["end"], span["start"]))).alias("hit")),
        lambda so_far: so_far["hit"])
