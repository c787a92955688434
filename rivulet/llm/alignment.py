"""Aligning the tokens that two tokenizers make of the same texts.

Tokens of both sides end at some of the same bytes. These common ends cut a text into groups: within
a group, each token of one side is linked with each of the other. Common ends are found by a galloping
intersection: each end in the shorter list is looked for in the longer one from where it is likely to be, in steps
that double, and then by halves.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rivulet.llm.files import create, mapped
from rivulet.llm.texts import WordNumbers, blocks, keyed_texts, ranges
from rivulet.plans.materialize import stored
from rivulet.session import run_folder

#: Files of the table of linked ids. It has a row per pair of ids at most, whatever the number of texts.
TABLE_FILES = 64

#: Groups with more links than this are first reduced to their different ids.
_MANY_LINKS = 1024

_UNITS_AT_ONCE = 10_000

#: A space after anything but white space, unless only spaces follow; neither tokenizer has a token that spans its left side.
_BREAK = re.compile(rb"(?<![\t-\r ])(?<!\xc2[\x85\xa0])(?<!\xe1\x9a\x80)(?<!\xe2\x80[\x80-\x8a\xa8\xa9\xaf])"
                    rb"(?<!\xe2\x81\x9f)(?<!\xe3\x80\x80) (?! *\Z)")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as they are, and the other bytes as characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class Side:
    """One tokenizer: the ids of texts that begin with a space, and the bytes of each id."""

    def __init__(self, path: str) -> None:
        if path.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            # It puts a space before each text by itself.
            self.ids: Callable[[str], list[int]] = lambda text: model.encode(text[1:])
            names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
            self.pieces = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
                           for i, name in enumerate(names)]
        else:
            tokenizer = Tokenizer.from_file(path)
            tokenizer.encode_special_tokens = True
            self.ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
            names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
            byte = _byte_of_character()
            self.pieces = [bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in names]
        self.sizes = np.array([len(piece) for piece in self.pieces], np.int64)
        self.apart = not any(found.start() for piece in self.pieces for found in _BREAK.finditer(piece))

    def encoded(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all units in a row, how many each has, and whether their bytes are those of the unit."""
        joined = b"".join(units)
        ids = np.array(self.ids(joined.decode("utf-8", "replace")), np.int64)
        ends, at = np.cumsum([len(unit) for unit in units]), np.cumsum(self.sizes[ids])
        last = np.searchsorted(at, ends)
        if b"".join(map(self.pieces.__getitem__, ids.tolist())) == joined and (at[last] == ends).all():
            # No token spans two units, so each has the ids that it has alone.
            return ids, np.diff(last, prepend=-1), np.ones(len(units), bool)
        if len(units) == 1:
            return ids[:0], np.zeros(1, np.int64), np.zeros(1, bool)
        half = len(units) // 2
        return tuple(map(np.concatenate, zip(self.encoded(units[:half]), self.encoded(units[half:]), strict=True)))


def gallop(wanted: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each value of ``wanted``, the index of the first value in ``among`` that is not smaller; both rise.

    All searches advance together: from a place in proportion to the value's rank, in steps that double until the
    value is passed, and then by halves between the last two places.
    """
    count = len(among)
    start = np.arange(len(wanted)) * count // max(1, len(wanted))
    down = among[start] >= wanted if count else np.zeros(len(wanted), bool)
    low, high = np.where(down, start - 1, start), np.where(down, start, start + 1)
    step = 1
    while True:
        go_down = np.flatnonzero(down & (low >= 0))
        go_down = go_down[among[low[go_down]] >= wanted[go_down]]
        go_up = np.flatnonzero(~down & (high < count))
        go_up = go_up[among[high[go_up]] < wanted[go_up]]
        if not len(go_down) and not len(go_up):
            break
        step *= 2
        high[go_down] = low[go_down]
        low[go_down] = np.maximum(low[go_down] - step, -1)
        low[go_up] = high[go_up]
        high[go_up] = np.minimum(high[go_up] + step, count)
    while len(open_ := np.flatnonzero(high - low > 1)):
        middle = (low[open_] + high[open_]) // 2
        passed = among[middle] >= wanted[open_]
        high[open_[passed]] = middle[passed]
        low[open_[~passed]] = middle[~passed]
    return high


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices in ``a`` and in ``b`` of the values that both have; both rise."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    found = gallop(a, b)
    same = np.flatnonzero(found < len(b))
    same = same[b[found[same]] == a[same]]
    return same, found[same]


def _different(ids: np.ndarray, counts: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids with the ids of each group in ``many`` only once; how often each stands for; the new group sizes."""
    times = np.ones(len(ids), np.int64)
    if not len(many):
        return ids, times, counts
    ends = np.cumsum(counts)
    parts, weights, sizes, done = [], [], counts.copy(), 0
    for group in many.tolist():
        first = int(ends[group] - counts[group])
        own, often = np.unique(ids[first:ends[group]], return_counts=True)
        parts += [ids[done:first], own]
        weights += [times[done:first], often]
        sizes[group], done = len(own), int(ends[group])
    return np.concatenate([*parts, ids[done:]]), np.concatenate([*weights, times[done:]]), sizes


class Aligner:
    """Aligns texts unit by unit: most words of a corpus are repeats, and no group spans two units."""

    def __init__(self, first: str, second: str) -> None:
        self.sides = Side(first), Side(second)
        self.units = WordNumbers(self._describe, limit=250_000)
        self.width = len(self.sides[1].pieces)
        marks = ((b",", b"|"), (b",", b";"))
        self.names = np.array([b"%d%s" % (i, mark) for side, own in zip(self.sides, marks, strict=True)
                               for mark in own for i in range(len(side.pieces))], object)
        self._forget()

    def _forget(self) -> None:
        self.pairs, self.times = np.zeros(0, np.uint32), np.zeros(0, np.int32)

    def _describe(self, units: list[bytes]) -> tuple[np.ndarray, ...]:
        if not self.units.columns:
            self._forget()
        lots = [self._lot(units[i:i + _UNITS_AT_ONCE]) for i in range(0, len(units), _UNITS_AT_ONCE)]
        *columns, pairs, times = map(np.concatenate, zip(*lots, strict=True))
        counts = columns[-1]
        starts = len(self.pairs) + np.cumsum(counts) - counts
        self.pairs = np.concatenate([self.pairs, pairs.astype(np.uint32)])
        self.times = np.concatenate([self.times, times.astype(np.int32)])
        return *columns, starts

    def _lot(self, units: list[bytes]) -> tuple[np.ndarray, ...]:
        """Of each unit: soundness, tokens of both sides, groups, links, written groups, number of pairs; then all pairs."""
        coded = [side.encoded(units) for side in self.sides]
        sound = coded[0][2] & coded[1][2]
        ids, sizes = [], []
        for own, counts, _ in coded:
            ids.append(own[np.repeat(sound, counts)])
            sizes.append(np.where(sound, counts, 0))
        ends = [np.cumsum(side.sizes[own]) for side, own in zip(self.sides, ids, strict=True)]
        a_last, b_last = common_ends(*ends)
        a_count, b_count = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        # The groups of each unit are those that end with or before its last token.
        groups_to = np.searchsorted(a_last, np.cumsum(sizes[0]) - 1, side="right")
        groups = np.diff(groups_to, prepend=0)
        links_to = np.concatenate([[0], np.cumsum(a_count * b_count)])[groups_to]
        return (sound, *sizes, groups, np.diff(links_to, prepend=0), self._written(ids, a_count, b_count, sizes),
                *self._pairs(ids, a_count, b_count, groups_to))

    def _written(self, ids: list[np.ndarray], a_count: np.ndarray, b_count: np.ndarray, sizes: list[np.ndarray]) -> np.ndarray:
        """The groups of each unit as text: ids of the first side, a bar, ids of the second, a semicolon."""
        both = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        starts = np.cumsum(a_count + b_count) - a_count - b_count
        last = np.zeros(len(both), bool)
        last[starts + a_count - 1] = last[starts + a_count + b_count - 1] = True
        first_at, second_at = ranges(starts, a_count), ranges(starts + a_count, b_count)
        n_first, n_second = (len(side.pieces) for side in self.sides)
        both[first_at] = ids[0] + n_first * last[first_at]
        both[second_at] = 2 * n_first + ids[1] + n_second * last[second_at]
        words, ends = self.names[both].tolist(), np.cumsum(sizes[0] + sizes[1]).tolist()
        found = np.empty(len(ends), object)
        found[:] = [b"".join(words[start:end]) for start, end in zip([0, *ends], ends)]
        return found

    def _pairs(self, ids: list[np.ndarray], a_count: np.ndarray, b_count: np.ndarray,
               groups_to: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of linked pairs of ids in each unit, all these pairs, and how many links each stands for."""
        many = np.flatnonzero(a_count * b_count > _MANY_LINKS)
        a, a_times, a_count = _different(ids[0], a_count, many)
        b, b_times, b_count = _different(ids[1], b_count, many)
        partners = np.repeat(b_count, a_count)
        with_b = ranges(np.repeat(np.cumsum(b_count) - b_count, a_count), partners)
        counts = np.diff(np.concatenate([[0], np.cumsum(a_count * b_count)])[groups_to], prepend=0)
        return (counts, np.repeat(a, partners) * self.width + b[with_b], np.repeat(a_times, partners) * b_times[with_b])

    def align(self, texts: list[bytes]) -> list[pa.Array]:
        """Of each text: tokens of both sides, groups, links, written groups, its linked pairs of ids, and the links of each."""
        split = []
        for text in texts:
            # The first part is empty where the space before the text is itself a break.
            first, *others = _BREAK.split(b" " + text) if text else [b""]
            split.append([first] * (first != b"") + [b" " + unit for unit in others])
        if not all(side.apart for side in self.sides):
            split = [[b" " + text] if text else [] for text in texts]
        numbers = self.units.numbers([unit for units in split for unit in units])
        per_text = np.array([len(units) for units in split])
        text_of = np.repeat(np.arange(len(texts)), per_text)
        if len(numbers):
            sound, *sums, written, n_pairs, starts = (column[numbers] for column in self.units.columns)
        else:
            sound, sums, written, n_pairs, starts = np.ones(0, bool), [numbers] * 4, np.empty(0, object), numbers, numbers
        good = np.bincount(text_of, ~sound, len(texts)) == 0
        counts = [np.where(good, np.bincount(text_of, column, len(texts)), 0).astype(np.int64) for column in sums]
        words, ends = written.tolist(), np.cumsum(per_text).tolist()
        groups = [b"".join(words[start:end])[:-1] if fine else b""
                  for start, end, fine in zip([0, *ends], ends, good.tolist())]
        n_pairs = np.where(good[text_of], n_pairs, 0)
        rows = ranges(starts, n_pairs)
        key = np.repeat(text_of.astype(np.uint64) << np.uint64(32), n_pairs) | self.pairs[rows]
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=np.uint64(2**64 - 1))) if len(key) else np.zeros(0, np.int64)
        times = np.add.reduceat(self.times[rows][order], first) if len(key) else np.zeros(0)
        text_ends = np.searchsorted(key[first] >> np.uint64(32), np.arange(len(texts)), side="right")
        as_binary = lambda values, kind: _binary(values.astype(kind), text_ends)
        return [*map(pa.array, counts), pa.array(groups, pa.binary()),
                as_binary(key[first] & np.uint64(2**32 - 1), "<u4"), as_binary(times, "<u4")]


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary value for each end: the bytes of the values since the end before it."""
    offsets = np.concatenate([[0], ends * values.itemsize]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


@cache
def _aligner(first: str, second: str) -> Aligner:
    """One per Python process and pair of files, so that its units serve all tasks there."""
    return Aligner(first, second)


def _values(column: pa.Array) -> np.ndarray:
    """All 32-bit numbers in the binary values of a column, in a row."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u4")


def _write_table(rows: pa.Table, folder: str) -> pa.Table:
    """Writes the pairs of some first ids, in order, with their counts and whether a pair is its first id's most frequent."""
    rows = rows.sort_by("pair")
    pair, count = rows.column("pair").to_numpy(), rows.column("count").to_numpy()
    starts = np.flatnonzero(np.diff(rows.column("first").to_numpy(), prepend=-1))
    highest = np.repeat(np.maximum.reduceat(count, starts), np.diff(np.append(starts, len(count))))
    name, file = create(folder, ".pairs")
    with file:
        for part in (struct.pack("<q", len(pair)), count.astype("<i8"), pair.astype("<u4"), count == highest):
            file.write(part if isinstance(part, bytes) else part.tobytes())
    return pa.table({"part": rows.column("part")[:1], "name": [name]})


class PairTable:
    """The number of documents that hold each linked pair of ids, in memory-mapped files."""

    def __init__(self, folder: str, names: dict[int, str], width: int) -> None:
        self.width, self.parts = width, {}
        for part, name in names.items():
            file = mapped(folder, name)
            (rows,) = struct.unpack_from("<q", file)
            self.parts[part] = (np.frombuffer(file, "<u4", rows, 8 + 8 * rows), np.frombuffer(file, "<i8", rows, 8),
                                np.frombuffer(file, bool, rows, 8 + 12 * rows))

    def get(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair, and whether no pair with the same first id has a higher one."""
        counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        part = (pairs // self.width % TABLE_FILES).astype(np.uint8)
        order = np.argsort(part, kind="stable")
        ends = np.searchsorted(part[order], np.arange(TABLE_FILES), side="right")
        for number, (start, end) in enumerate(zip([0, *ends], ends)):
            if start < end:
                own, (known, n, highest) = order[start:end], self.parts[number]
                at = np.searchsorted(known, pairs[own])
                counts[own], best[own] = n[at], highest[at]
        return counts, best


@cache
def _pair_table(folder: str, names: tuple[tuple[int, str], ...], width: int) -> PairTable:
    return PairTable(folder, dict(names), width)


def align(df: DataFrame, key: str, text: str, first: str, second: str, *columns: Column) -> DataFrame:
    """Aligns the tokens that two tokenizers make of every text, and rates the links by their frequency in all texts.

    ``first`` and ``second`` are files: a byte-level vocabulary for the tokenizers library, or a sentencepiece model
    (``.model``). A space is put before each text. Names of special tokens in texts are plain text.

    Returns per row ``key``; ``n_first`` and ``n_second``, the tokens of each side; ``n_groups``; ``n_links``; ``n_best``, the
    links whose pair of ids is in no fewer texts than any other pair with that first id; ``count_sum``, the number of texts
    that hold the link's pair, summed over links; and ``columns``, which may use ``groups``, the groups as text
    (``1,2|3;4|5``: ids of both sides), and default to it. Null and empty texts, and texts that a tokenizer does not give back
    byte for byte, have no tokens: all counts are 0 and ``groups`` is empty. Rows with equal or null keys are texts of
    their own. Only ``key`` and ``text`` are read, so other columns may have any name.

    Each text is encoded once. What it holds is stored in the shared folder, and so is the table of pairs, which tasks
    map into memory. It grows with the two vocabularies, not with the texts.
    """
    spark = df.sparkSession
    names = ["n_first", "n_second", "n_groups", "n_links"]

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = _aligner(first, second)
        for part, texts in blocks(batches, block_bytes=1 << 20):
            yield pa.RecordBatch.from_arrays([part.column("key"), *work.align(texts)],
                                             names=["key", *names, "groups", "pairs", "times"])

    kind = df.schema[key].dataType
    counted = [T.StructField("key", kind), *(T.StructField(name, T.LongType()) for name in names)]
    more = [T.StructField(name, T.BinaryType()) for name in ("groups", "pairs", "times")]
    found = keyed_texts(df, key, text).mapInArrow(aligned, T.StructType(counted + more))
    found = found.withColumn("groups", F.col("groups").cast("string"))
    extra = found.select(*(columns or ["groups"])).schema.fields
    texts = stored(spark, found.select("key", *names, "pairs", "times", *(columns or ["groups"])), "aligned")

    def paired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, counts = np.unique(_values(batch.column(0)), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pairs.astype(np.int64), "count": counts})

    width, folder = len(Side(second).pieces), run_folder(spark, "token-pairs")
    counts = texts.select("pairs").mapInArrow(paired, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    counts = counts.withColumn("first", F.expr(f"pair div {width}")).withColumn("part", F.col("first") % TABLE_FILES)
    files = counts.groupBy("part").applyInArrow(lambda rows: _write_table(rows, folder), "part long, name string")
    table = tuple(sorted((row.part, row.name) for row in files.collect()))

    def rated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _pair_table(folder, table, width)
        for batch in batches:
            pairs, times = _values(batch.column("pairs")), _values(batch.column("times")).astype(np.int64)
            counts, best = known.get(pairs)
            ends = np.cumsum([len(value) // 4 for value in batch.column("pairs").to_pylist()])
            sums = [np.diff(np.concatenate([[0], np.cumsum(column)])[ends], prepend=0) for column in (times * best, times * counts)]
            kept = [batch.column(name) for name in ["key", *names]]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums), *(batch.column(field.name) for field in extra)],
                                             names=[field.name for field in result])

    result = T.StructType([*counted, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType()), *extra])
    return texts.mapInArrow(rated, result)
