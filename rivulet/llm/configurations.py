"""Packing whole documents into few training sequences by a configuration linear program.

A configuration says how many pieces of each length share a sequence. The program asks for the fewest
sequences whose configurations hold the corpus's histogram of lengths. It is solved by multiplicative weights: each length
has a price, a knapsack by dynamic programming finds the dearest configuration around each length, and
lengths that the configurations use more often than there are pieces get cheaper. Amounts are rounded down to whole
sequences, and what is left over is priced again. The last few pieces are placed by best fit or one configuration at
a time, whichever takes fewer sequences.

The histogram has at most one entry per length, so this part is equally small for any corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.texts import blocks, keyed_texts
from rivulet.llm.tokens import encoder
from rivulet.plans.materialize import stored


class Configurations(NamedTuple):
    """The length indices of all configurations in a row: which configuration, which length, and how many pieces of it."""

    at: np.ndarray
    item: np.ndarray
    pieces: np.ndarray


def knapsack(lengths: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """For each room up to ``capacity``, the index of a length in the dearest filling; -1 if all of it stays empty.

    ``lengths`` rise. A length may be used any number of times.
    """
    worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right").tolist()
    for room in range(1, capacity + 1):
        best, choice[room] = worth[room - 1], choice[room - 1]
        if fits := fitting[room]:
            with_each = worth[room - lengths[:fits]] + values[:fits]
            dearest = int(with_each.argmax())
            if with_each[dearest] > best:
                best, choice[room] = with_each[dearest], dearest
        worth[room] = best
    return choice


def _around_each(lengths: np.ndarray, values: np.ndarray, capacity: int) -> Configurations:
    """The dearest configuration that has a piece of each length; configuration ``i`` is the one around length ``i``."""
    choice = knapsack(lengths, values, capacity)
    at = np.arange(len(lengths))
    room, found = capacity - lengths, [(at, at)]
    while len(at):
        item = choice[room]
        on = item >= 0
        at, item, room = at[on], item[on], room[on]
        found.append((at, item))
        room = room - lengths[item]
    at, item = (np.concatenate(column) for column in zip(*found, strict=True))
    both, pieces = np.unique(at * len(lengths) + item, return_counts=True)
    return Configurations(both // len(lengths), both % len(lengths), pieces)


class Plan(NamedTuple):
    """Runs of equal sequences. Entry ``i`` places pieces of one length, from the ``first``-th of that length on.

    The run begins at ``sequence``, and each of its sequences has ``pieces`` pieces of the length from ``offset`` on.
    """

    length: np.ndarray
    first: np.ndarray
    pieces: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


#: So many pieces are placed one by one in a few seconds.
_FEW_PIECES = 300_000

#: A configuration as indices of lengths and pieces of each, and how many sequences have it.
Run = tuple[np.ndarray, np.ndarray, int]


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[Run]:
    """Places the longest pieces first, each in the fullest sequence that has room for it."""
    sequences: list[list[int]] = []
    with_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    for item in range(len(lengths) - 1, -1, -1):
        length = int(lengths[item])
        for _ in range(int(counts[item])):
            at = bisect_left(rooms, length)
            if at == len(rooms):
                sequence, room = len(sequences), capacity
                sequences.append([])
            else:
                room = rooms[at]
                sequence = with_room[room].pop()
                if not with_room[room]:
                    del with_room[room], rooms[at]
            sequences[sequence].append(item)
            if room > length:
                if room - length not in with_room:
                    with_room[room - length] = []
                    insort(rooms, room - length)
                with_room[room - length].append(sequence)
    return [(*np.unique(items, return_counts=True), times) for items, times in Counter(map(tuple, sequences)).items()]


def _one_by_one(lengths: np.ndarray, counts: np.ndarray, weight: np.ndarray, capacity: int) -> list[Run]:
    """Places the dearest configurations around the longest pieces first, as often as there are pieces for them."""
    left, runs = counts.copy(), []
    while left.any():
        live = np.flatnonzero(left)
        have = left[live]
        at, item, pieces = _around_each(lengths[live], lengths[live] * weight[live], capacity)
        starts, before = np.searchsorted(at, np.arange(len(live) + 1)).tolist(), len(runs)
        for a, b in zip(starts[-2::-1], starts[:0:-1]):
            if n := int((have[item[a:b]] // pieces[a:b]).min()):
                have[item[a:b]] -= n * pieces[a:b]
                runs.append((live[item[a:b]], pieces[a:b], n))
        if len(runs) == before:
            # The longest piece, with as many of the others as there are.
            own, some = item[starts[-2]:], np.minimum(pieces[starts[-2]:], have[item[starts[-2]:]])
            have[own] -= some
            runs.append((live[own[some > 0]], some[some > 0], 1))
        left[live] = have
    return runs


def _sequences(runs: list[Run]) -> int:
    return sum(times for _, _, times in runs)


def _rest(lengths: np.ndarray, counts: np.ndarray, weight: np.ndarray, capacity: int) -> list[Run]:
    """Places pieces by best fit, or by configurations if best fit leaves over a thousandth of the room and these take fewer."""
    found = best_fit(lengths, counts, capacity)
    if _sequences(found) * capacity - int(lengths @ counts) < max(capacity, _sequences(found) * capacity // 1000):
        return found
    return min(found, _one_by_one(lengths, counts, weight, capacity), key=_sequences)


def plan(lengths: np.ndarray, counts: np.ndarray, capacity: int, pricing: int = 16) -> Plan:
    """Places ``counts`` pieces of each of the rising ``lengths`` in few sequences of ``capacity``."""
    left, weight, runs = counts.astype(np.int64), np.ones(len(lengths)), []
    for number in range(2 * pricing):
        if not left.any():
            break
        live = np.flatnonzero(left)
        have = left[live]
        at, item, pieces = _around_each(lengths[live], lengths[live] * weight[live], capacity)
        own = pieces[at == item]
        # How many pieces of each length all configurations together would take, for each that there is.
        wanted = np.bincount(item, (have / own)[at] * pieces, len(live)) / have
        weight[live] *= wanted ** -0.05
        if number < pricing:
            continue
        most = np.zeros(len(live))
        np.maximum.at(most, at, wanted[item])
        amount = np.floor(have / own / most + 1e-9).astype(np.int64)
        placed = np.bincount(item, amount[at] * pieces, len(live)).astype(np.int64)
        if placed.sum() <= 0.02 * have.sum():
            break
        starts = np.searchsorted(at, np.arange(len(live) + 1))
        runs += [(live[item[a:b]], pieces[a:b], n) for a, b, n in zip(starts, starts[1:], amount.tolist()) if n]
        left[live] -= placed
    while left.any():
        # With many pieces, a plan for an even share of them is used that many times, so the work does not grow with the corpus.
        times = int(left.sum()) // _FEW_PIECES + 1
        runs += [(items, pieces, n * times) for items, pieces, n in _rest(lengths, left // times, weight, capacity)]
        left %= times
    return _laid_out(lengths, runs)


def _laid_out(lengths: np.ndarray, runs: list[Run]) -> Plan:
    if not runs:
        return Plan(*[np.zeros(0, np.int64)] * 5, 0)
    sizes = np.array([len(items) for items, _, _ in runs])
    item, pieces = np.concatenate([run[0] for run in runs]), np.concatenate([run[1] for run in runs])
    times = np.array([run[2] for run in runs])
    used = lengths[item] * pieces
    before = np.cumsum(used) - used
    starts = np.cumsum(sizes) - sizes
    offset = before - np.repeat(before[starts], sizes)
    sequence, times_each = np.repeat(np.cumsum(times) - times, sizes), np.repeat(times, sizes)
    order = np.argsort(item, kind="stable")
    item, pieces, sequence, offset, placed = (x[order] for x in (item, pieces, sequence, offset, pieces * times_each))
    first = np.cumsum(placed) - placed
    first -= first[np.searchsorted(item, item)]
    return Plan(lengths[item], first, pieces, sequence, offset, int(times.sum()))


def _places(plan: Plan, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of the ``rank``-th piece of each length."""
    wide = np.int64(1) << 48
    entry = np.searchsorted(plan.length * wide + plan.first, length * wide + rank, side="right") - 1
    run, within = np.divmod(rank - plan.first[entry], plan.pieces[entry])
    return plan.sequence[entry] + run, plan.offset[entry] + within * length


def pack_whole(df: DataFrame, key: str, text: str, tokenizer: str, end_id: int, *columns: Column, capacity: int = 4096) -> DataFrame:
    """Packs the token ids of every text into few sequences of at most ``capacity`` ids, without cutting texts that fit.

    A text's ids are closed by ``end_id``. Only longer ones are cut, into pieces of ``capacity`` ids; the last may be shorter.

    Returns a row per piece: ``key``, ``piece`` (from 0), ``start`` in its text, ``length``, ``sequence_id``, ``offset`` there, and ``columns``,
    which may use ``ids``, the piece's ids as little-endian unsigned 32-bit integers, and default to it. A null or
    empty text is one piece that holds the end id. Rows with equal or null keys are packed each by itself. Only ``key``
    and ``text`` are read, so other columns may have any name.

    Each text is encoded once and its pieces are stored in the shared folder. The Spark driver gets the number of pieces of each
    length, at most ``capacity`` rows, and plans for these. Pieces of one length are numbered within their task and by the
    number of such pieces in earlier tasks, so no length is gathered in one place.
    """
    spark = df.sparkSession

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for part, texts in blocks(batches):
            ids, sizes = encode(texts, end_id)
            pieces = -(-sizes // capacity)
            text_of = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(sizes[text_of] - piece * capacity, capacity)
            # Numbers the pieces of each length from those seen before.
            order = np.argsort(length, kind="stable")
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
            rank += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            ends = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
            body = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_pydict({
                "key": part.column("key").take(pa.array(text_of)), "piece": piece.astype(np.int32), "start": piece * capacity,
                "length": length, "task": np.full(len(length), task), "rank": rank, "ids": body})

    kind = T.StructField("key", df.schema[key].dataType)
    schema = T.StructType([kind, T.StructField("piece", T.IntegerType()),
                           *(T.StructField(name, T.LongType()) for name in ("start", "length", "task", "rank")),
                           T.StructField("ids", T.BinaryType())])
    kept = columns or (F.col("ids"),)
    pieces = keyed_texts(df, key, text).mapInArrow(cut, schema)
    pieces = stored(spark, pieces.select("key", "piece", "start", "length", "task", "rank", *kept), "pieces")
    by_task = stored(spark, pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-lengths")
    histogram = by_task.groupBy("length").agg(F.sum("n").alias("n")).orderBy("length").toPandas()
    planned = plan(histogram["length"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64), capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    extra = [pieces.schema[i] for i in range(6, len(pieces.columns))]
    names = ["key", "piece", "start", "length", "sequence_id", "offset", *(field.name for field in extra)]

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {name: batch.column(name) for name in batch.schema.names}
            sequence, offset = _places(planned, column["length"].to_numpy(), column["rank"].to_numpy())
            column |= {"sequence_id": pa.array(sequence), "offset": pa.array(offset)}
            yield pa.RecordBatch.from_arrays([column[name] for name in names], names=names)

    result = T.StructType([*schema.fields[:4], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), *extra])
    return ranked.mapInArrow(placed, result)
