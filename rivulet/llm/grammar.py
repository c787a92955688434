"""Token ids in files compressed by a grammar of frequent pairs (Re-Pair).

Frequent pairs of neighbouring ids are replaced by new symbols, again and again, so that symbols come to stand for longer and
longer runs. Each file has its own rules, and the expanded length of each symbol, by which any range of
ids is found and decoded without the rest.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm import files
from rivulet.llm.shipping import ship_package
from rivulet.llm.texts import blocks, keyed_texts
from rivulet.llm.tokens import encoder
from rivulet.plans.materialize import stored

MAGIC = b"PAIRS001"
_SLOT_BITS = 18
_NO_KEY = -(1 << 63)


def _frequent(pairs: np.ndarray, slots: np.ndarray, most: int) -> np.ndarray:
    """The pair that each slot stands for, 0 where it occurs once; the ``most`` frequent ones."""
    candidates = np.zeros(1 << _SLOT_BITS, np.uint64)
    candidates[slots] = pairs
    counts = np.bincount(slots, candidates[slots] == pairs, minlength=len(candidates))
    chosen = np.flatnonzero(counts > 1)
    if not len(chosen):
        # A pair may have lost its slot to another, so whether any is left is seen from all of them.
        left, counts = np.unique(pairs, return_counts=True)
        again = np.isin(pairs, left[counts > 1])
        candidates[slots[again]] = pairs[again]
        counts = np.bincount(slots[again], minlength=len(candidates))
        chosen = np.flatnonzero(counts)
    if len(chosen) > most:
        chosen = chosen[np.argpartition(-counts[chosen], most)[:most]]
    kept = np.zeros_like(candidates)
    kept[chosen] = candidates[chosen]
    return kept


def compress(ids: np.ndarray, symbols: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with frequent pairs replaced, and the rules: the pair that symbol ``symbols``, ``symbols + 1``, ... stands for.

    Each round replaces many pairs at once, the most frequent of those that hash to different slots, from left to
    right. It goes on until no pair occurs twice, or until there are ``limit`` symbols in all. A round takes up to seven
    eighths of the symbols that are left, so that later ones can build on it.
    """
    text, rules, next_symbol, number = ids.astype(np.uint32), [], symbols, 0
    while len(text) > 1 and next_symbol < limit:
        # Ids count from 1 here, so that no pair is 0.
        pairs = ((text[:-1].astype(np.uint64) + np.uint64(1)) << np.uint64(32)) | text[1:]
        factor = np.uint64((0x9E3779B97F4A7C15 + 2 * number) % (1 << 64))
        slots = ((pairs * factor) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        kept = _frequent(pairs, slots, -(-7 * (limit - next_symbol) // 8))
        at = np.flatnonzero(kept[slots] == pairs)
        if not len(at):
            break
        # Of pairs that overlap, every other one is replaced.
        fresh = np.concatenate([[True], np.diff(at) > 1])
        begin = np.maximum.accumulate(np.where(fresh, at, 0))
        at = at[(at - begin) % 2 == 0]
        used = np.flatnonzero(np.bincount(slots[at], minlength=len(kept)))
        names = np.zeros(len(kept), np.uint32)
        names[used] = np.arange(len(used)) + next_symbol
        text[at] = names[slots[at]]
        stays = np.ones(len(text), bool)
        stays[at + 1] = False
        text = text[stays]
        rules.append(np.stack([(kept[used] >> np.uint64(32)) - np.uint64(1), kept[used] & np.uint64(0xFFFFFFFF)], axis=1))
        next_symbol, number = next_symbol + len(used), number + 1
    return text, np.concatenate(rules).astype(np.uint32) if rules else np.zeros((0, 2), np.uint32)


def expand(text: np.ndarray, rules: np.ndarray, symbols: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    while (compound := text >= symbols).any():
        places = np.cumsum(compound + 1) - compound - 1
        longer = np.empty(len(text) + int(compound.sum()), np.uint32)
        longer[places] = text
        longer[places[compound]], longer[places[compound] + 1] = rules[text[compound] - symbols].T
        text = longer
    return text


class GrammarFile:
    """A stored file of token ids; decodes any range of them."""

    def __init__(self, content: bytes) -> None:
        magic, self.symbols, width, docs, rules, size = struct.unpack_from("<8s5Q", content)
        if magic != MAGIC:
            raise ValueError("not a file of compressed token ids")
        at = struct.calcsize("<8s5Q")

        def part(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(content, kind, count, at)
            at += found.nbytes
            return found

        self.keys, self.sizes = part("<i8", docs), part("<i8", docs)
        self.rules, lengths = part("<u4", 2 * rules).reshape(-1, 2), part("<u4", rules)
        self.text = part(f"<u{width}", size)
        all_lengths = np.concatenate([np.ones(self.symbols, np.int64), lengths])
        self.ends = np.cumsum(all_lengths[self.text])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(self.ends, [start, stop - 1], side="right")
        before = int(self.ends[first - 1]) if first else 0
        return expand(self.text[first:last + 1].astype(np.uint32), self.rules, self.symbols)[start - before:stop - before]


def encode_file(keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray, symbols: int) -> bytes:
    """A file of the documents' ids. Two bytes a symbol are enough if the tokenizer leaves room for rules."""
    width = 2 if symbols < 60_000 else 4
    text, rules = compress(ids, symbols, 1 << 8 * width)
    lengths = np.ones(symbols + len(rules), np.int64)
    for number, (left, right) in enumerate(rules.tolist(), symbols):
        lengths[number] = lengths[left] + lengths[right]
    head = struct.pack("<8s5Q", MAGIC, symbols, width, len(keys), len(rules), len(text))
    parts = ((keys, "<i8"), (sizes, "<i8"), (rules, "<u4"), (lengths[symbols:], "<u4"), (text, f"<u{width}"))
    return head + b"".join(np.ascontiguousarray(part, kind).tobytes() for part, kind in parts)


def write_token_files(df: DataFrame, key: str, text: str, tokenizer: str, end_id: int, folder: str,
                      file_ids: int = 2 << 20) -> DataFrame:
    """Writes the ids of all texts, each closed by ``end_id``, to files in ascending order of ``key``, an integer.

    The texts are dealt to tasks by ranges of the key and each task writes files of about ``file_ids`` ids. A null
    text is empty. Rows with a null key come first; rows with equal keys stay next to each other, in any order.

    Returns a stored row per file: ``part`` and ``number``, which give the files' order, ``file``, its name, and ``n_ids``.
    """
    texts = keyed_texts(df.withColumn(key, df[key].cast("long")), key, text)
    texts = texts.repartitionByRange("key").sortWithinPartitions("key")

    def tasks(batches):
        encode, symbols = encoder(tokenizer).encode, encoder(tokenizer).tokenizer.get_vocab_size()
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def written() -> pa.RecordBatch:
            keys, ids, sizes = map(np.concatenate, zip(*held, strict=True))
            held.clear()
            name, stream = files.create(folder, ".pairs")
            with stream:
                stream.write(encode_file(keys, sizes, ids, symbols))
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "file": name, "n_ids": len(ids)}])

        for rows, bodies in blocks(batches):
            ids, sizes = encode(bodies, end_id)
            held.append((rows.column("key").fill_null(_NO_KEY).to_numpy(), ids, sizes))
            size += len(ids)
            if size >= file_ids:
                yield written()
                number, size = number + 1, 0
        if held:
            yield written()

    return stored(df.sparkSession, texts.mapInArrow(tasks, "part long, number long, file string, n_ids long"), "token-files")


def read_token_files(written: DataFrame, folder: str) -> DataFrame:
    """All documents of the files: ``key``, ``start`` (the number of ids in all documents before it) and ``ids``.

    The ids are little-endian unsigned 32-bit integers. A task reads one file after another; there are at most
    ``spark.sql.shuffle.partitions`` tasks.
    """
    ship_package(written.sparkSession)
    order = Window.orderBy("part", "number")  # a row per file
    placed = written.withColumn("before", F.sum("n_ids").over(order) - F.col("n_ids"))

    def documents(file: GrammarFile, before: int) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum(file.sizes)
        first = 0
        while first < len(ends):
            start = int(ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(ends, start + (1 << 17), side="right")))
            own = ends[first:last] - start
            starts = np.concatenate([[0], own]).astype(np.int64)
            ids = file.ids(start, int(ends[last - 1])).astype("<u4")
            body = pa.Array.from_buffers(pa.large_binary(), len(own), [None, pa.py_buffer(starts * 4), pa.py_buffer(ids)])
            keys = file.keys[first:last]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, mask=keys == _NO_KEY), pa.array(before + start + starts[:-1]), body.cast(pa.binary())],
                ["key", "start", "ids"])
            first = last

    def tasks(batches):
        for batch in batches:
            for row in batch.to_pylist():
                with files.opened(folder, row["file"]) as source:
                    yield from documents(GrammarFile(source.read()), row["before"])

    count = max(1, min(written.count(), int(written.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return placed.select("file", "before").repartition(count).mapInArrow(tasks, "key long, start long, ids binary")
