"""A language model of runs of words in compact, memory-mapped tries.

Words are numbered by the order of their hashes. The second level holds what follows each word, in the order
of the numbers, with quantised smoothed probabilities; the third what follows each pair, and so on. The places at which
the followers of each run begin are a rising sequence in Elias-Fano form. To find a longer run, its last word is searched
among the followers of the run before it.

The probability of a word after a run is its discounted share of what followed there in training, plus the discounts' share
of its probability after the run without the first word (absolute discounting, interpolated). Single words have additive
smoothing, which leaves room for unknown ones. No run goes on past the end of a text.

The tries are dealt to shards by the hash of the first word. Each is built by one task, from counts that were summed before.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm import files
from rivulet.llm.hashing import xxh64
from rivulet.llm.texts import WordNumbers, blocks, keyed_texts

#: Ends each text and stands before its first word. No word is an empty string.
END = b""
#: Logarithms of probabilities are stored in steps of 1 / 4096, down to -16.
_STEP, _LOWEST = 4096, -16


class EliasFano:
    """A rising sequence of integers: low bits as they are, high bits as gaps in a bit string.

    ``arrays`` are what is stored: the low parts, the bit string in 64-bit words, and the ones before each word.
    """

    def __init__(self, shift: int, low: np.ndarray, high: np.ndarray, before: np.ndarray) -> None:
        self.shift, self.arrays = shift, (low, high, before)

    @classmethod
    def encoded(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        top = int(values[-1]) if len(values) else 0
        shift = min(16, max(0, (top // max(len(values), 1)).bit_length() - 1))
        places = (values >> np.uint64(shift)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros((int(places[-1]) // 64 + 1) * 64 if len(values) else 64, np.uint8)
        bits[places] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones = np.bitwise_count(high).astype(np.int64)
        kind = "<u1" if shift <= 8 else "<u2"
        return cls(shift, (values & np.uint64((1 << shift) - 1)).astype(kind), high, np.cumsum(ones) - ones)

    def get(self, numbers: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        low, high, before = self.arrays
        word = np.searchsorted(before, numbers, side="right") - 1
        rest, bits = numbers - before[word], high[word]
        # The place of the one with ``rest`` ones below it, by halves.
        place = np.zeros(len(numbers), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            up = rest >= below
            rest = np.where(up, rest - below, rest)
            bits = np.where(up, bits >> np.uint64(width), bits)
            place += width * up
        return ((word * 64 + place - numbers) << self.shift) + low[numbers]


def _successors(followers: np.ndarray, low: np.ndarray, high: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each range of ``followers``, the place of the word in it, or -1."""
    first, last = low.copy(), high.copy()
    open_ = np.flatnonzero(first < last)
    while len(open_):
        middle = (first[open_] + last[open_]) // 2
        less = followers[middle] < words[open_]
        first[open_[less]] = middle[less] + 1
        last[open_[~less]] = middle[~less]
        open_ = open_[first[open_] < last[open_]]
    found = (first < high) & (words >= 0)
    found[found] = followers[first[found]] == words[found]
    return np.where(found, first, -1)


def _write(folder: str, suffix: str, *arrays: np.ndarray) -> str:
    """Stores arrays one after the other and returns the name of the file."""
    head = json.dumps([[array.dtype.str, len(array)] for array in arrays]).encode()
    head += b" " * (-(len(head) + 8) % 8)
    name, stream = files.create(folder, suffix)
    with stream:
        stream.write(len(head).to_bytes(8, "little") + head)
        for array in arrays:
            stream.write(array.tobytes() + bytes(-array.nbytes % 8))
    return name


def _mapped(folder: str, name: str) -> list[np.ndarray]:
    content = files.mapped(folder, name)
    at = 8 + int.from_bytes(content[:8], "little")
    arrays = []
    for kind, count in json.loads(content[8:at]):
        arrays.append(np.frombuffer(content, kind, count, at))
        at += -(-arrays[-1].nbytes // 8) * 8
    return arrays


def _hashes(words: list[bytes]) -> np.ndarray:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return xxh64(np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths)


@dataclass(frozen=True)
class Model:
    """Where the files of each shard are, the number of its first word, and the totals of the training text."""

    folder: str
    shards: int
    words: tuple[str, ...]
    first_numbers: tuple[int, ...]
    order: int
    runs: tuple[str, ...]
    n_tokens: int
    n_words: int
    #: One for the pairs of all shards, one for all runs of three words, and so on.
    discounts: tuple[float, ...] = ()


class Vocabulary:
    """Numbers and counts of words; a word that was not learned has number -1 and count 0."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.levels = [_mapped(model.folder, name) if name else None for name in model.words]
        self.known = WordNumbers(self._describe)

    def _describe(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        hashes = _hashes(words)
        shards = (hashes >> np.uint64(32)).astype(np.int64) * self.model.shards >> 32
        numbers, counts = np.full(len(words), -1, np.int64), np.zeros(len(words), np.int64)
        for shard in np.unique(shards).tolist():
            if self.levels[shard]:
                own = np.flatnonzero(shards == shard)
                learned, times = self.levels[shard]
                place = np.minimum(np.searchsorted(learned, hashes[own]), len(learned) - 1)
                same = learned[place] == hashes[own]
                numbers[own[same]] = self.model.first_numbers[shard] + place[same]
                counts[own[same]] = times[place[same]]
        return numbers, counts

    def tokens(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number and count of all tokens of the texts in a row, and each text's number of tokens."""
        words, sizes = _tokens(texts)
        found = self.known.numbers(words)
        return *(column[found] for column in self.known.columns), sizes


def _tokens(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts with A-Z as a-z, each text closed by ``END``, and each text's number of tokens."""
    split = [text.lower().split() for text in texts]
    return [word for words in split for word in (*words, END)], np.array([len(words) + 1 for words in split])


@lru_cache(maxsize=1)
def _vocabulary(model: Model) -> Vocabulary:
    return Vocabulary(model)


@lru_cache(maxsize=1)
def _levels(model: Model) -> list[list[tuple[EliasFano, np.ndarray, np.ndarray, np.ndarray]]]:
    """For each shard and level: where followers begin, how many different ones there are per follower, the followers, and their shares."""
    found = []
    for name in model.runs:
        arrays = iter(_mapped(model.folder, name) if name else ())
        found.append([(EliasFano(int(shift[0]), low, high, before), *rest)
                      for shift, low, high, before, *rest in zip(*[arrays] * 7, strict=True)])
    return found


def _quantised(shares: np.ndarray) -> np.ndarray:
    return np.round((np.maximum(np.log10(shares), _LOWEST) - _LOWEST) * (_STEP - 1)).astype("<u2")


def _restored(steps: np.ndarray) -> np.ndarray:
    return 10.0 ** (steps / (_STEP - 1) + _LOWEST)


def _packed(values: np.ndarray) -> bytes:
    """Integers in compressed form, all first bytes before all second ones."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def _unpacked(content: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(content), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    return np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]


def _summed(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The different rows of the columns in order, and the sum of the counts of each.

    All columns but the first hold numbers below 2 ** 32.
    """
    order = np.argsort(columns[0])
    new = _changes(columns[0][order])
    for column in columns[1:]:
        codes = np.cumsum(new) << 32 | column[order]
        again = np.argsort(codes)
        order, new = order[again], _changes(codes[again])
    first = np.flatnonzero(new)
    return [column[order[first]] for column in columns], np.add.reduceat(counts[order], first) if len(first) else counts


def _folded(parts: Iterable[list[np.ndarray]], least: int = 1 << 20) -> tuple[list[np.ndarray], np.ndarray]:
    """The sums of all parts, each some columns and the counts of their rows.

    Parts are summed as they come: about three times the different rows are held, or ``least`` rows, however many parts there are.
    """
    held, size, limit = [], 0, least
    for part in parts:
        held.append(part)
        size += len(part[-1])
        if size > limit:
            *columns, counts = map(np.concatenate, zip(*held, strict=True))
            columns, counts = _summed(columns, counts)
            held, size = [[*columns, counts]], len(counts)
            limit = max(least, 2 * size)
    *columns, counts = map(np.concatenate, zip(*held, strict=True))
    return _summed(columns, counts)


def _learn_words(texts: DataFrame, folder: str, shards: int) -> list:
    """Writes the words of each shard with their counts; returns a row per shard."""
    def counted(batches):
        for _, bodies in blocks(batches):
            words, _ = _tokens(bodies)
            counts = Counter(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_hashes(list(counts)).view(np.int64)), pa.array(list(counts.values()), pa.int64())], ["hash", "count"])

    def stored_words(key, group):
        hashes = group.column("hash").to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        counts = group.column("count").to_numpy()[order]
        name = _write(folder, ".words", hashes[order], counts)
        return pa.table({"shard": [key[0].as_py()], "file": [name], "size": [len(counts)], "total": [int(counts.sum())]})

    words = texts.mapInArrow(counted, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))
    words = words.withColumn("shard", F.shiftright(F.shiftrightunsigned("hash", 32) * shards, 32))
    return words.groupBy("shard").applyInArrow(stored_words, "shard long, file string, size long, total long").collect()


def _runs(numbers: np.ndarray, sizes: np.ndarray, model: Model) -> list[np.ndarray]:
    """For each token, the code of its pair with the word before it, and the numbers of the words after it, plus 1.

    After the end of a text stands 0.
    """
    goes_on = np.ones(len(numbers), bool)
    goes_on[np.cumsum(sizes) - 1] = False
    columns, inside = [np.roll(numbers, 1) * model.n_words + numbers], goes_on
    for ahead in range(1, model.order - 1):
        columns.append(np.where(inside, np.roll(numbers, -ahead) + 1, 0))
        inside = inside & np.roll(goes_on, -ahead)
    return columns


def _level(contexts: np.ndarray, n_contexts: int, followers: np.ndarray, counts: np.ndarray) -> tuple[list[np.ndarray], list[int]]:
    """The stored arrays of a level, from what follows each context and how often, in order; and its runs seen once and twice."""
    begins = np.searchsorted(contexts, np.arange(n_contexts + 1))
    totals = np.bincount(contexts, counts, minlength=n_contexts)
    pointers = EliasFano.encoded(begins)
    variety = np.where(totals, np.diff(begins) / np.maximum(totals, 1), 1)
    arrays = [np.array([pointers.shift]), *pointers.arrays, _quantised(variety), followers.astype("<u4"),
              _quantised(counts / totals[contexts])]
    return arrays, [int((counts == 1).sum()), int((counts == 2).sum())]


def _discount(once: int, twice: int) -> float:
    """What is taken from the count of each run for runs that were not seen."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def _whole(counts: np.ndarray) -> np.ndarray:
    """Counts worked out from quantised shares, which are exact enough to tell small ones apart."""
    return np.where(counts < 500, np.rint(counts), counts)


def _learn_runs(texts: DataFrame, model: Model) -> list:
    """Writes what follows the words of each shard, and the runs that begin with them; returns a row per shard."""
    firsts = np.array(model.first_numbers, np.int64)
    sizes = np.diff(np.append(firsts, model.n_words))

    def counted(batches):
        for _, bodies in blocks(batches):
            numbers, _, lengths = _vocabulary(model).tokens(bodies)
            (pairs, *more), counts = _summed(_runs(numbers, lengths, model), np.ones(len(numbers), np.int64))
            cuts = np.searchsorted(pairs, np.append(firsts, model.n_words) * model.n_words)
            rows = [(shard, _packed(np.diff(pairs[a:b], prepend=0)),
                     [_packed(column[a:b].astype("<u4")) for column in (*more, counts)])
                    for shard, (a, b) in enumerate(pairwise(cuts.tolist())) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["shard", "pairs", "more"])

    def part(pairs: bytes, more: list[bytes]) -> list[np.ndarray]:
        return [np.cumsum(_unpacked(pairs, "<i8")), *(_unpacked(column, "<u4").astype(np.int64) for column in more)]

    def stored_runs(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        (pairs, *more), counts = _folded(
            part(pairs.as_py(), more.as_py()) for batch in batches for pairs, more in zip(batch["pairs"], batch["more"], strict=True))
        new = _changes(pairs)
        first = np.flatnonzero(new)
        contexts, followers = np.divmod(pairs[first], model.n_words)
        arrays, rare = _level(contexts - firsts[shard], sizes[shard], followers, np.add.reduceat(counts, first))
        for depth in range(len(more)):
            # Runs that end with the text have no followers.
            places, n_places, inside = np.cumsum(new) - 1, len(first), more[depth] > 0
            places, counts, more = places[inside], counts[inside], [column[inside] for column in more]
            new = _changes(places << 32 | more[depth])
            first = np.flatnonzero(new)
            sums = np.add.reduceat(counts, first) if len(first) else counts
            for held, own in zip((arrays, rare), _level(places[first], n_places, more[depth][first] - 1, sums), strict=True):
                held += own
        yield pa.RecordBatch.from_pydict({"shard": [shard], "file": [_write(model.folder, ".runs", *arrays)], "rare": [rare]})

    runs = texts.mapInArrow(counted, "shard long, pairs binary, more array<binary>")
    return runs.groupBy("shard").applyInArrow(stored_runs, "shard long, file string, rare array<long>").collect()


def train(df: DataFrame, text: str, folder: str, shards: int | None = None, order: int = 3) -> Model:
    """Learns from all texts and stores the model's files in ``folder``.

    Every word and every run of up to ``order`` words (2 or more) counts, however rare. A null text is empty and counts as
    one end. The number of ``shards`` bounds the memory: a task holds the different runs of one. By default it is the number
    of shuffle partitions, 64 at least. The driver gets a row per shard.
    """
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    shards = shards or max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    texts = keyed_texts(df.withColumn("_key", F.lit(0)), "_key", text)
    found = {row.shard: row for row in _learn_words(texts, folder, shards)}
    sizes = [found[shard].size if shard in found else 0 for shard in range(shards)]
    names = tuple(found[shard].file if shard in found else "" for shard in range(shards))
    model = Model(folder, shards, names, tuple(int(n) for n in np.cumsum([0, *sizes[:-1]])), order, ("",) * shards,
                  sum(row.total for row in found.values()), sum(sizes))
    learned = _learn_runs(texts, model)
    runs = {row.shard: row.file for row in learned}
    # Over all shards, so that the model does not depend on how many there are.
    rare = np.array([row.rare for row in learned], np.int64).reshape(-1, order - 1, 2).sum(0)
    return replace(model, runs=tuple(runs.get(shard, "") for shard in range(shards)), discounts=tuple(_discount(*n) for n in rare.tolist()))


def token_probabilities(texts: list[bytes], model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Probability by the model, probability of the single word, and training count of each token; and the texts' sizes."""
    numbers, counts, sizes = _vocabulary(model).tokens(texts)
    single = (counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1))
    found, starts = single.copy(), np.cumsum(sizes) - sizes
    # The place of the longest run so far that ends with each token, in the shard of the run's first word.
    shards = np.searchsorted(model.first_numbers, numbers, side="right") - 1
    places = np.where(numbers < 0, -1, numbers - np.array(model.first_numbers)[shards])
    for depth in range(model.order - 1):
        before, shards = np.roll(places, 1), np.roll(shards, 1)  # the first word of a text follows the end of another
        if depth:
            before[starts] = -1  # and nothing before that end
        places = np.full(len(numbers), -1)
        shards = np.where(before < 0, model.shards, shards)
        order = np.argsort(shards.astype(np.uint16), kind="stable")
        cuts = np.searchsorted(shards[order], np.arange(model.shards + 1))
        for shard, (a, b) in enumerate(pairwise(cuts.tolist())):
            if a < b:
                pointers, weights, followers, shares = _levels(model)[shard][depth]
                own = order[a:b]
                context, back = np.unique(before[own], return_inverse=True)
                low, high = pointers.get(context), pointers.get(context + 1)
                places[own] = at = _successors(followers, low[back], high[back], numbers[own])
                kinds, variety, discount = high - low, _restored(weights[context]), model.discounts[depth]
                totals = _whole(np.maximum(kinds, 1) / variety)
                found[own] *= np.where(kinds, discount * kinds / totals, 1)[back]
                seen = at >= 0
                totals = totals[back][seen]
                found[own[seen]] += (_whole(_restored(shares[at[seen]]) * totals) - discount) / totals
    return found, single, counts, sizes


def score(df: DataFrame, key: str, text: str, model: Model) -> DataFrame:
    """The log10 probability of each whole text and its end.

    Returns ``key``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``single_score``, by the frequency of single
    words alone, and ``score``. A null text is empty: its only token is the end. Repeated rows are scored each by itself.
    """
    def tasks(batches):
        for part, bodies in blocks(batches):
            found, single, counts, sizes = token_probabilities(bodies, model)
            starts = np.cumsum(sizes) - sizes
            sums = [np.add.reduceat(values, starts) for values in ((counts > 0).astype(np.int64), np.log10(single), np.log10(found))]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(sizes), *map(pa.array, sums)], schema.names)

    schema = T.StructType([
        T.StructField("key", df.schema[key].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("n_known", T.LongType()), T.StructField("single_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    return keyed_texts(df, key, text).mapInArrow(tasks, schema)
