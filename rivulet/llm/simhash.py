"""SimHash fingerprints of texts, and near duplicates by meet-in-the-middle ball hashing.

Two fingerprints within ``2 r`` differing bits have a common variant at most ``r`` bits from each.
So every fingerprint emits all its variants within ``r`` bits, and fingerprints that meet at a variant are linked.
Two within ``2 r - 1`` bits have one that is at most ``r - 1`` bits from one of them. There, links go to such near ones only.

Variants are dealt to cells by a function linear in their bits: cell bit ``b`` is the parity of the bits
``b``, ``b + cell_bits``, and so on. The variants of a fingerprint then fall in few cells, the same relative to
its own cell for all fingerprints. Each cell gets a fingerprint once and spells out its variants there, so
the shuffle moves tens of rows per fingerprint, not thousands, and near copies spread evenly over the cells.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.components import smallest_reachable
from rivulet.llm.hashing import xxh64
from rivulet.llm.shipping import ship_package
from rivulet.llm.texts import blocks, keyed_texts, ranges, word_spans
from rivulet.plans.materialize import stored

SEED = 42
BITS = 64
#: One row per byte value, one column per bit, lowest first.
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
#: Keeps the eight bytes of a hash apart when they are counted together.
_COLUMN = np.arange(8, dtype=np.int64) * 256


def fingerprints_of(texts: list[bytes], shingle: int) -> np.ndarray:
    """For each text, the majority of each bit over the XXH64 hashes of all runs of ``shingle`` words.

    A-Z count as a-z. A text with fewer words is hashed whole; one without words has fingerprint 0.
    """
    buffer, starts, ends, counts = word_spans(texts)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first = ranges(np.cumsum(counts) - counts, shingles)
    last = first + np.repeat(np.minimum(counts, shingle) - 1, shingles)
    hashes = xxh64(buffer, starts[first], ends[last] - starts[first], SEED).astype("<u8").view(np.uint8).reshape(-1, 8)
    found = np.zeros((len(texts), BITS), bool)
    stop = 0
    for i, number in enumerate(shingles.tolist()):
        start, stop = stop, stop + number
        own = hashes[start:stop] + _COLUMN
        ones = np.bincount(own.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
        found[i] = 2 * ones.ravel() > number
    return np.packbits(found, axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(df: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and the 64-bit ``fingerprint`` of each text as a long; a null text counts as empty."""
    def tasks(batches):
        for part, texts in blocks(batches):
            found = pa.array(fingerprints_of(texts, shingle).astype(np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("key"), found], ["key", "fingerprint"])

    schema = T.StructType([T.StructField("key", df.schema[key].dataType), T.StructField("fingerprint", T.LongType())])
    return keyed_texts(df, key, text).mapInArrow(tasks, schema)


def _masks(radius: int, cell_bits: int) -> dict[int, np.ndarray]:
    """All changes of at most ``radius`` bits, by the cell bits that they change."""
    found = defaultdict(list)
    for size in range(radius + 1):
        for bits in combinations(range(BITS), size):
            cell = mask = 0
            for bit in bits:
                cell ^= 1 << bit % cell_bits
                mask |= 1 << bit
            found[cell].append(mask)
    return {cell: np.array(masks, np.uint64) for cell, masks in found.items()}


def _cells(values: np.ndarray, cell_bits: int) -> np.ndarray:
    """The cell of each value: the exclusive or of its digits in base ``2 ** cell_bits``."""
    cells = np.zeros(len(values), np.uint64)
    for shift in range(0, BITS, cell_bits):
        cells ^= values >> np.uint64(shift)
    return (cells & np.uint64((1 << cell_bits) - 1)).astype(np.int64)


def _meetings(found: np.ndarray, cell: int, masks: dict[int, np.ndarray], cell_bits: int,
              distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that meet at a variant in this cell.

    Those that share a variant are chained in the order of their numbers, not paired each with each. With an odd distance,
    two that are both over half of it away from the variant may be too far apart: these follow the others, and
    each is paired with the last of those.
    """
    away = _cells(found, cell_bits) ^ cell
    variants, owners = [], []
    for change in np.unique(away).tolist():
        own = np.flatnonzero(away == change)
        own_masks = masks[change]
        variants.append((found[own][:, None] ^ own_masks[None, :]).ravel())
        owners.append(np.repeat(own.astype(np.int32), len(own_masks)))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    # Most variants are met once: sort only those whose low bits, mixed, were seen twice.
    slots = 1 << max(8, int(len(variants) * 4).bit_length())
    slot = ((variants * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - slots.bit_length())).astype(np.int64)
    again = np.bincount(slot, minlength=slots)[slot] > 1
    variants, owners = variants[again], owners[again]
    far = np.bitwise_count(variants ^ found[owners]) > distance // 2
    order = np.lexsort((owners + far * np.int64(len(found)), variants))
    variants, owners, far = variants[order], owners[order], far[order]
    # The last one before each that is not far from its variant.
    last = np.maximum.accumulate(np.where(far, 0, np.arange(len(far))))[:-1]
    same = (variants[1:] == variants[last]) & ~far[last]
    pairs = np.unique(owners[last[same]].astype(np.int64) << 32 | owners[1:][same])
    return found[pairs >> 32], found[pairs & 0xFFFFFFFF]


def links(prints: DataFrame, distance: int = 4, cell_bits: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` between the distinct longs in column ``fingerprint`` that differ in at most ``distance`` bits.

    Fingerprints within the distance are always connected, directly or through others that are linked.
    Large groups of near copies get a number of links in proportion to their size, not to its square.
    ``cell_bits`` sets the number of cells, ``2 ** cell_bits``; by default it grows with the number of fingerprints,
    so that a cell holds some thousands of them. It doesn't change which fingerprints are connected.
    """
    ship_package(prints.sparkSession)
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    if cell_bits is None:
        cell_bits = min(24, max(8, math.ceil(math.log2(distinct.count() + 1)) - 8))
    masks = _masks((distance + 1) // 2, cell_bits)

    def dealt(batches):
        changes = np.array(list(masks), np.int64)
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            for start in range(0, len(values), 4096):
                part = values[start:start + 4096]
                cells = _cells(part.view(np.uint64), cell_bits)[:, None] ^ changes[None, :]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.ravel().astype(np.int32)), pa.array(np.repeat(part, len(changes)))], ["cell", "fingerprint"])

    def met(key, group):
        left, right = _meetings(group.column("fingerprint").to_numpy().view(np.uint64), key[0].as_py(), masks,
                                cell_bits, distance)
        return pa.table({"a": left.view(np.int64), "b": right.view(np.int64)})

    in_cells = distinct.mapInArrow(dealt, "cell int, fingerprint long")
    return in_cells.groupBy("cell").applyInArrow(met, "a long, b long").distinct()


def near_duplicates(df: DataFrame, key: str, text: str, shingle: int, distance: int) -> DataFrame:
    """The group of near duplicates of each text.

    Texts are linked when their fingerprints differ in at most ``distance`` bits, and a group holds all that can be
    reached over links. Returns ``key``, ``fingerprint`` (a long) and ``component``, the smallest key of the group.
    Texts that are null or have no word share fingerprint 0 and are linked like any other. Repeated
    rows are kept. A group of which all keys are null has a null component.
    """
    prints = stored(df.sparkSession, fingerprints(df, key, text, shingle), "fingerprints")
    roots = smallest_reachable(links(prints, distance))
    firsts = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    firsts = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    firsts = firsts.withColumn("root", F.coalesce("root", "fingerprint"))
    components = firsts.groupBy("root").agg(F.min("first").alias("component"))
    by_print = firsts.select("fingerprint", "root").join(components, "root").drop("root")
    return prints.join(by_print, "fingerprint").select("key", "fingerprint", "component")
