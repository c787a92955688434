"""XXH64 of many slices of one buffer at a time, with numpy."""

from __future__ import annotations

import numpy as np

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(lane: np.ndarray, word: np.ndarray) -> np.ndarray:
    return _rotated(lane + word * _P2, 31) * _P1


def xxh64(buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0) -> np.ndarray:
    """The unsigned XXH64 hash of each slice of ``buffer``, an array of bytes."""
    with np.errstate(over="ignore"):
        padded = np.concatenate([buffer, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        fours = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
        seed = np.uint64(seed)
        found = np.full(len(starts), seed + _P5)
        at = starts.astype(np.int64)
        long = np.flatnonzero(lengths >= 32)
        if len(long):
            begin, stripes = at[long], lengths[long] // 32
            lanes = [np.full(len(long), first) for first in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
            for stripe in range(int(stripes.max())):
                on = np.flatnonzero(stripes > stripe)
                for i, lane in enumerate(lanes):
                    lane[on] = _round(lane[on], eights[begin[on] + (32 * stripe + 8 * i)])
            merged = sum(_rotated(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18), strict=True))
            for lane in lanes:
                merged = (merged ^ _round(np.zeros_like(lane), lane)) * _P1 + _P4
            found[long] = merged
            at[long] += 32 * stripes
        found += lengths.astype(np.uint64)
        rest = lengths % 32
        for i in range(3):
            on = np.flatnonzero(rest >= 8 * (i + 1))
            word = _round(np.zeros(len(on), np.uint64), eights[at[on] + 8 * i])
            found[on] = _rotated(found[on] ^ word, 27) * _P1 + _P4
        at += rest // 8 * 8
        rest = rest % 8
        on = np.flatnonzero(rest >= 4)
        found[on] = _rotated(found[on] ^ (fours[at[on]].astype(np.uint64) * _P1), 23) * _P2 + _P3
        at[on] += 4
        rest = rest % 4
        for i in range(3):
            on = np.flatnonzero(rest > i)
            found[on] = _rotated(found[on] ^ (padded[at[on] + i].astype(np.uint64) * _P5), 11) * _P1
        found ^= found >> np.uint64(33)
        found *= _P2
        found ^= found >> np.uint64(29)
        found *= _P3
        return found ^ (found >> np.uint64(32))
