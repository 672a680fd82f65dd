"""Circulant MinHash signatures of shingle sets.

Two permutations of ``UNIVERSE`` slots make every coordinate: the first spreads the shingles
over the slots, the second is read shifted by one slot more for each coordinate, and the
smallest value met is that coordinate. The shifted readings of one shingle lie next to each
other, so a shingle costs one contiguous read however many coordinates there are.
"""

from __future__ import annotations

import numpy as np

from wagegrid.llm.words import mix

UNIVERSE = 1 << 20

_second: dict[int, np.ndarray] = {}


def _readings(coordinates: int) -> np.ndarray:
    """Row s: the second permutation as read from slot s on, for every coordinate."""
    if coordinates not in _second:
        order = np.argsort(mix(np.arange(UNIVERSE, dtype=np.uint64) + np.uint64(1 << 40))).astype(np.uint32)
        _second[coordinates] = np.lib.stride_tricks.sliding_window_view(
            np.concatenate([order, order[:coordinates]]), coordinates)
    return _second[coordinates]


def _slots(shingles: np.ndarray) -> np.ndarray:
    """The first permutation: multiplying by an odd number permutes the codes, whose upper
    bits name the slot."""
    return (shingles * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - 20)


def signature(shingles: np.ndarray, coordinates: int, step: int = 4096) -> np.ndarray:
    """The MinHash coordinates of one non-empty set of 64-bit shingle codes."""
    readings = _readings(coordinates)
    slots = _slots(shingles).astype(np.int64)
    low = readings[slots[:step]].min(axis=0)
    for at in range(step, len(slots), step):
        np.minimum(low, readings[slots[at:at + step]].min(axis=0), out=low)
    return low


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of consecutive coordinates; equal bands have equal keys."""
    rows = coordinates.reshape(bands, -1).astype(np.uint64)
    total = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        total = mix(total + column * np.uint64(0x9E3779B97F4A7C15))
    return total.view(np.int64)
