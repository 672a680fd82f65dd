"""Words of Arrow text columns as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. The functions work on the column's UTF-8 buffer for all rows at once, in
windows of bounded size, so a very long text needs no more memory per byte than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WINDOW = 1 << 19  # bytes hashed at a time
PART = 1 << 20  # bytes of text whose words are held at a time by steps that run after one another in one job
WHITE_SPACE = b" \t\n\v\f\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITE_SPACE)] = True
# Bytes that end a term: ASCII other than letters and digits. UTF-8 bytes of other letters are above.
_IS_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """All words of a column: byte range in ``buffer``, 64-bit code, and per row the range of
    its words, so row r has the words ``first[r]`` to ``first[r + 1]``."""

    buffer: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int) -> np.ndarray:
    out = np.empty(WINDOW + 1, np.uint64)
    out[0] = 1
    done = 1
    while done < len(out):
        step = min(done, len(out) - done)
        out[done:done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


_tables: dict[str, np.ndarray] = {}


def _table(name: str) -> np.ndarray:
    """Byte values and powers for the rolling code, made once in each Python process."""
    if not _tables:
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
        lowered = values.copy()
        lowered[65:91] = values[97:123]
        _tables.update(values=values, lowered=lowered, powers=_powers(_MULTIPLIER),
                       inverse=_powers(pow(_MULTIPLIER, -1, 1 << 64)))
    return _tables[name]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 buffer of a text column and each row's bounds in it; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), bounds


def slices(column: pa.Array, max_bytes: int = 4 << 20, max_rows: int | None = None) -> Iterator[tuple[int, pa.Array]]:
    """The column in consecutive parts of up to ``max_bytes`` of text (one row at least) and up to
    ``max_rows`` rows, each with the position of its first row."""
    _, bounds = text_bytes(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + max_bytes, "right")) - 1)
        end = min(end, at + (max_rows or len(column)))
        yield at, column.slice(at, end - at)
        at = end


def releasing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches. After the last one, Arrow gives the memory it no longer uses back to the system: the Python
    process waits for further tasks and would keep it from the executor beside it."""
    yield from batches
    pa.default_memory_pool().release_unused()


def words_of(column: pa.Array, lower: bool = False, terms: bool = False) -> Words:
    """The words of each text. With ``lower``, codes are those of the text with A-Z lowered. With
    ``terms``, ASCII punctuation separates words as well."""
    gap = _IS_GAP if terms else _IS_SPACE
    buffer, bounds = text_bytes(column)
    starts, ends, codes = [], [], []
    at, stop = int(bounds[0]), int(bounds[-1])
    values, powers, inverse = _table("lowered" if lower else "values"), _table("powers"), _table("inverse")
    while at < stop:
        end = min(at + WINDOW, stop)
        if end < stop:  # cut after white space; a longer word than the window is cut alone
            gaps = np.flatnonzero(gap[buffer[at:end]])
            row = int(bounds[np.searchsorted(bounds, end, "right") - 1])
            cut = max(at + int(gaps[-1]) + 1 if len(gaps) else at, row)
            if cut <= at:
                start, end = at, _word_end(buffer, at, int(bounds[np.searchsorted(bounds, at, "right")]), gap)
                starts.append(np.array([start])), ends.append(np.array([end]))
                codes.append(np.array([_long_code(buffer[start:end], values)], np.uint64))
                at = end
                continue
            end = cut
        part = buffer[at:end]
        inside = ~gap[part]
        edge = np.zeros(len(part) + 1, bool)  # where another row begins
        edge[bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end, "right")] - at] = True
        edge[0] = edge[-1] = True
        opens = inside & edge[:-1]
        opens[1:] |= inside[1:] & ~inside[:-1]
        closes = inside & edge[1:]
        closes[:-1] |= inside[:-1] & ~inside[1:]
        s, e = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * powers[:len(part)], out=total[1:])
        starts.append(s + at), ends.append(e + at)
        codes.append(mix((total[e] - total[s]) * inverse[s]))
        at = end
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(buffer, start, np.concatenate(ends) if ends else start,
                 np.concatenate(codes) if codes else np.zeros(0, np.uint64), np.searchsorted(start, bounds))


def _word_end(buffer: np.ndarray, at: int, stop: int, gap: np.ndarray) -> int:
    while at < stop:
        gaps = np.flatnonzero(gap[buffer[at:min(at + WINDOW, stop)]])
        if len(gaps):
            return at + int(gaps[0])
        at = min(at + WINDOW, stop)
    return stop


def _long_code(word: np.ndarray, values: np.ndarray) -> int:
    """The code of one word of any length, added up window by window."""
    total, scale = 0, 1
    for at in range(0, len(word), WINDOW):
        part = word[at:at + WINDOW]
        total += int((values[part] * _table("powers")[:len(part)]).sum(dtype=np.uint64)) * scale
        scale = scale * pow(_MULTIPLIER, WINDOW, 1 << 64) & _MASK
    return int(mix(np.array([total & _MASK], np.uint64))[0])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every run of ``size`` words within a row, and per row the range of its codes.
    A row with fewer words has one code, of all its words; one without words has none."""
    n, first = len(words.code), words.first
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words.code, np.zeros(size, np.uint64)])
    total = np.zeros(n, np.uint64)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[0], first[-1])  # words from here to the row's end
    for k in range(size):
        total += np.where(left > k, padded[k:k + n], np.uint64(0)) * weights[k]
    begins = np.zeros(n, bool)
    begins[first[:-1][np.diff(first) > 0]] = True
    keep = (left >= size) | begins
    counts = np.concatenate([[0], np.cumsum(keep)])
    return mix(total[keep]), counts[first]
