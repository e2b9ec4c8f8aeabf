"""Word hashes and word-shingle sets, computed on whole Arrow text columns.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z. A document's set holds the 64-bit hashes of its runs of
``width`` words; a shorter document has one element, the hash of all its
words; a document without words, or a null, has none. Hashes depend on the
text alone, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
SLICE_BYTES = 1 << 17

_rng = np.random.Generator(np.random.PCG64(20210607))
_BYTE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(1, 2**64, 1 << 16, dtype=np.uint64) | np.uint64(1)
_TURN = _rng.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_SHORT = 24  # bytes of a word whose values are looked up ready multiplied
_PLACED = _BYTE * _PLACE[:_SHORT, None]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer: every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the row offsets into them; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("") if column.null_count else column.cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _words_of(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the words of one slice; ``breaks`` also end words."""
    inside = (data != 32) & (data - np.uint8(9) > 4)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    breaks = breaks[breaks < len(data)]
    begins[breaks] = inside[breaks]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    finish = inside.copy()
    finish[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(finish) + 1
    length = ends - starts
    # Words in falling order of length: those that have a byte at a place are always the first ones.
    short = np.minimum(length, _SHORT).astype(np.uint8)
    order = np.argsort(_SHORT - short, kind="stable")
    at, value = starts[order], length[order].astype(np.uint64)
    for values, count in zip(_PLACED, len(at) - np.cumsum(np.bincount(short, minlength=_SHORT + 1))):
        value[:count] += values[data[at[:count]]]
        at[:count] += 1
    total = np.empty_like(value)
    total[order] = value
    long = np.flatnonzero(length > _SHORT)
    if len(long):
        rest = length[long] - _SHORT
        heads = np.cumsum(rest) - rest
        place = np.arange(rest.sum()) - np.repeat(heads, rest) + _SHORT
        total[long] += np.add.reduceat(_BYTE[data[np.repeat(starts[long], rest) + place]] * _PLACE[place & 0xFFFF], heads)
    return starts, ends, mix(total)


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all rows: byte start and end in the column's buffer, hash, and row bounds.

    The words of row ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``.
    Bytes are worked through in slices, so a very long text needs no more
    working memory than many short ones.
    """
    data, offsets = text_buffer(column)
    found, at = [], 0
    while at < len(data):
        end = min(len(data), at + SLICE_BYTES)
        while end < len(data):  # never cut a word
            gap = np.flatnonzero(_SPACE[data[end:end + 65536]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(len(data), end + 65536)
        rows = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)]
        a, b, h = _words_of(data[at:end], rows - at)
        found.append((a + at, b + at, h))
        at = end
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends, hashes = (np.concatenate(x) for x in zip(*found))
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def row_slices(column: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """The column in consecutive pieces of about ``most`` bytes, each with its first row's number."""
    _, offsets = text_buffer(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, column.slice(at, end - at)
        at = end


def runs(hashes: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words, or of all if there are fewer."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total += hashes[k:k + count] * _TURN[k]
    return mix(total)


def shingle_sets(column: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    for _, part in row_slices(column):
        _, _, hashes, bounds = words(part)
        for a, b in zip(bounds[:-1], bounds[1:]):
            found = np.sort(runs(hashes[a:b], width))
            yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


class Known:
    """Finds which of many hashes are among some known ones; one bit rules out most of them."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self._bits = np.zeros(1 << 20, bool)
        self._bits[self.keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a known one, and its number in ``keys``."""
        at = np.flatnonzero(self._bits[hashes >> np.uint64(44)])
        if not len(at):
            return at, at
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


def characters_before(data: np.ndarray) -> np.ndarray:
    """For each byte place of UTF-8 text, also its end, how many characters begin before it."""
    return np.append(np.int32(0), np.cumsum(data & 0xC0 != 0x80, dtype=np.int32))


def characters(data: np.ndarray, row: int, *places: int) -> list[int]:
    """Byte places in a text that begins at byte ``row``, as numbers of its characters."""
    return [int(np.count_nonzero(data[row:at] & 0xC0 != 0x80)) for at in places]
