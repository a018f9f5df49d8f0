"""Word boundaries and 64-bit word hashes of whole Arrow text columns, computed with numpy.

Texts are read as UTF-8 bytes. A word is a run of bytes that the byte table
keeps; every separator is ASCII, so multi-byte characters are never cut.
The work is done in blocks of a fixed number of bytes, so memory beyond the
text itself grows with the number of words only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0xD1342543DE82EF95)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_table(separators: str, lower: bool) -> np.ndarray:
    """Map each byte to itself, to its lower-case form, or to 0 when it separates words."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    table[[ord(c) for c in separators]] = 0
    return table


SPACES = " \t\n\v\f\r"
# Everything ASCII that is neither a digit nor a letter.
NOT_ALPHANUMERIC = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


class Words(NamedTuple):
    """Words of a text column in order: row r owns words ``rows[r]`` to ``rows[r + 1]``."""

    data: np.ndarray
    data_row: np.ndarray  # offset of each row's first byte, and the end of the last
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def find_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Words of every text; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1] if n \
        else np.zeros(1, np.int64)
    body = texts.buffers()[2] if n else None
    data = np.frombuffer(body, dtype=np.uint8)[offsets[0]:offsets[-1]] if body is not None and body.size \
        else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    size = len(data)
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)[table]
    kept = np.zeros(size + 2, dtype=bool)
    kept[1:-1] = table[data] != 0
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(kept[1:-1] & (~kept[:-2] | edge[:-1]))
    ends = np.flatnonzero(kept[1:-1] & (~kept[2:] | edge[1:])) + 1
    low = _powers(_BASE, _BLOCK)
    at_start, at_end = np.zeros(len(starts), np.uint64), np.zeros(len(ends), np.uint64)
    total, scale, high = np.uint64(0), np.uint64(1), low[-1:] * _BASE
    with np.errstate(over="ignore"):
        for begin in range(0, size, _BLOCK):
            part = data[begin:begin + _BLOCK]
            sums = np.empty(len(part) + 1, np.uint64)
            sums[0] = 0
            np.cumsum(codes[part] * low[:len(part)], out=sums[1:])
            sums = sums * scale + total
            i, j = np.searchsorted(starts, [begin, begin + len(part)])
            at_start[i:j] = sums[starts[i:j] - begin]
            i, j = np.searchsorted(ends, [begin + 1, begin + len(part) + 1])
            at_end[i:j] = sums[ends[i:j] - begin]
            total, scale = sums[-1], scale * high[0]
        # Dividing by the power at the word's start makes the hash independent of its position.
        back = _powers(_inverse(_BASE), _BLOCK)
        far = _powers(_inverse(high[0]), size // _BLOCK + 1)
        hashes = mix((at_end - at_start) * back[starts % _BLOCK] * far[starts // _BLOCK])
    return Words(data, offsets, np.searchsorted(starts, offsets), starts, ends, hashes)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words starting at each word that has so many from it on."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        if length <= 8:
            out = np.zeros(count, np.uint64)
            for k in range(length):
                out = out * _STEP + hashes[k:k + count]
            return mix(out + np.uint64(length))
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_STEP, len(hashes)), out=sums[1:])
        return mix((sums[length:] - sums[:-length]) * _powers(_inverse(_STEP), count) + np.uint64(length))


def shingle_sets(words: Words, length: int):
    """Per row, its sorted distinct word windows; a shorter text is one window, a text without words has none."""
    windows = window_hashes(words.hashes, length)
    for begin, end in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if end - begin >= length:
            yield np.unique(windows[begin:end - length + 1])
        else:
            yield window_hashes(words.hashes[begin:end], end - begin) if end > begin else np.zeros(0, np.uint64)
