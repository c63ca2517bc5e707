"""Fingerprints of the words of whole texts, computed for an Arrow batch at once.

A word is a run of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``). Its
fingerprint is a 64-bit polynomial hash of its UTF-8 bytes, equal in every task and session.
Operators that compare texts exchange these numbers instead of the words. Two different words
share a number with a probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Characters of text handled at once; bounds the temporary arrays to about 15 MB.
CHARS_AT_ONCE = 500_000

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that all their bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _byte_values(lower: bool, punctuation: bool, marks: str = "") -> np.ndarray:
    """A random number for each byte, 0 where words are parted; capitals as small letters if asked."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    values[[32, *range(9, 14), *marks.encode()]] = 0
    if not punctuation:
        values[[b for b in range(128) if not chr(b).isalnum()]] = 0
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _table_size(n: int) -> int:
    return max(1 << max(n - 1, 1).bit_length(), CHARS_AT_ONCE)


@lru_cache(maxsize=1)
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD1342543DE82EF95
    return _powers(base, n), _powers(pow(base, -1, 1 << 64), n)


@dataclass
class Words:
    """The words of consecutive texts (rows ``first`` to ``end`` of an array)."""

    first: int
    end: int
    data: np.ndarray  # the bytes of the texts, end to end
    text_starts: np.ndarray  # where each text starts in ``data``
    counts: np.ndarray  # words per text
    starts: np.ndarray  # where each word starts in ``data``
    keys: np.ndarray  # fingerprint of each word

    def rows(self) -> np.ndarray:
        """The text of each word, counted from 0."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def read_words(texts: pa.Array, lower: bool = False, punctuation: bool = True, marks: str = "") -> Iterator[Words]:
    """The words of slices of ``texts``.

    Null texts have no words. Without ``punctuation``, ASCII characters other than letters and
    digits part words as well; with ``marks``, these ASCII characters do. A slice holds about ``CHARS_AT_ONCE`` bytes, or one longer text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    chars = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + CHARS_AT_ONCE, "right")) - 1)
        part, text_starts = chars[ends[row] : ends[end]], ends[row:end] - ends[row]
        values = _byte_values(lower, punctuation, marks)[part]
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = text_starts[text_starts < len(part)]
        first[edges] = inside[edges]
        starts = np.flatnonzero(first)
        counts = np.diff(np.append(np.searchsorted(starts, text_starts), len(starts)))
        keys = np.empty(0, np.uint64)
        if len(starts):
            power, inverse = _power_tables(_table_size(len(part)))
            keys = mix(np.add.reduceat(values * power[: len(part)], starts) * inverse[starts])
        yield Words(row, end, part, text_starts, counts, starts, keys)
        row = end


def stems(words: Words, sizes: tuple[int, ...]) -> np.ndarray:
    """Fingerprints of the first bytes of each word (read in small letters, without punctuation),
    one row for each of ``sizes``; shorter words stay whole."""
    if not len(words.starts):
        return np.empty((len(sizes), 0), np.uint64)
    values = _byte_values(True, False)[words.data]
    lengths = np.add.reduceat((values != 0).astype(np.int64), words.starts)
    power, inverse = _power_tables(_table_size(len(values)))
    sums = np.append(np.uint64(0), np.cumsum(values * power[: len(values)], dtype=np.uint64))
    return np.stack([mix((sums[words.starts + np.minimum(lengths, n)] - sums[words.starts]) * inverse[words.starts]) for n in sizes])


def window_keys(words: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint for each run of ``length`` consecutive words (across texts as well)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, covered = words, 1
    while covered < length:  # double the run, the last time by what is missing
        step = min(covered, length - covered)
        out = mix(out[: len(out) - step] * MULTIPLIER + out[step:] + np.uint64(step))
        covered += step
    return out[:n]


def texts_without(words: Words, removed: np.ndarray) -> pa.StringArray:
    """The texts without the ``removed`` words. A word owns the bytes up to the next word or the
    end of its text."""
    edges = np.append(words.text_starts, len(words.data))
    until = np.minimum(np.append(words.starts[1:], len(words.data))[: len(words.starts)], edges[1:][words.rows()])
    cover = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(cover, words.starts[removed], 1)
    np.add.at(cover, until[removed], -1)
    kept = np.cumsum(cover[:-1]) == 0
    offsets = np.append(0, np.cumsum(kept))[edges].astype(np.int32)
    return pa.StringArray.from_buffers(len(words.counts), pa.py_buffer(offsets), pa.py_buffer(words.data[kept].tobytes()))
