"""Splits whole texts into the pieces that a byte-level BPE vocabulary encodes one by one.

The split follows the published pattern of such vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It is computed on arrays of code points, so a batch of texts takes a few vector operations
instead of one regular-expression match per piece. Special strings of the vocabulary (such as
an end-of-text mark) are pieces of their own wherever they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tidemark.llm.words import MULTIPLIER, _power_tables, mix

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3

# Code points handled at once; bounds the temporary arrays to about 25 MB.
CHARS_AT_ONCE = 500_000

# Bytes of text that a task encodes at once; bounds its memory, whatever size Arrow batches have.
BATCH_BYTES = 4_000_000


@dataclass
class Pieces:
    """Texts as numbers of distinct pieces: ``codes`` lies text after text."""

    counts: np.ndarray  # pieces per text
    codes: np.ndarray  # per piece, its place in ``distinct``
    distinct: list[str]


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and random number of every code point."""
    points = "".join(map(chr, range(0x110000)))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, points):
            classes[found.start() : found.end()] = kind
    return classes, mix(np.arange(1, 0x110001, dtype=np.uint64) * MULTIPLIER) | np.uint64(1)


def _starts(chars: np.ndarray, kinds: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Where pieces start. ``cut`` marks where a text, or a part between special strings, starts."""
    n = len(chars)
    start = cut.copy()
    start[1:] |= kinds[1:] != kinds[:-1]
    runs = np.flatnonzero(start)
    ends = np.append(runs[1:], n)
    # White space before something else: its last character stands apart, and a plain space
    # there belongs to the piece that follows.
    inner = (kinds[runs] == SPACE) & (ends < n)
    inner[inner] = ~cut[ends[inner]]
    last = ends[inner] - 1
    start[last] = True
    start[last[chars[last] == 32] + 1] = False
    # Contractions: an apostrophe that starts a piece, with s, t, m, d, re, ve or ll after it.
    quote = runs[(ends - runs == 1) & (chars[runs] == 39)]
    quote = quote[start[quote] & (quote + 1 < n)]
    quote = quote[~cut[quote + 1]]
    one = np.isin(chars[quote + 1], [ord(c) for c in "stmd"])
    rest = quote[~one]
    rest = rest[rest + 2 < n]
    rest = rest[~cut[rest + 2]]
    pair = chars[rest + 1].astype(np.int64) * 256 + np.minimum(chars[rest + 2], 255)
    two = np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
    for at, length in ((quote[one], 2), (rest[two], 3)):
        start[at + 1] = False
        start[(at + length)[at + length < n]] = True
    return np.flatnonzero(start)


def _slice(texts: list[str], special: re.Pattern | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, str]:
    """(pieces per text, start of each piece and the end, fingerprint of each piece, all text)."""
    whole = "".join(texts)
    chars = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    if not len(chars):
        return np.zeros(len(texts), np.int64), np.zeros(1, np.int64), np.empty(0, np.uint64), whole
    classes, values = _tables()
    cut = np.zeros(len(chars) + 1, bool)
    cut[first] = True
    marks = []
    if special is not None:
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            marks += [m.span() for m in special.finditer(whole, a, b)]
        cut[[x for span in marks for x in span]] = True
    starts = _starts(chars, classes[chars], cut[:-1])
    if marks:  # no piece starts within a special string
        inside = np.zeros(len(chars) + 1, np.int8)
        inside[[a + 1 for a, _ in marks]] += 1
        inside[[b for _, b in marks]] -= 1
        starts = starts[np.cumsum(inside)[starts] == 0]
    power, inverse = _power_tables(max(1 << max(len(chars) - 1, 1).bit_length(), CHARS_AT_ONCE))
    keys = mix(np.add.reduceat(values[chars] * power[: len(chars)], starts) * inverse[starts])
    at = np.searchsorted(starts, first)
    return np.diff(at), np.append(starts, len(chars)), keys, whole


def split_pieces(texts: list[str], special: list[str]) -> Pieces:
    """Split ``texts``; equal pieces anywhere in them get the same code."""
    pattern = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
    counts, keys, edges, wholes = [], [], [], []
    row = 0
    while row < len(texts):
        size, end = 0, row
        while end < len(texts) and (end == row or size + len(texts[end]) <= CHARS_AT_ONCE):
            size += len(texts[end])
            end += 1
        for into, part in zip((counts, edges, keys, wholes), _slice(texts[row:end], pattern), strict=True):
            into.append(part)
        row = end
    if not keys:
        return Pieces(np.zeros(0, np.int64), np.zeros(0, np.int64), [])
    codes, distinct = pd.factorize(np.concatenate(keys))
    first = np.empty(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    ends = np.cumsum([len(k) for k in keys])
    strings = [""] * len(distinct)
    places = np.searchsorted(ends, first, "right")
    for i, (whole, edge, end, found) in enumerate(zip(wholes, edges, ends, keys, strict=True)):
        here = np.flatnonzero(places == i)
        at = first[here] - (end - len(found))
        for code, a, b in zip(here.tolist(), edge[at].tolist(), edge[at + 1].tolist(), strict=True):
            strings[code] = whole[a:b]
    return Pieces(np.concatenate(counts), codes, strings)


def small_batches(batches: Iterator[pa.RecordBatch], column: int, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``size`` bytes in each, or one longer value."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < len(ends):
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(row, end - row)
            row = end


def gather(lengths: np.ndarray, values: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists ``codes`` out of lists stored end to end; also the new lengths."""
    starts = np.cumsum(lengths) - lengths
    sizes = lengths[codes]
    shift = np.repeat(starts[codes] - (np.cumsum(sizes) - sizes), sizes)
    return values[shift + np.arange(len(shift))], sizes
