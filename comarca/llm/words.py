"""Words, shingles and windows of whole Arrow text columns, as numpy arrays.

A text column is one run of UTF-8 bytes. Lower-casing touches A-Z only and
both word patterns are classes of single bytes (every byte of a multi-byte
character belongs to a word), so words are found and hashed for a whole batch
at once, without a Python object per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
#: Bytes that separate words: white space only, or all ASCII but letters and digits.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NON_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, one to one."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[U(1)], np.full(_BLOCK, base, U)]), dtype=U)


_CODE = mix(LOWER.astype(U) + U(1))
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Words(NamedTuple):
    """Words of the texts of a batch: text ``i`` has words ``first[i]`` up to
    ``first[i + 1]``; ``start`` and ``end`` are byte places in the batch."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts, the end last.
    A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = column.buffers()
    at = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice has about ``most`` bytes of text, or a
    single longer text."""
    for batch in batches:
        _, at = text_bytes(batch.column(batch.schema.get_field_index(text)))
        i = 0
        while i < len(batch):
            j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def find_words(data: np.ndarray, at: np.ndarray, separator: np.ndarray) -> Words:
    """Every word of every text with a 64-bit hash of its lower-cased bytes."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separator[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = ~inside
    ends[1:] &= inside[:-1]
    ends[0] = False
    edges = at[(at > 0) & (at < len(data))]
    edges = edges[inside[edges] & inside[edges - 1]]  # two texts touch within a run of letters
    begins[edges] = ends[edges] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes, i = np.empty(len(start), U), 0
    while i < len(start):
        low = start[i]
        j = int(np.searchsorted(end, low + _BLOCK, "right"))
        if j <= i:  # one word longer than a block
            word = LOWER[data[low : end[i]]].tobytes()
            hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        n = end[j - 1] - low
        sums = np.zeros(n + 1, U)
        np.cumsum(_CODE[data[low : low + n]] * _UP[:n], out=sums[1:])
        a, b = start[i:j] - low, end[i:j] - low
        hashes[i:j] = mix((sums[b] - sums[a]) * _DOWN[a] + (b - a).astype(U))
        i = j
    return Words(np.searchsorted(start, at), start, end, hashes)


def words_of(column: pa.Array, separator: np.ndarray) -> Words:
    return find_words(*text_bytes(column), separator)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on; windows can run over
    the end of a text, which callers rule out."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, U)
    for k in range(size):
        out = mix(out * U(3) + hashes[k : k + n])
    return out


def ragged(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``count[i]`` places for each i, joined."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - count), count)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, ascending, and where each set starts.
    A text of fewer than ``size`` words, but some, has its whole sequence."""
    n = np.diff(words.first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    at = np.concatenate([[0], np.cumsum(count)])
    values = np.empty(at[-1], U)
    full = window_hashes(words.hash, size)
    long = np.flatnonzero(n >= size)
    values[ragged(at[long], count[long])] = full[ragged(words.first[long], count[long])]
    for k in range(1, size):
        short = np.flatnonzero(n == k)
        if len(short):
            values[at[short]] = window_hashes(words.hash, k)[words.first[short]]
    return distinct(values, at)


def distinct(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each run ``values[at[i]:at[i + 1]]`` and drop its repeats."""
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a > 1:
            values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[at[:-1][at[:-1] < len(values)]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[at]


def run_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of each run ``values[at[i]:at[i + 1]]``, modulo 2^64 for hashes."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums[at[1:]] - sums[at[:-1]]


def set_keys(values: np.ndarray, at: np.ndarray) -> list[pa.Array]:
    """Two longs that name each set, whatever the order of its values."""
    return [pa.array(run_sums(mix(values + U(k)), at).view(np.int64)) for k in (1, 2)]


def list_column(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """An Arrow column of arrays of longs from joined runs."""
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.view(np.int64)))
