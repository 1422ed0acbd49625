"""Splitting whole texts into hashed words, many texts at a time.

The operators that compare or count words work on 64-bit word hashes. They are
computed here with numpy over the bytes of an Arrow column, so that no Python
object is made for a word. ASCII capitals are lowered first. A word is a
longest run of bytes that are not separators; separators are ASCII, so cutting
bytes and cutting characters give the same words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Separators of the plain word rule: space, tab, line breaks, vertical tab and form feed.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Separators of the letter-and-digit rule: every ASCII character that is neither.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

#: Bytes of text handled at once; one longer text is still handled whole.
SLICE_BYTES = 4_000_000
#: Words longer than this are hashed one by one.
LONG_WORD = 1024

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Keeps the first n bytes of a little-endian 8-byte word.
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; different inputs stay different."""
    h = (h ^ (h >> _HALF)) * _ODD
    h = (h ^ (h >> np.uint64(29))) * _ODD_2
    return h ^ (h >> _HALF)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, so that work arrays stay small."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
    part = offsets[:-1] // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def cut_long_texts(batch: pa.RecordBatch, breaks: bytes, text: str = "text", size: int = SLICE_BYTES) -> pa.RecordBatch:
    """Cut texts of more than ``size`` bytes into several rows, right before runs of ``breaks``; other columns repeat.

    A text without such bytes stays whole.
    """
    at = batch.schema.get_field_index(text)
    data, offsets = text_bytes(batch.column(at))
    long = np.flatnonzero(np.diff(offsets) > size)
    if not len(long):
        return batch
    apart = np.zeros(256, bool)
    apart[list(breaks)] = True
    cuts = []
    for row in long.tolist():
        start, end = offsets[row], offsets[row + 1]
        own = apart[data[start:end]]
        places = start + np.flatnonzero(own[1:] & ~own[:-1]) + 1
        # The first place in each stretch of ``size`` bytes.
        _, first = np.unique((places - start) // size, return_index=True)
        cuts.append(places[first])
    bounds = np.sort(np.concatenate([offsets, *cuts]))
    row = np.searchsorted(offsets, bounds[:-1], "right") - 1
    # Empty texts share their place with the text after them.
    empty = np.flatnonzero(np.diff(bounds) == 0)
    row[empty] = np.flatnonzero(np.diff(offsets) == 0)
    strings = pa.LargeStringArray.from_buffers(len(row), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    columns = [strings if k == at else column.take(pa.array(row)) for k, column in enumerate(batch.columns)]
    return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII capitals in lower case."""
    return _LOWER[data]


def spans_as_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte spans as a string column; they must begin and end between characters."""
    own = np.concatenate([[0], np.cumsum(ends - starts)])
    joined = data[np.repeat(starts - own[:-1], ends - starts) + np.arange(own[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(own), pa.py_buffer(joined)).cast(pa.string())


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the index of the first word of each text (one more at the end)."""
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~apart[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    # A text that ends inside a word ends the word.
    joints = offsets[1:-1]
    joints = joints[inside[joints] & inside[joints + 1]]
    first[joints] = True
    last[joints] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, offsets)


def hashed_words(column: pa.Array, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column in order, and the index of each row's first word (one more at the end)."""
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets, separators)
    return hash_spans(data, starts, ends), rows


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """Hash byte spans, by default after lowering ASCII capitals, eight bytes of every span at a time."""
    lowered = np.zeros(len(data) + 8, np.uint8)
    lowered[:-8] = _LOWER[data] if lower else data
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=lowered, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _ODD_2
    for k in np.flatnonzero(lengths > LONG_WORD):
        digest = hashlib.blake2b(lowered[starts[k] : ends[k]].tobytes(), digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    hashes = _absorb(hashes, eight[starts] & _FIRST_BYTES[np.minimum(lengths, 8)], lengths <= LONG_WORD)
    left = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
    done = 8
    while len(left):
        rest = lengths[left] - done
        hashes[left] = _absorb(hashes[left], eight[starts[left] + done] & _FIRST_BYTES[np.minimum(rest, 8)])
        left = left[rest > 8]
        done += 8
    return hashes


def _absorb(h: np.ndarray, word: np.ndarray, where: np.ndarray | None = None) -> np.ndarray:
    out = (h ^ word) * _ODD
    out ^= out >> _HALF
    return out if where is None else np.where(where, out, h)


def shingles(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the index of each text's first run.

    A text with fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(rows)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(runs)])
    start = np.repeat(rows[:-1] - firsts[:-1], runs) + np.arange(firsts[-1])
    length = np.repeat(np.minimum(counts, width), runs)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    h = length.astype(np.uint64)
    for k in range(width):
        h = (h ^ np.where(length > k, padded[start + k], np.uint64(0))) * _ODD
        h ^= h >> _HALF
    return mix(h), firsts
