"""Splitting whole columns of text at white space without Python strings.

A *chunk* is a run of white space with the run of other characters after it.
No token of the public vocabularies used here, and no shingle word, reaches
from a visible character into the white space after it, so chunks can be
treated one by one and each distinct chunk only once. The splitting works on
the UTF-8 bytes of an Arrow text column; distinct chunks come from Arrow's
dictionary encoding, which compares bytes, so no two texts are ever confused.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once: bounds the memory of the arrays built per byte.
BLOCK_BYTES = 8 << 20


class Chunks(NamedTuple):
    """Chunks of consecutive texts: text i has chunks first[i] to first[i + 1]."""

    first: np.ndarray
    code: np.ndarray  # per chunk, its place in ``distinct``
    distinct: pa.BinaryArray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of whole texts of about ``block_bytes``; null becomes empty."""
    column = column.cast(pa.large_string()) if len(column) else column
    if column.null_count:
        column = pc.fill_null(column, "")
    start = 0
    if len(column):
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
        while start < len(column):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
            yield column.slice(start, stop - start)
            start = stop


def release_memory() -> None:
    """Give memory that Arrow and the C library hold for later use back to the system.

    Python workers outlive their tasks, so what one stage holds is missing in the next.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def text_bytes(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string array and the offsets of its texts."""
    _, offsets, data = block.buffers()
    bounds = np.frombuffer(offsets, np.int64)[block.offset : block.offset + len(block) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None and data.size else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def split_chunks(block: pa.Array) -> Chunks:
    """Split each text of a block before every run of white space."""
    raw, bounds = text_bytes(block)
    if not len(raw):
        return Chunks(np.zeros(len(bounds), np.int64), np.empty(0, np.int32), pa.array([], pa.binary()))
    # A blank starts a chunk if the character before it is certainly visible. Of characters
    # of several bytes, those led by C2, E1, E2 or E3 may be white space: no cut after them.
    visible = raw > 0x20
    maybe_blank = (raw == 0xC2) | ((raw >= 0xE1) & (raw <= 0xE3))
    visible[1:] &= ~maybe_blank[:-1]
    visible[2:] &= ~maybe_blank[:-2]
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = ((raw[1:] == 0x20) | (raw[1:] == 0x0A)) & visible[:-1]
    cut[bounds] = True
    cut[-1] = True
    edges = np.flatnonzero(cut).astype(np.int32)
    chunks = pa.BinaryArray.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(raw)])
    encoded = chunks.dictionary_encode()
    return Chunks(np.searchsorted(edges, bounds), encoded.indices.to_numpy(), encoded.dictionary)


def gather_ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges [start, start + length)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


# What words are made of: every visible byte, or only letters, small ones for capitals.
VISIBLE = np.where(np.arange(256) > 0x20, np.arange(256), 0).astype(np.uint8)
LETTERS = np.array([b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() and b < 0x80 else 0 for b in range(256)], np.uint8)


def split_words(block: pa.Array, table: np.ndarray = VISIBLE) -> Chunks:
    """The words of each text: runs between ASCII white space, each byte as ``table`` has it (0: left out)."""
    raw, bounds = text_bytes(block)
    shown = raw > 0x20
    start = shown.copy()
    start[1:] &= ~shown[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(raw))]
    start[inner] = shown[inner]
    begins = np.flatnonzero(start)
    data = table[raw]
    kept = data != 0
    edges = np.append(np.cumsum(kept)[begins] - kept[begins], np.count_nonzero(kept)).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(edges), pa.py_buffer(data[kept])])
    encoded = words.dictionary_encode()
    return Chunks(np.searchsorted(begins, bounds), encoded.indices.to_numpy(), encoded.dictionary)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all others (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(distinct: pa.BinaryArray) -> np.ndarray:
    """A 64-bit hash of each binary value, the same on every machine."""
    _, offsets, data = distinct.buffers()
    edges = np.frombuffer(offsets, np.int32)[distinct.offset : distinct.offset + len(distinct) + 1] if len(distinct) else np.zeros(1, np.int32)
    raw = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    edges = edges - edges[0]
    place = np.arange(len(raw)) - np.repeat(edges[:-1], np.diff(edges))
    letters = mix(raw.astype(np.uint64) + (place.astype(np.uint64) + np.uint64(1) << np.uint64(8)))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters, dtype=np.uint64)])[edges]
    return mix(np.diff(total) + np.diff(edges).astype(np.uint64))
