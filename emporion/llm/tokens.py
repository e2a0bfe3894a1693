"""Encoding text columns to token ids, each distinct chunk of text once."""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from emporion.llm.words import gather_ragged, split_chunks, text_blocks

# Distinct chunks in each of the two generations a Python worker remembers, about 60 MB each.
REMEMBERED_CHUNKS = 300_000
REMEMBERED_IDS = 450_000  # distinct chunks remembered with their token ids
JOINED_CHUNKS = 200  # new chunks encoded as one text
PART_BYTES = 2 << 20  # text encoded at once: the arrays this needs are many times its size


class ChunkMemory:
    """Remembers what ``compute`` made of each chunk: a run of numbers of ``dtype``.

    A full generation becomes the old one; chunks that are met again move on to
    the new one, so frequent chunks stay known.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[bytes]], dtype=np.uint32):
        self.compute, self.dtype, self.known, self.old = compute, np.dtype(dtype), {}, {}

    def lookup(self, distinct: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and length of each chunk's run, and all runs joined."""
        chunks = distinct.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        runs = list(map(self.known.get, chunks))
        new = []
        for i in [i for i, run in enumerate(runs) if run is None]:
            runs[i] = run = self.old.get(chunks[i])
            if run is None:
                new.append(i)
            else:
                self.known[chunks[i]] = run
        for i, run in zip(new, self.compute([chunks[i] for i in new])):
            runs[i] = self.known[chunks[i]] = run
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known, self.old = {}, self.known
        lengths = np.fromiter(map(len, runs), np.int64, len(runs)) // self.dtype.itemsize
        return np.cumsum(lengths) - lengths, lengths, np.frombuffer(b"".join(runs), self.dtype)

    def encode(self, block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts of a block joined, and where each text's begin."""
        chunks = split_chunks(block)
        starts, lengths, flat = self.lookup(chunks.distinct)
        per_chunk = lengths[chunks.code]
        numbers = flat[gather_ragged(starts[chunks.code], per_chunk)]
        return numbers, np.concatenate([[0], np.cumsum(per_chunk)])[chunks.first]


def token_lengths(tokenizer_json: str) -> np.ndarray:
    """The UTF-8 bytes that each id of a byte-level vocabulary stands for."""
    tokenizer = json.loads(tokenizer_json)
    sizes = {i: len(token) for token, i in tokenizer["model"]["vocab"].items()}  # a letter per byte
    sizes |= {t["id"]: len(t["content"].encode()) for t in tokenizer.get("added_tokens") or []}
    length = np.zeros(max(sizes) + 1, np.int64)
    length[list(sizes)] = list(sizes.values())
    return length


class IdMemory(ChunkMemory):
    """Token ids by the tokenizers library, without added special tokens.

    The ids of all remembered chunks lie in one array. A full memory keeps
    what the last block used, which holds the frequent chunks.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.length = Tokenizer.from_str(tokenizer_json), token_lengths(tokenizer_json)
        self.remember({}, np.zeros(0, np.int64), np.zeros(0, np.uint32))

    def remember(self, place: dict[bytes, int], sizes: np.ndarray, ids: np.ndarray) -> None:
        self.place, self.sizes, self.ids = place, sizes, ids

    def compute(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each chunk, and the ids joined.

        The library takes long texts much faster than single chunks. Chunks that begin with a
        blank and end visibly split alike alone and in a row, so those are joined; the others
        are texts of their own. The lengths of the tokens then tell whose they are.
        """
        texts, row = [], []
        for chunk in chunks:
            if chunk[0] in b" \n" and chunk[-1] > 0x20 and (chunk[-1] < 0x80 or 0xC2 < chunk[-2] < 0xE0):
                row.append(chunk)
                if len(row) < JOINED_CHUNKS:
                    continue
                chunk = b""
            texts += [b"".join(row), chunk]
            row = []
        texts.append(b"".join(row))
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        ends = np.searchsorted(np.cumsum(self.length[ids]), np.cumsum(np.fromiter(map(len, chunks), np.int64)), side="right")
        return np.diff(ends, prepend=0), ids

    def lookup(self, distinct: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chunks = distinct.to_numpy(zero_copy_only=False)
        at = np.fromiter(map(self.place.get, chunks, itertools.repeat(-1)), np.int64, len(chunks))
        missing, known = np.flatnonzero(at < 0), len(self.place)
        new = chunks[missing].tolist()
        sizes, ids = self.compute(new)
        at[missing] = np.arange(known, known + len(new))
        self.place.update(zip(new, range(known, known + len(new))))
        self.remember(self.place, np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids]))
        starts, lengths = (np.cumsum(self.sizes) - self.sizes)[at], self.sizes[at]
        if len(self.place) <= REMEMBERED_IDS:
            return starts, lengths, self.ids
        used = self.ids[gather_ragged(starts, lengths)]
        self.remember(dict(zip(chunks.tolist(), range(len(chunks)))), lengths, used)
        return np.cumsum(lengths) - lengths, lengths, used


@functools.lru_cache(maxsize=2)
def id_memory(tokenizer_json: str) -> IdMemory:
    """One memory per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return IdMemory(tokenizer_json)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, block_bytes: int = 8 << 20,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Key, token ids and bounds of runs of documents (key, text); ``end_id`` ends each document."""
    memory = id_memory(tokenizer_json)
    for batch in batches:
        keys, at = batch.column(0), 0
        for block in text_blocks(batch.column(1), block_bytes):
            parts, sizes = [], [np.zeros(1, np.int64)]
            for part in text_blocks(block, PART_BYTES):
                ids, bounds = memory.encode(part)
                parts.append(np.insert(ids, bounds[1:], end_id))
                sizes.append(np.diff(bounds) + 1)
            yield keys.slice(at, len(block)), np.concatenate(parts), np.cumsum(np.concatenate(sizes))
            at += len(block)
