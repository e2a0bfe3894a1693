"""Token shards as wavelet matrices: compressed files that answer queries in place.

A file holds the token ids of a run of documents. The ids are stored as bit
planes, highest bit first; after each plane the ids are stably parted into
those with a 0 and those with a 1. One structure so gives the id at a place
(``access``), the number of times an id occurs before a place (``rank``) and
the place of its k-th occurrence (``select``). Planes are compressed in blocks
with the count of ones before each, so a query unpacks one block per plane.

Layout: magic, length of the head, head (JSON), documents (keys, then token
counts, as 64-bit integers, compressed), blocks.
"""

from __future__ import annotations

import functools
import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporion.llm.storage import new_folder, open_file, read_table, write_file, written
from emporion.llm.tokens import encoded_blocks, read_text, tokenizer_file

MAGIC = b"WVMX0001"
BLOCK_BITS = 1 << 19
TOKENS_PER_FILE = 8_000_000
NO_KEY = np.iinfo(np.int64).min  # stands for a null key in a file


def pack(ids: np.ndarray, keys: np.ndarray, lengths: np.ndarray) -> bytes:
    """Serialise the ids of documents ``keys`` with ``lengths`` tokens each."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    docs = squeeze(np.concatenate([keys, lengths]).astype("<i8").tobytes())
    head = {"n": len(ids), "width": width, "docs": len(keys), "doc_bytes": len(docs), "planes": []}
    blocks, at = [], 0
    row = ids.astype(np.uint16 if width <= 16 else np.uint32)
    for shift in range(width - 1, -1, -1):
        ones = (row >> shift & 1).astype(bool)
        plane = {"zeros": int(len(row) - np.count_nonzero(ones)), "at": [], "before": []}
        before = 0
        for start in range(0, len(row), BLOCK_BITS):
            part = ones[start : start + BLOCK_BITS]
            blocks.append(squeeze(np.packbits(part).tobytes()))
            plane["at"].append(at)
            plane["before"].append(before)
            at += len(blocks[-1])
            before += int(np.count_nonzero(part))
        plane["at"].append(at)
        head["planes"].append(plane)
        row = np.concatenate([row[~ones], row[ones]])
    text = json.dumps(head).encode()
    return b"".join([MAGIC, struct.pack("<Q", len(text)), text, docs, *blocks])


class TokenFile:
    """Reads a packed file; blocks are fetched and unpacked only when asked for."""

    def __init__(self, file):
        self.file = file
        if self._read(0, 8) != MAGIC:
            raise ValueError("not a token file")
        size = struct.unpack("<Q", self._read(8, 8))[0]
        self.head = json.loads(self._read(16, size))
        self.n, self.planes = self.head["n"], self.head["planes"]
        docs = zstandard.ZstdDecompressor().decompress(self._read(16 + size, self.head["doc_bytes"]))
        self.keys, self.lengths = np.frombuffer(docs, "<i8").reshape(2, -1)
        self.data = 16 + size + self.head["doc_bytes"]
        self._block = functools.lru_cache(maxsize=64)(self._unpack)

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _unpack(self, level: int, block: int) -> np.ndarray:
        at = self.planes[level]["at"]
        raw = self._read(self.data + at[block], at[block + 1] - at[block])
        bits = np.unpackbits(np.frombuffer(zstandard.ZstdDecompressor().decompress(raw), np.uint8))
        return bits[: min(BLOCK_BITS, self.n - block * BLOCK_BITS)].astype(bool)

    def _ones(self, level: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        if place >= self.n:
            return self.n - self.planes[level]["zeros"]
        block, rest = divmod(place, BLOCK_BITS)
        return self.planes[level]["before"][block] + int(np.count_nonzero(self._block(level, block)[:rest]))

    def access(self, place: int) -> int:
        """The token id at ``place``."""
        if not 0 <= place < self.n:
            raise IndexError(place)
        value = 0
        for level, plane in enumerate(self.planes):
            ones = self._ones(level, place)
            bit = bool(self._block(level, place // BLOCK_BITS)[place % BLOCK_BITS])
            value = value << 1 | bit
            place = plane["zeros"] + ones if bit else place - ones
        return value

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        """Where, after the last plane, the occurrences of ``token`` before ``stop`` lie."""
        if token >> len(self.planes):
            return 0, 0
        low, high = 0, min(stop, self.n)
        for level, plane in enumerate(self.planes):
            a, b = self._ones(level, low), self._ones(level, high)
            if token >> (len(self.planes) - 1 - level) & 1:
                low, high = plane["zeros"] + a, plane["zeros"] + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, token: int, stop: int | None = None) -> int:
        """How often ``token`` occurs before ``stop`` (default: in the whole file)."""
        low, high = self._range(token, self.n if stop is None else stop)
        return high - low

    def select(self, token: int, k: int) -> int:
        """The place of occurrence ``k`` (from 0) of ``token``."""
        low, high = self._range(token, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        place = low + k
        for level in range(len(self.planes) - 1, -1, -1):
            zeros, bit = self.planes[level]["zeros"], token >> (len(self.planes) - 1 - level) & 1
            place = self._find(level, bit, place - zeros if bit else place)
        return place

    def _find(self, level: int, bit: int, k: int) -> int:
        """The place of the k-th bit of value ``bit`` in a plane."""
        before = np.array(self.planes[level]["before"])
        if not bit:
            before = np.arange(len(before)) * BLOCK_BITS - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        return block * BLOCK_BITS + int(np.flatnonzero(self._block(level, block) == bool(bit))[k - before[block]])

    def tokens(self) -> np.ndarray:
        """All ids in order, undoing the parting plane by plane from the last."""
        row = np.zeros(self.n, np.uint32 if len(self.planes) > 16 else np.uint16)
        for level in range(len(self.planes) - 1, -1, -1):
            blocks = [self._unpack(level, b) for b in range(len(self.planes[level]["before"]))]
            ones = np.concatenate(blocks) if blocks else np.zeros(0, bool)
            zeros, back = self.planes[level]["zeros"], np.empty_like(row)
            back[~ones] = row[:zeros]
            back[ones] = row[zeros:] | row.dtype.type(1 << (len(self.planes) - 1 - level))
            row = back
        return row


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, key: str, text: str, end_id: int = 0, file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Encode every text and write the ids in ascending ``key`` order below ``folder``.

    Returns one row per file: path, number of tokens, and ``start``, the tokens
    in all files before it. Null texts are empty, ``end_id`` ends each document,
    rows with equal keys follow each other in the order of their texts, null
    keys come first. Files of failed task attempts are never listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/tokens/{part:06d}-{number:06d}-{uuid.uuid4().hex[:8]}.wvm"
            keys, ids, lengths = (np.concatenate(x) for x in zip(*held))
            write_file(path, pack(ids, keys, lengths))
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [path], "tokens": [len(ids)]})

        for keys, ids, bounds in encoded_blocks(batches, tokenizer_json, end_id):
            narrow = ids.astype(np.uint16) if not len(ids) or ids.max() < 1 << 16 else ids
            held.append((keys.cast(pa.int64()).fill_null(NO_KEY).to_numpy(zero_copy_only=False), narrow, np.diff(bounds)))
            size += len(ids)
            if size >= file_tokens:
                yield flush()
                number, held, size = number + 1, [], 0
        if held:
            yield flush()

    rows = docs.select(key, text).repartitionByRange(F.col(key)).sortWithinPartitions(key, text)
    files = rows.mapInArrow(write, "part long, number long, path string, tokens long")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return written(files, folder, "files").select(
        "path", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: key, start, token count and checksum of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as source:
                    file = TokenFile(source)
                    ids = memoryview(file.tokens().astype("<u4").tobytes())
                ends = np.cumsum(file.lengths)
                starts = ends - file.lengths
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(file.keys, pa.int64(), mask=file.keys == NO_KEY),
                    "start": pa.array(starts + row["start"], pa.int64()),
                    "n_tokens": pa.array(file.lengths, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, ends)], pa.int64()),
                })

    spread = files.repartition(max(1, files.count()))  # one file per task
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    vocabulary = read_text(tokenizer_file("byte_bpe_50k.json"))
    docs = read_table(spark, folder, "documents")
    return read_token_files(write_token_files(docs, new_folder(spark, "token_files"), vocabulary, "doc_id", "text"))
