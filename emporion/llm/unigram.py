"""Unigram segmentation with a SentencePiece vocabulary, and its inverse.

Of all ways to write a text as pieces, the one with the highest sum of scores
is chosen (Viterbi). Pieces are found in a double-array trie over their bytes;
all distinct chunks of a block walk the trie together. Characters that no piece
covers become byte pieces. Decoding joins the pieces, turns white-space marks
into blanks and drops the blank put before each text.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from emporion.llm.storage import new_folder, read_table
from emporion.llm.tokens import ChunkMemory, tokenizer_file
from emporion.llm.words import gather_ragged, text_blocks

MARK = "▁".encode()
UNKNOWN_PENALTY = 10.0  # below the lowest score of a piece


class Pieces(NamedTuple):
    """A vocabulary: texts and scores by id, the ids of the 256 byte pieces, and the trie."""

    texts: list[bytes]  # as decoded: marks are blanks, byte pieces single bytes
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id of the piece that ends at a node, or -1


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a double-array trie: child c of node s is t = base[s] + c where check[t] = s."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for word, value in words.items():
        node = 0
        for byte in word:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = value
    size = 8 * len(children) + 4096
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = np.ones(size, bool)
    free[0], piece[0] = False, ends[0]
    # Places below 256 stay empty, as not every child could take them; families start looking at ``roomy``.
    first_free, roomy, queue = 256, 256, [(0, 0)]
    for node, slot in queue:
        if not children[node]:
            continue
        codes = np.array(sorted(children[node]))
        while not free[first_free]:
            first_free += 1
        low, start = first_free if len(codes) == 1 else roomy, 0
        while not start:  # the first place where every child fits, looked up by the hundred
            places = low + np.flatnonzero(free[low : low + 512]) - codes[0]
            fits = places[free[places[:, None] + codes].all(axis=1)]
            start, low = int(fits[0]) if len(fits) else 0, low + 512
        if len(codes) > 1:
            roomy = max(roomy, low - 1024)
        base[slot] = start
        free[start + codes], check[start + codes] = False, slot
        for code, child in children[node].items():
            piece[start + code] = ends[child]
            queue.append((child, start + code))
    used = int(np.flatnonzero(~free)[-1]) + 257
    return base[:used], check[:used], piece[:used]


def load_pieces(model_file: str) -> Pieces:
    """Read pieces and scores from a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts, scores, words, byte_ids = [], [], {}, np.full(256, model.unk_id(), np.uint32)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        scores.append(model.get_score(i))
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(b"")
        else:
            words[piece.encode()] = i
            texts.append(piece.encode().replace(MARK, b" "))
    return Pieces(texts, np.array(scores), byte_ids, *double_array(words))


def segment(chunks: list[bytes], pieces: Pieces) -> list[bytes]:
    """The best pieces of each chunk, as packed 32-bit ids. Blanks must already be marks."""
    sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
    order = np.argsort(-sizes, kind="stable")  # longest first: those still running are a prefix
    sizes = sizes[order]
    data = np.frombuffer(b"".join(chunks[i] for i in order) + b"\0", np.uint8)
    begin = np.cumsum(sizes) - sizes
    # One more cell than bytes in each chunk: best[cell] is the best score up to there.
    cell = begin + np.arange(len(sizes))
    best = np.full(int(sizes.sum()) + len(sizes) + 1, -np.inf)
    back = np.zeros(len(best), np.int32)
    token = np.full(len(best), -1, np.int32)
    best[cell] = 0.0
    floor = pieces.scores[pieces.piece[pieces.piece >= 0]].min() - UNKNOWN_PENALTY
    lead = data & 0xC0 != 0x80
    for start in range(int(sizes[0]) if len(sizes) else 0):
        live = int(np.searchsorted(-sizes, -start, side="left"))
        rows = np.flatnonzero(lead[begin[:live] + start])
        rows = rows[best[cell[rows] + start] > -np.inf]
        score = best[cell[rows] + start]
        width = 1 + (data[begin[rows] + start] >= 0xC0) + (data[begin[rows] + start] >= 0xE0) + (data[begin[rows] + start] >= 0xF0)
        single = np.zeros(len(rows), bool)
        node, at, walk = np.zeros(len(rows), np.int64), start, np.arange(len(rows))
        while len(walk):
            walk_rows = rows[walk]
            inside = at < sizes[walk_rows]
            walk, node, walk_rows = walk[inside], node[inside], walk_rows[inside]
            target = pieces.base[node] + data[begin[walk_rows] + at]
            found = (pieces.check[target] == node) & (pieces.base[node] > 0)
            walk, node, at = walk[found], target[found].astype(np.int64), at + 1
            ended = np.flatnonzero(pieces.piece[node] >= 0)
            ids, ending = pieces.piece[node[ended]], walk[ended]
            single[ending] |= width[ending] == at - start
            better(best, back, token, cell[rows[ending]] + at, score[ending] + pieces.scores[ids], start, ids)
        lost = np.flatnonzero(~single)
        better(best, back, token, cell[rows[lost]] + start + width[lost], score[lost] + floor, start, -1)
    return trace(chunks, order, sizes, cell, back, token, pieces)


def better(best, back, token, cells, scores, start, ids) -> None:
    """Keep a way into each cell if it beats the one known; of equals the earlier start stays."""
    won = scores > best[cells]
    cells = cells[won]
    best[cells], back[cells] = scores[won], start
    token[cells] = ids if np.isscalar(ids) else ids[won]


def trace(chunks, order, sizes, cell, back, token, pieces) -> list[bytes]:
    """Follow the best way back from each chunk's end, all chunks at once."""
    at, row = sizes.copy(), np.arange(len(sizes))
    found = []
    while len(row):
        row = row[at[row] > 0]
        here = cell[row] + at[row]
        found.append((row, token[here], back[here], at[row]))
        at[row] = back[here]
    out = [b""] * len(chunks)
    if not found:
        return out
    rows, ids, starts, ends = (np.concatenate(x) for x in zip(*found))
    by = np.lexsort((starts, rows))
    rows, ids, starts, ends = rows[by], ids[by], starts[by], ends[by]
    bounds = np.searchsorted(rows, np.arange(len(chunks) + 1))
    with_bytes = np.zeros(len(chunks), bool)
    with_bytes[rows[ids < 0]] = True
    flat = ids.astype("<u4").tobytes()
    for row, chunk in enumerate(order):
        a, b = bounds[row], bounds[row + 1]
        if with_bytes[row]:
            parts = [pieces.byte_ids[np.frombuffer(chunks[chunk][starts[i] : ends[i]], np.uint8)] if ids[i] < 0 else ids[i : i + 1] for i in range(a, b)]
            out[chunk] = np.concatenate(parts).astype("<u4").tobytes()
        else:
            out[chunk] = flat[4 * a : 4 * b]
    return out


def decode(ids: np.ndarray, bounds: np.ndarray, pieces: Pieces) -> pa.Array:
    """The text of each run of ids between ``bounds``, as binary."""
    lengths = np.fromiter(map(len, pieces.texts), np.int64, len(pieces.texts))
    table = np.frombuffer(b"".join(pieces.texts), np.uint8)
    size = lengths[ids]
    data = table[gather_ragged((np.cumsum(lengths) - lengths)[ids], size)]
    ends = np.concatenate([[0], np.cumsum(size)])[bounds]
    drop = np.unique(ends[:-1][np.diff(ends) > 0])  # the blank put before each text
    data = np.delete(data, drop[data[drop] == 0x20])
    removed = np.searchsorted(drop, ends, side="left")
    offsets = (ends - removed).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


@functools.lru_cache(maxsize=1)
def piece_memory(packed: bytes) -> tuple[ChunkMemory, Pieces]:
    pieces = pickle.loads(packed)
    return ChunkMemory(lambda chunks: segment([c.replace(b" ", MARK) for c in chunks], pieces)), pieces


def encode_pieces(docs: DataFrame, pieces: Pieces, key: str, text: str) -> DataFrame:
    """Encode every row's whole text and decode it again.

    Returns ``key``, ``piece_ids``, ``n_pieces`` and ``round_trip``: whether
    decoding gives the text back. That fails only for texts that hold the
    white-space mark itself. Null and empty texts have no pieces.
    """
    if any(MARK in t.replace(b" ", MARK)[1:] and t.strip(b" ") for t in pieces.texts if t[:1] != b" " or b" " in t[1:]):
        raise ValueError("a piece reaches from a character into the white space after it")
    packed, kind = pickle.dumps(pieces), docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, own = piece_memory(packed)
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column(1)):
                marked = pc.if_else(pc.equal(block, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), block, pa.scalar("", pa.large_string())))
                ids, bounds = memory.encode(marked)
                same = pc.equal(decode(ids, bounds, own), block.cast(pa.large_binary()))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(block)), lists, pa.array(np.diff(bounds), pa.int64()), same],
                    [key, "piece_ids", "n_pieces", "round_trip"])
                at += len(block)

    return docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, piece_ids array<int>, n_pieces long, round_trip boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document, and whether they decode to its text."""
    new_folder(spark, "unigram")
    pieces = load_pieces(tokenizer_file("piece_bpe_32k.model"))
    return encode_pieces(read_table(spark, folder, "documents"), pieces, "doc_id", "text")
