"""Packing documents into training sequences with lexical neighbours.

Documents are cut into full windows; what remains of each is packed with its
nearest neighbours. How rare each token id is gets counted over all documents.
They are then sorted by the ids that mark them most, so that related documents
meet wherever they were stored. A run of them forms one shard with its own BM25
index over token ids; documents of different shards are not compared. Each window starts from an unused rest and takes the unused
rest that scores highest against it, again and again, until it is full. The
last one is cut to fit and its other part opens the next window, so only the
last window of a shard is padded.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.llm.storage import new_folder, read_table, written
from emporion.llm.tokens import encoded_blocks, read_text, tokenizer_file
from emporion.llm.words import gather_ragged, release_memory

WINDOW = 1024
BLOCK_BYTES = 2 << 20  # text encoded at once
SHARD_TOKENS = 1 << 20  # behind one index
TOPIC_TERMS = 3  # by which documents are sorted
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # BM25's k1 and b


class Corpus(NamedTuple):
    """What BM25 knows of all documents."""

    documents: int
    mean: float  # terms in a document
    spread: np.ndarray  # documents that hold each term

    def weigh(self, term: np.ndarray, times: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The weight of terms that occur ``times`` in documents of ``size`` terms; not above 0 if half of all have them."""
        spread = self.spread[term]
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * size / max(self.mean, 1))
        return np.log((self.documents - spread + 0.5) / (spread + 0.5)) * times * (SATURATION + 1) / (times + norm)


def rest_terms(ids: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The terms of what full windows leave of each document, without its end id, and the document of each."""
    size = np.maximum(np.diff(bounds) % window - 1, 0)
    return ids[gather_ragged(bounds[1:] - 1 - size, size)], np.repeat(np.arange(len(size)), size)


def count_pairs(terms: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct terms, document by document: document, term, times."""
    width = int(terms.max()) + 1 if len(terms) else 1
    pairs, times = np.unique(owner.astype(np.int64) * width + terms, return_counts=True)
    return *np.divmod(pairs, width), times


def topics(terms: np.ndarray, owner: np.ndarray, documents: int, corpus: Corpus) -> np.ndarray:
    """The terms of most weight in each document that others share, the most widespread first; -1 for none."""
    found = np.full((documents, TOPIC_TERMS), -1)
    doc, term, times = count_pairs(terms, owner)
    weight = corpus.weigh(term, times, np.bincount(owner, minlength=documents)[doc])
    weight[corpus.spread[term] < 2] = 0
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    for k in range(TOPIC_TERMS if len(first) else 0):
        best = np.maximum.reduceat(weight, first)
        at = np.flatnonzero((weight == np.repeat(best, np.diff(first, append=len(doc)))) & (weight > 0))
        at = at[np.diff(doc[at], prepend=-1) > 0]  # one of equals
        found[doc[at], k], weight[at] = term[at], 0
    order = np.argsort(-np.where(found >= 0, corpus.spread[found], -1), axis=1, kind="stable")
    return np.take_along_axis(found, order, 1)


class Bm25Index:
    """Postings of term ids; terms in more than half of the documents carry no weight."""

    def __init__(self, terms: np.ndarray, owner: np.ndarray, documents: int, corpus: Corpus | None = None):
        sizes = np.bincount(owner, minlength=documents)
        width = int(terms.max()) + 1 if len(terms) else 1
        kind = np.int32 if width * documents < 1 << 31 else np.int64
        pairs, times = np.unique(terms.astype(kind) * kind(documents) + owner.astype(kind), return_counts=True)
        term, doc = np.divmod(pairs, documents)
        shared = np.bincount(term, minlength=width)
        weight = (corpus or Corpus(documents, sizes.mean(), shared)).weigh(term, times, sizes[doc])
        useful = (weight > 0) & (shared[term] > 1)
        self.documents = documents
        self.doc, self.weight = doc[useful], weight[useful]
        per_term = np.bincount(term[useful], minlength=width)
        self.start, self.size = np.cumsum(per_term) - per_term, per_term
        # The terms of each document, for using it as the query.
        order = np.argsort(self.doc, kind="stable")
        self.terms = term[useful][order]
        self.bounds = np.searchsorted(self.doc[order], np.arange(documents + 1))

    def scores(self, document: int) -> np.ndarray:
        """The score of every document against the terms of one."""
        terms = self.terms[self.bounds[document] : self.bounds[document + 1]]
        at = gather_ragged(self.start[terms], self.size[terms])
        return np.bincount(self.doc[at], self.weight[at], self.documents)


def pack(ids: np.ndarray, bounds: np.ndarray, window: int = WINDOW, corpus: Corpus | None = None) -> np.ndarray:
    """Cut documents into pieces and place them; ``corpus`` describes more documents than these, if there are more.

    Returns rows of (document, start in the document, length, sequence, offset).
    Every token lies in one piece, no sequence exceeds ``window``, and all but
    the last are full.
    """
    sizes = np.diff(bounds)
    full, rest = np.divmod(sizes, window)
    whole = np.repeat(np.arange(len(sizes)), full)
    turn = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
    pieces = [np.column_stack([whole, turn * window, np.full(len(whole), window), np.arange(len(whole)), np.zeros(len(whole), np.int64)])]
    left = np.flatnonzero(rest)
    if not len(left):
        return pieces[0]
    begin, size = (sizes - rest)[left], rest[left].copy()
    index = Bm25Index(ids[gather_ragged(bounds[left] + begin, size - 1)], np.repeat(np.arange(len(left)), size - 1), len(left), corpus)
    free, placed = np.ones(len(left), bool), []
    sequence, seed, opened = len(whole), 0, 0
    while True:
        room, offset, item = window, 0, seed
        free[seed] = False
        score = None
        while True:
            take = min(room, size[item])
            placed.append((left[item], begin[item], take, sequence, offset))
            begin[item] += take
            size[item] -= take
            room, offset = room - take, offset + take
            if not room:
                break
            if score is None:
                score = np.where(free, index.scores(seed), -1.0)
            item = int(score.argmax())
            if score[item] < 0:
                return np.concatenate([*pieces, np.array(placed)])
            score[item], free[item] = -1.0, False
        sequence += 1
        if size[item]:
            seed = item
            continue
        while opened < len(free) and not free[opened]:
            opened += 1
        if opened == len(free):
            return np.concatenate([*pieces, np.array(placed)])
        seed = opened


def id_type(tokenizer_json: str, end_id: int) -> np.dtype:
    """The smallest number type that holds every id."""
    tokenizer = json.loads(tokenizer_json)
    top = max(end_id, *tokenizer["model"]["vocab"].values(), *(t["id"] for t in tokenizer.get("added_tokens") or []))
    return np.dtype("<u2" if top < 1 << 16 else "<u4")


def token_ids(column: pa.Array, stored: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Ids and bounds of documents whose ids are packed as numbers of type ``stored``."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), stored).astype("<u4"), np.cumsum([0, *map(len, parts)]) // stored.itemsize


def shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Join and cut batches (key, tokens) so that each but the last has ``most`` bytes of tokens or slightly more."""
    held, size = [], 0
    for batch in batches:
        ends, at = np.cumsum([len(x) for x in batch.column(1).to_pylist()]), 0
        while at < len(batch):
            before = int(ends[at - 1]) if at else 0
            stop = min(int(np.searchsorted(ends, before + most - size)) + 1, len(batch))
            held.append(batch.slice(at, stop - at))
            size, at = size + int(ends[stop - 1]) - before, stop
            if size >= most:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def describe(encoded: DataFrame, stored: np.dtype, window: int) -> Corpus:
    """Count all documents (column ``tokens``) and those that hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread, documents, length = np.zeros(1, np.int64), 0, 0
        for batch in batches:
            ids, bounds = token_ids(batch.column(0), stored)
            terms, owner = rest_terms(ids, bounds, window)
            more = np.bincount(count_pairs(terms, owner)[1])
            spread = np.pad(spread, (0, max(0, len(more) - len(spread))))
            spread[: len(more)] += more
            documents, length = documents + len(batch), length + len(terms)
        held = np.flatnonzero(spread)
        yield pa.RecordBatch.from_pydict({
            "term": np.concatenate([[-2, -1], held]).astype(np.int64), "total": np.concatenate([[documents, length], spread[held]]).astype(np.int64)})

    # One row per entry of the vocabulary at most.
    totals = dict(encoded.select("tokens").mapInArrow(count, "term long, total long").groupBy("term").agg(F.sum("total")).collect())
    documents, length = totals.pop(-2, 0), totals.pop(-1, 0)
    spread = np.zeros(max(totals, default=0) + 1, np.int64)
    spread[list(totals)] = list(totals.values())
    return Corpus(documents, length / max(documents, 1), spread)


def pack_documents(docs: DataFrame, tokenizer_json: str, key: str, text: str, end_id: int = 0, window: int = WINDOW) -> DataFrame:
    """Pack every row's whole text into sequences of at most ``window`` tokens.

    One row per piece: key, ``start`` and ``length`` in its document, checksum
    of its ids, ``doc_tokens``, ``sequence_id`` and ``offset`` there. Null texts
    are empty; ``end_id`` ends each document, so each has a piece. Rows are
    packed in the order of their topics; a sequence never spans two shards.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    folder, stored = new_folder(spark, "packing"), id_type(tokenizer_json, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, bounds in encoded_blocks(batches, tokenizer_json, end_id, BLOCK_BYTES):
            raw, at = ids.astype(stored).tobytes(), (bounds * stored.itemsize).tolist()
            yield pa.RecordBatch.from_arrays([keys, pa.array([raw[a:b] for a, b in zip(at, at[1:])], pa.binary())], [key, "tokens"])
            del ids, raw
            release_memory()

    encoded = docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, tokens binary")
    encoded = written(encoded.withColumn("row", F.monotonically_increasing_id()), folder, "encoded")
    corpus = spark.sparkContext.broadcast(describe(encoded, stored, window))
    names = [f"topic{k}" for k in range(TOPIC_TERMS)]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = topics(*rest_terms(*token_ids(batch.column(1), stored), window), len(batch), corpus.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x, pa.int64()) for x in found.T)], [key, "tokens", "row", *names])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        for shard in shards(batches, SHARD_TOKENS * stored.itemsize):
            ids, bounds = token_ids(shard.column(1), stored)
            doc, start, length, own, offset = pack(ids, bounds, window, corpus.value).T
            raw, at = memoryview(ids).cast("B"), 4 * (bounds[doc] + start)
            yield pa.RecordBatch.from_arrays([
                shard.column(0).take(pa.array(doc)), pa.array(start), pa.array(length),
                pa.array([zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist())], pa.int64()),
                pa.array(np.diff(bounds)[doc]), pa.array(own + sequence), pa.array(offset),
            ], [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            sequence += int(own.max()) + 1
            del ids, raw
            release_memory()

    marked = encoded.mapInArrow(mark, f"`{key}` {kind}, tokens binary, row long, " + ", ".join(f"{n} long" for n in names))
    # The row's number parts large groups of one topic.
    near = marked.repartitionByRange(*names, "row").sortWithinPartitions(*names, "row")
    return near.select(key, "tokens").mapInArrow(
        place, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), read_text(tokenizer_file("byte_bpe_50k.json")), "doc_id", "text")
