"""Counting tokens by merging many words at once, rank by rank.

A byte-pair vocabulary splits a word by applying, again and again, the merge of
lowest rank among its neighbouring symbols. Here the symbols of all distinct
words of a block lie in one ragged array. Each round finds every word's lowest
rank, applies that merge throughout the array, and drops the words that have
none left; what survives is counted.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.llm.storage import new_folder, read_table
from emporion.llm.tokens import ChunkMemory, read_text, tokenizer_file
from emporion.llm.words import text_blocks

NO_MERGE = np.iinfo(np.int32).max
TOKEN_LIMIT = 2048


class Merges:
    """The merge table of a byte-pair vocabulary whose last symbols carry a word-end mark."""

    def __init__(self, model: dict):
        ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.size = len(ids)
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        made = np.array([ids[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made
        letters = [t for t in ids if len(t) == 1]
        self.inner = np.full(1 << 16, -1, np.int64)
        self.final = np.full(1 << 16, -1, np.int64)
        for letter in letters:
            self.inner[ord(letter)] = ids[letter]
            self.final[ord(letter)] = ids[letter + end]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or NO_MERGE."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_MERGE)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each non-empty word, written in the vocabulary's byte alphabet."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        if not len(words):
            return counts
        letters = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)
        last = np.cumsum(counts) - 1
        symbols = self.inner[letters]
        symbols[last] = self.final[letters[last]]
        word = np.repeat(np.arange(len(words)), counts)
        rank = np.full(len(symbols), NO_MERGE, np.int32)  # of the pair that starts here
        rank[:-1] = np.where(word[1:] == word[:-1], self.rank(symbols[:-1], symbols[1:]), NO_MERGE)
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(first, append=len(word))
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == NO_MERGE
            counts[word[first[done]]] = sizes[done]
            hit = np.flatnonzero((rank == np.repeat(lowest, sizes)) & (rank != NO_MERGE))
            if not len(hit):
                break
            # In a run of overlapping pairs (x x x) every second one merges, from the left.
            begin = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            within = np.arange(len(hit)) - np.repeat(begin, np.diff(begin, append=len(hit)))
            hit = hit[within % 2 == 0]
            symbols[hit] = self.made[rank[hit]]
            keep = np.repeat(~done, sizes)
            keep[hit + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            stale = np.unique(np.concatenate([place[hit], np.maximum(place[hit] - 1, 0)]))
            inner = stale[stale < len(symbols) - 1]
            rank[stale] = NO_MERGE
            rank[inner] = np.where(word[inner] == word[inner + 1], self.rank(symbols[inner], symbols[inner + 1]), NO_MERGE)
        return counts


@functools.lru_cache(maxsize=1)
def count_memory(tokenizer_json: str) -> ChunkMemory:
    """Token counts of chunks, for a tokenizers file with a byte-pair model; one per worker.

    The library normalises and splits the text; the merging is done here.
    Strings of special tokens inside a text count as one token each.
    """
    from tokenizers import Tokenizer

    spec = json.loads(tokenizer_json)
    tokenizer, merges = Tokenizer.from_str(tokenizer_json), Merges(spec["model"])
    clean = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")

    def compute(chunks: list[bytes]) -> list[bytes]:
        words, owner, counts = [], [], np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks):
            text = chunk.decode()
            parts = [text]
            if "<" in text:
                parts = special.split(text)
                counts[i] = len(parts) - 1
            for part in parts:
                found = [w for w, _ in split(clean(part))]
                words += found
                owner += [i] * len(found)
        counts += np.bincount(np.array(owner, np.int64), merges.count(words), len(chunks)).astype(np.int64)
        flat = counts.astype("<u4").tobytes()
        return [flat[i : i + 4] for i in range(0, len(flat), 4)]

    return ChunkMemory(compute)


def count_tokens(docs: DataFrame, tokenizer_json: str, key: str, text: str) -> DataFrame:
    """``key``, UTF-8 bytes and token count of every row's whole text.

    Null and empty texts have no bytes and no tokens. Rows are counted one by
    one, so repeated keys stay, and other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = count_memory(tokenizer_json)
        for batch in batches:
            tokens = [np.zeros(0, np.int64)]
            for block in text_blocks(batch.column(1)):
                numbers, bounds = memory.encode(block)
                running = np.concatenate([[0], np.cumsum(numbers, dtype=np.int64)])
                tokens.append(np.diff(running[bounds]))
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), size, pa.array(np.concatenate(tokens), pa.int64())], [key, "n_bytes", "n_tokens"])

    return docs.select(key, text).mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 2,048 tokens."""
    new_folder(spark, "token_counts")
    docs = read_table(spark, folder, "documents")
    counts = count_tokens(docs, read_text(tokenizer_file("word_bpe_49k.json")), "doc_id", "text")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
