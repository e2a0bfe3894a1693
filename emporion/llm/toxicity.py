"""A convolutional text classifier for toxicity, trained and applied in numpy.

Words become hashed embeddings; filters one, two and three words wide run over
the whole text; each filter's highest response (max pooling) feeds a logistic
output. As pooling picks single places, only those carry gradients. A score
depends on the text alone. Thresholds are then calibrated for each language on
all labelled rows that training left out.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporion.llm.storage import new_folder, read_table, written
from emporion.llm.words import LETTERS, hash_words, split_words, text_blocks

SAMPLE_PER_LABEL = 3000  # labelled texts at most, of each label, that the model learns from
LEAST_TEXTS = 5  # rarer words share one embedding
BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 15, 8, 8, (1, 2, 3)
STEPS, BATCH = 2000, 32
DROPPED_WORDS = 0.5  # share left out of a text each time it is learned from, so that no word alone decides
TOXIC_SCORE = 0.7
PRECISION = 0.9  # a language's threshold reaches it on the rows kept for calibration


class Model(NamedTuple):
    known: np.ndarray  # sorted hashes of the words that have an embedding
    table: np.ndarray  # response of each filter column to each bucket
    bias: np.ndarray
    out: np.ndarray
    shift: float


def word_ids(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Buckets of words; 0 is for unknown ones."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, 1 + (hashes % np.uint64(BUCKETS - 1)).astype(np.int64), 0)


def columns() -> list[tuple[int, int]]:
    """The (width, place) that each group of filter columns stands for."""
    return [(width, place) for width in WIDTHS for place in range(width)]


def pool(responses: np.ndarray, bounds: np.ndarray, bias: np.ndarray, places: bool) -> tuple[np.ndarray, np.ndarray]:
    """Highest response of each filter in each text, and with ``places`` where it starts (-1: text too short)."""
    texts, total = len(bounds) - 1, int(bounds[-1])
    best = np.full((texts, len(WIDTHS) * FILTERS), -np.inf, np.float32)
    place = np.full(best.shape, -1)
    filled = np.flatnonzero(np.diff(bounds))
    group = 0
    for number, width in enumerate(WIDTHS):
        own = slice(number * FILTERS, (number + 1) * FILTERS)
        value = responses[:, group * FILTERS : (group + 1) * FILTERS].copy()
        for k in range(1, width):
            value[: total - k] += responses[k:, (group + k) * FILTERS : (group + k + 1) * FILTERS]
            value[np.maximum(bounds[1:][filled] - k, bounds[:-1][filled])] = -np.inf
        group += width
        if len(filled):
            best[filled, own] = np.maximum.reduceat(value, bounds[:-1][filled], axis=0)
        if len(filled) and places:
            text = np.repeat(np.arange(texts), np.diff(bounds))
            at, column = np.nonzero((value == best[text, own]) & np.isfinite(value))
            place[text[at][::-1], number * FILTERS + column[::-1]] = at[::-1]  # the first of equals is written last
    return np.where(np.isfinite(best), best + bias, 0.0), place


def train(texts: list[np.ndarray], toxic: np.ndarray, share: float, seed: int = 7) -> Model:
    """Fit the network to word hashes of texts; ``share`` is the toxic share of all labelled rows."""
    words, spread = np.unique(np.concatenate([np.unique(t) for t in texts]), return_counts=True)
    known = words[spread >= LEAST_TEXTS]
    rng = np.random.default_rng(seed)
    coded = [word_ids(t, known) for t in texts]
    embed = rng.normal(0, 0.3, (BUCKETS, DIMENSIONS)).astype(np.float32)
    kernel = rng.normal(0, 0.3, (DIMENSIONS, len(columns()) * FILTERS)).astype(np.float32)
    bias, out = np.zeros(len(WIDTHS) * FILTERS, np.float32), rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
    shift, memory = np.zeros(1, np.float32), {}

    def descend(name: str, weights: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        """AdaGrad: steps shrink with the gradients a weight has seen."""
        seen = memory.setdefault(name, np.full(weights.shape, 1e-4, np.float32))
        seen[rows] += gradient**2
        weights[rows] -= 0.1 * gradient / np.sqrt(seen[rows])

    places = {number: [(g, k) for g, (w, k) in enumerate(columns()) if w == width] for number, width in enumerate(WIDTHS)}
    for _ in range(STEPS):
        chosen = rng.integers(0, len(coded), BATCH)
        parts = [coded[i][rng.random(len(coded[i])) >= DROPPED_WORDS] for i in chosen]
        ids, bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        pooled, place = pool(embed[ids] @ kernel, bounds, bias, places=True)
        active = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-(active @ out + shift))) - toxic[chosen]) / BATCH
        back = error[:, None] * out * (pooled > 0) * (place >= 0)
        kernel_back, word_rows, word_back = np.zeros_like(kernel), [], []
        for number, groups in places.items():
            text, filter_ = np.nonzero(back[:, number * FILTERS : (number + 1) * FILTERS])
            flow = back[text, number * FILTERS + filter_]
            start = place[text, number * FILTERS + filter_]
            for group, k in groups:
                word, column = ids[start + k], group * FILTERS + filter_
                np.add.at(kernel_back.T, column, flow[:, None] * embed[word])
                word_rows.append(word)
                word_back.append(flow[:, None] * kernel[:, column].T)
        rows, at = np.unique(np.concatenate(word_rows), return_inverse=True)
        gradient = np.zeros((len(rows), DIMENSIONS), np.float32)
        np.add.at(gradient, at, np.concatenate(word_back))
        descend("embed", embed, gradient, rows)
        descend("kernel", kernel, kernel_back)
        descend("bias", bias, back.sum(axis=0))
        descend("out", out, error @ active)
        descend("shift", shift, error.sum(keepdims=True))
    # The sample holds the labels in other shares than the table does.
    own = min(max(float(toxic.mean()), 1e-3), 1 - 1e-3)
    share = min(max(share, 1e-3), 1 - 1e-3)
    return Model(known, embed @ kernel, bias, out, float(shift[0] + np.log(share / (1 - share)) - np.log(own / (1 - own))))


def score(block: pa.Array, model: Model) -> np.ndarray:
    """The toxicity of each text of a block, 0 to 1."""
    words = split_words(block, LETTERS)
    ids = word_ids(hash_words(words.distinct), model.known)[words.code]
    pooled, _ = pool(model.table[ids], words.first, model.bias, places=False)
    return 1 / (1 + np.exp(-(np.maximum(pooled, 0).astype(np.float64) @ model.out + model.shift)))


def word_hashes(texts: DataFrame, text: str) -> DataFrame:
    """Replace the text of each row by its word hashes (``words``, packed 64-bit numbers)."""
    others = [c for c in texts.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column(len(others))):
                words = split_words(block, LETTERS)
                hashes = hash_words(words.distinct)[words.code]
                packed = pa.array([hashes[a:b].tobytes() for a, b in zip(words.first, words.first[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*(c.slice(at, len(block)) for c in batch.columns[:-1]), packed], [*others, "words"])
                at += len(block)

    kinds = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in others)
    return texts.select(*others, text).mapInArrow(run, f"{kinds}, words binary")


def fit(docs: DataFrame, labels: DataFrame, folder: str) -> tuple[Model, DataFrame]:
    """Learn from a sample of labelled rows; returns the model and the doc_ids it learned from.

    At most ``SAMPLE_PER_LABEL`` rows of each label are read, chosen by a hash
    of their keys from four fifths of ``labels``, so that rows for calibration
    remain in small tables too. Without labels every text scores alike, low.
    """
    totals = dict(labels.groupBy("toxic").count().collect())
    open_rows = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) > 0)
    pick = [open_rows.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_LABEL) for v in (0, 1)]
    picked = written(pick[0].union(pick[1]), folder, "picked")
    # Bounded by SAMPLE_PER_LABEL, so every task can hold it.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = word_hashes(sample, "text").orderBy("doc_id").collect()
    texts = [np.frombuffer(r["words"], np.uint64) for r in rows]
    toxic = np.array([r["toxic"] for r in rows], np.float32)
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    if not len(rows) or not 0 < toxic.sum() < len(rows) or not any(map(len, texts)):
        width = len(WIDTHS) * FILTERS
        model = Model(np.zeros(0, np.uint64), np.zeros((1, len(columns()) * FILTERS), np.float32), np.zeros(width), np.zeros(width), -3.0)
    else:
        model = train(texts, toxic, share)
    return model, picked.select("doc_id").distinct()


def language_thresholds(scored: DataFrame, labels: DataFrame, learned: DataFrame) -> DataFrame:
    """The threshold (``least``) of each language of ``scored`` (doc_id, lang, score).

    It is the lowest score, from ``TOXIC_SCORE`` on, from which on the language's
    rows are toxic as often as ``PRECISION`` says; where none is, the score from
    which on they are so most often. All labelled rows count but those in
    ``learned``. As learning takes more of one label than of the other, the rest
    is weighted to the shares that the labels have in all rows of the language.
    Languages with fewer than five rows above ``TOXIC_SCORE`` get no threshold.
    """
    rows = scored.join(labels, "doc_id").join(F.broadcast(learned.withColumn("learned", F.lit(1))), "doc_id", "left")
    odds = F.ln("score") - F.ln(F.greatest(1 - F.col("score"), F.lit(1e-15)))
    rest = F.col("learned").isNull().cast("long")
    bins = rows.groupBy("lang", F.when(F.col("score") >= TOXIC_SCORE, F.floor(odds * 32)).alias("bin")).agg(
        F.min("score").alias("low"),
        *(F.sum((F.col("toxic") == v).cast("long")).alias(f"all{v}") for v in (0, 1)),
        *(F.sum((F.col("toxic") == v).cast("long") * rest).alias(f"rest{v}") for v in (0, 1)))
    whole = Window.partitionBy("lang")
    above = whole.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    clean, toxic = (
        F.sum(f"rest{v}").over(above) * F.coalesce(F.try_divide(F.sum(f"all{v}").over(whole), F.sum(f"rest{v}").over(whole)), F.lit(0.0)) for v in (0, 1))
    steps = bins.select("lang", "bin", "low", F.sum(F.col("rest0") + F.col("rest1")).over(above).alias("seen"), F.try_divide(toxic, clean + toxic).alias("right"))
    steps = steps.where("bin is not null and seen >= 5 and lang is not null")
    enough = F.min(F.when(F.col("right") >= PRECISION, F.col("low")))
    return steps.groupBy("lang").agg(F.coalesce(enough, F.max_by("low", F.struct("right", -F.col("bin")))).alias("least"))


@functools.lru_cache(maxsize=1)
def unpacked(model: bytes) -> Model:
    return pickle.loads(model)


def score_texts(docs: DataFrame, model: Model, text: str) -> DataFrame:
    """Add ``score`` to the other columns of ``docs``, replacing the text; null texts score as empty ones."""
    packed, others = docs.sparkSession.sparkContext.broadcast(pickle.dumps(model)), [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = unpacked(packed.value)
        for batch in batches:
            scores = [score(block, own) for block in text_blocks(batch.column(len(others)), 2 << 20)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate([np.zeros(0), *scores]))], [*others, "score"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.select(*others, text).mapInArrow(run, f"{kinds}, score double")


def held_out(key: str):
    """Whether a row is kept from training: a third of all, by a checksum of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document (doc_id, text, lang) after learning from ``labels`` (doc_id, toxic).

    Returns the columns of ``docs`` but text and lang, then ``held_out``,
    ``score``, ``predicted`` (score of 0.7 or more), and by the language's own
    threshold ``toxic``. Held-out rows shape neither the model nor thresholds.
    """
    folder = new_folder(docs.sparkSession, "toxicity")
    labels = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out("doc_id"))
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    model, learned = fit(docs, labels, folder)
    scored = written(score_texts(docs, model, "text"), folder, "scored")
    limits = written(language_thresholds(scored.select("doc_id", "lang", "score"), labels, learned), folder, "thresholds")
    others = [c for c in docs.columns if c not in ("text", "lang")]
    return scored.join(F.broadcast(limits), "lang", "left").select(
        *others, held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        (F.col("score") >= F.coalesce("least", F.lit(TOXIC_SCORE))).alias("toxic"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity(read_table(spark, folder, "documents").select("doc_id", "lang", "text"), read_table(spark, folder, "labels"))
