"""Near-duplicate texts by weighted MinHash over bags of word shingles.

A text is the bag (multiset) of its runs of five words. Signatures come from
BagMinHash: each shingle owns Poisson processes over levels of weight that
double in width, a bag takes part up to its count, and each register keeps its
earliest point, so two registers agree with the bags' weighted Jaccard
similarity. Bands of equal registers propose groups; within a group the bags
themselves are compared, and only similarities of 0.8 or more make a link.
Classes are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.llm.components import components
from emporion.llm.storage import new_folder, read_table, written
from emporion.llm.words import gather_ragged, hash_words, mix, release_memory, split_words, text_blocks

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5  # a pair at 0.8 shares no band once in 20,000 cases
REGISTERS = BANDS * ROWS
SLACK = 0.15  # four standard deviations of the estimate from 125 registers
SKETCH_BYTES = 1 << 20  # text sketched at once: small enough for the processor's cache
BLOCK = 1024  # texts of a group compared at once
CELL_BYTES = 16 << 20  # their UTF-8 bytes on average; one longer text still goes whole
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(block: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word shingles and where each text's begin.

    A text of fewer words is one shingle; one without words is a shingle too, so
    texts without words equal each other.
    """
    words = split_words(block)
    hashes = np.append(hash_words(words.distinct)[words.code], np.zeros(size, np.uint64))
    counts = np.diff(words.first)
    runs = np.maximum(counts - size + 1, 1)
    at = gather_ragged(words.first[:-1], runs)
    room = np.repeat(counts, runs)  # short texts: words beyond the end count as none
    short = room < size
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        word = hashes[at + i]
        if short.any():
            word = np.where(short & (i >= room), np.uint64(i), word)
        total = mix(total * GOLDEN + word) if i == size - 1 else total * GOLDEN + word
    return total, np.concatenate([[0], np.cumsum(runs)])


def count_bags(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, value and count of each text's distinct shingles, and all shingles numbered by repeat, per text."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keyed = mix(hashes + owner.astype(np.uint64) * GOLDEN)
    order = np.argsort(keyed)
    ranked = keyed[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(order) else np.zeros(0, np.int64)
    count = np.diff(first, append=len(order))
    numbered = np.empty_like(hashes)
    numbered[order] = np.arange(len(order)) - np.repeat(first, count)
    return owner[order[first]], hashes[order[first]], count, mix(hashes + numbered * np.uint64(0xD6E8FEB86659FD93))


def signatures(owner: np.ndarray, values: np.ndarray, counts: np.ndarray, texts: int, registers: int = REGISTERS) -> np.ndarray:
    """BagMinHash signatures: the earliest point of each register, one row per text."""
    result = np.full((texts, registers), np.inf)
    # Level 0 spans weights 0 to 1, level j spans 2^(j-1) to 2^j.
    parts = [(owner, values, np.ones(len(owner)), np.zeros(len(owner)), counts)]
    low = 1
    while (more := np.flatnonzero(counts > low)).size:
        parts.append((owner[more], mix(values[more] + np.uint64(low)), np.full(len(more), float(low)), np.full(len(more), float(low)), counts[more]))
        low *= 2
    own, state, span, base, weight = (np.concatenate(x) for x in zip(*parts))
    time = np.zeros(len(own))  # of the last point taken from each process
    horizon = (np.log(registers) + 1) * registers / np.maximum(np.bincount(owner, counts, texts), 1)
    flat = result.reshape(-1)
    waiting = np.arange(len(own))
    while len(waiting):
        live = waiting
        while len(live):
            # Few processes left: draw many points of each at once. Adding up in order keeps times exact.
            steps = min(max(4096 // len(live), 1), 256)
            draws = mix(state[live, None] + GOLDEN * np.arange(1, steps + 1, dtype=np.uint64))
            times = -np.log(((draws >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / span[live, None]
            times[:, 0] += time[live]
            times = np.cumsum(times, axis=1)
            early = times <= horizon[own[live], None]
            taken = np.count_nonzero(early, axis=1)
            some = np.flatnonzero(taken)
            time[live[some]] = times[some, taken[some] - 1]
            state[live] += taken.astype(np.uint64) * GOLDEN
            item, point = np.repeat(live, taken), mix(draws[early] ^ GOLDEN)
            register = ((point & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
            inside = base[item] + (point >> np.uint64(32)) * 2.0**-32 * span[item] < weight[item]
            np.minimum.at(flat, (own[item] * registers + register)[inside], times[early][inside])
            live = live[taken == steps]
        unfilled = np.isinf(result).any(axis=1)
        horizon[unfilled] *= 1.5
        waiting = waiting[unfilled[own[waiting]]]
    return result


def sketch(docs: DataFrame, text: str) -> DataFrame:
    """Per row: ``node`` (digest of the text), ``bands`` (hashes), ``registers`` (16 bits each) and ``size`` in bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column(1), SKETCH_BYTES):
                owner, values, counts, _ = count_bags(*shingles(block))
                # Single precision hides how processors differ in the last bit of a logarithm.
                marks = mix(signatures(owner, values, counts, len(block)).astype(np.float32).view(np.uint32).astype(np.uint64))
                bands = np.zeros((len(block), BANDS), np.uint64)
                for row in range(ROWS):
                    bands = mix(bands * GOLDEN + marks[:, row::ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))
                low = marks.astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(block)), lists, pa.array([r.tobytes() for r in low], pa.binary()),
                     pc.binary_length(block).cast(pa.int64())], ["node", "bands", "registers", "size"])
                at += len(block)
            release_memory()

    return docs.select("node", text).mapInArrow(run, "node binary, bands array<long>, registers binary, size long")


def link_group(registers: np.ndarray, bags: list[np.ndarray], side: np.ndarray) -> np.ndarray:
    """Label texts so that those joined by similar pairs share a label.

    ``side`` tells the two blocks of a cell apart (0, 1), where pairs within a
    block are compared elsewhere; it is 2 for a cell of one block.
    """
    label = np.arange(len(bags))
    sizes = np.fromiter(map(len, bags), np.int64, len(bags))
    flat, begin = np.concatenate(bags), np.cumsum(sizes) - sizes
    for i in range(len(bags) - 1):
        rest = slice(i + 1, None)
        small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        open_ = (label[rest] != label[i]) & (small >= SIMILARITY * large) & ((side[rest] != side[i]) | (side[i] == 2))
        near = i + 1 + np.flatnonzero(open_)
        near = near[(registers[near] == registers[i]).mean(axis=1) >= SIMILARITY - SLACK]
        if len(near):
            own = np.sort(bags[i])
            values = flat[gather_ragged(begin[near], sizes[near])]
            found = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            shared = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            for j in near[shared >= SIMILARITY * (sizes[near] + sizes[i] - shared) - 1e-9]:
                label[label == label[j]] = label[i]
    return label


def verified_links(members: DataFrame) -> DataFrame:
    """Links (a, b) between texts of one cell whose bags are similar; ``members`` holds cell, side, node, registers, text."""

    def links(rows: list[dict]) -> pa.RecordBatch:
        bags = []
        for block in text_blocks(pa.array([r["text"] for r in rows], pa.large_string()), SKETCH_BYTES):
            hashes, bounds = shingles(block)
            *_, numbered = count_bags(hashes, bounds)
            bags += [numbered[a:b] for a, b in zip(bounds, bounds[1:])]
        registers = np.frombuffer(b"".join(r["registers"] for r in rows), np.uint16).reshape(len(rows), -1)
        label = link_group(registers, bags, np.array([r["side"] for r in rows]))
        _, first, group = np.unique(label, return_index=True, return_inverse=True)
        label = first[group]  # rows come in order of nodes, so links lead to the smallest
        linked = np.flatnonzero(label != np.arange(len(rows)))
        return pa.RecordBatch.from_pydict({
            "a": pa.array([rows[i]["node"] for i in linked], pa.binary()), "b": pa.array([rows[label[i]]["node"] for i in linked], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and row["cell"] != held[0]["cell"]:
                    yield links(held)
                    held = []
                held.append(row)
        if held:
            yield links(held)
        release_memory()

    parts = members.repartition("cell").sortWithinPartitions("cell", "node")
    return parts.mapInArrow(run, "a binary, b binary")


def dealt_cells(groups: DataFrame) -> DataFrame:
    """Deal the members of each group (node, label, blocks) into one cell per block; larger groups twice, each time differently.

    Classes that the first deal cut apart meet again in the second.
    """
    cell = lambda turn: F.xxhash64(F.lit(turn), "label", F.pmod(F.xxhash64(F.lit(turn), "node"), F.col("blocks")))
    return groups.select("node", F.explode(F.when(F.col("blocks") > 1, F.array(cell(0), cell(1))).otherwise(F.array(cell(0)))).alias("cell"), F.lit(2).alias("side"))


def remaining_cells(groups: DataFrame, classes: DataFrame, folder: str) -> DataFrame:
    """Cells for the pairs of large groups that no deal compared: all members against those outside the group's largest class."""
    large = groups.where("blocks > 1").select("node", F.col("label").alias("group"), "blocks")
    known = written(large.join(classes, "node", "left").withColumn("label", F.coalesce("label", "node")), folder, "known")
    largest = known.groupBy("group", "label").agg(F.count(F.lit(1)).alias("texts")).groupBy("group").agg(
        F.max_by("label", F.struct("texts", "label")).alias("largest"), (1 - F.max("texts") / F.sum("texts")).alias("outside"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    open_ = known.join(largest, "group").withColumn("parts", F.ceil(F.col("outside") * F.col("blocks")).cast("int"))
    place = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = open_.withColumns({"row": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "column": place("blocks"), "side": F.lit(1)})
    outside = open_.where("label <> largest").withColumns({"column": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "row": place("parts"), "side": F.lit(0)})
    return every.unionByName(outside).select("node", F.xxhash64("group", "row", "column").alias("cell"), "side")


def near_classes(docs: DataFrame, folder: str, key: str, text: str, block: int = BLOCK) -> DataFrame:
    """Assign every row to its class of near-duplicates; one row out per row in.

    Returns ``key``, ``class_id`` (the smallest key in the class) and
    ``class_size``. Null texts are empty; texts without words form one class.
    Pairs that only some bands propose are still compared whenever a chain of
    proposals joins them. A group of more than ``block`` texts is compared in
    parts first; then only texts outside its largest class meet all others, so a
    large group of copies takes work in proportion to its size. Rows with null keys count; a class of such rows alone has a null id.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("node", F.unhex(F.md5("text")))
    sketches = written(sketch(rows, "text"), folder, "sketches").dropDuplicates(["node"])
    sketches = written(sketches, folder, "distinct")
    keys = sketches.select("node", F.explode("bands").alias("band"))
    leaders = written(
        keys.groupBy("band").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("texts")).where("texts > 1").drop("texts"),
        folder, "leaders")
    proposed = keys.join(leaders, "band").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    groups = components(proposed, folder, "proposed")
    members = written(groups.join(sketches.select("node", "registers", "size"), "node"), folder, "grouped")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / block, F.sum("size") / CELL_BYTES)).cast("int")
    placed = written(members.join(members.groupBy("label").agg(blocks.alias("blocks")), "label"), folder, "groups")
    # Of equal texts one row goes on, chosen before the texts move.
    texts = rows.select("node", "text").join(placed.select("node"), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    marked = placed.select("node", "registers").join(texts, "node")
    links = written(verified_links(dealt_cells(placed).join(marked, "node")), folder, "links")
    classes = written(components(links, folder, "similar"), folder, "similar")
    remaining = written(remaining_cells(placed, classes, folder), folder, "remaining")
    if not remaining.isEmpty():
        more = verified_links(remaining.join(marked, "node"))
        classes = components(classes.select(F.col("node").alias("a"), F.col("label").alias("b")).union(more), folder, "all-similar")
    labelled = written(
        rows.select("key", "node").join(classes, "node", "left").select("key", F.coalesce("label", "node").alias("label")), folder, "labelled")
    shared = written(
        labelled.groupBy("label").agg(F.min("key").alias("class_id"), F.count(F.lit(1)).alias("class_size")).where("class_size > 1"),
        folder, "classes")
    return labelled.join(shared, "label", "left").select(
        F.col("key").alias(key), F.when(F.col("class_size").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_classes(read_table(spark, folder, "documents"), new_folder(spark, "near_dedup"), "doc_id", "text")
