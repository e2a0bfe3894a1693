"""Nearest neighbours by inner product in sharded small-world graphs.

Each distinct vector is indexed once, beside the smallest ids that have it, so
that copies neither crowd a search nor the links. The vectors are dealt into
shards of bounded size. Each shard gets a hierarchical navigable small-world graph, kept as flat arrays of neighbour numbers in one
file: sparse upper layers lead a search near its goal, the full lowest layer
finishes it. One more coordinate gives all vectors of a shard the same length,
so that the nearest in the graph has the largest inner product. Queries visit
every shard, block by block, and the shards' answers are merged.
"""

from __future__ import annotations

import functools
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporion.llm.storage import new_folder, open_file, read_table, write_file, written
from emporion.llm.words import gather_ragged

SHARD_ROWS = 16_384
LINKS = 16  # per node; the lowest layer has twice as many
BEAM = 96
QUERY_ROWS = 512
COPY_PARTS = 32  # tasks that share the ids of one vector


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int, step: int = 4):
    """The ``width`` nearest nodes found for each query, from its entry nodes on; missing ones are -1.

    All queries advance together, each by the ``step`` best nodes it has not yet left.
    """
    count, nodes = len(queries), len(links)
    row = np.arange(count)[:, None]
    seen = np.zeros((count, nodes + 1), bool)  # the last column stands for "no node"
    seen[:, -1] = True
    ids = np.full((count, max(width, entry.shape[1])), -1)
    ids[:, : entry.shape[1]] = entry
    near = np.where(ids >= 0, np.einsum("qkd,qd->qk", vectors[ids], queries), -np.inf).astype(np.float32)
    seen[row, ids] = True
    left = ids < 0
    live = np.arange(count)
    while len(live):
        r = live[:, None]
        score = np.where(left[live], -np.inf, near[live])
        best = np.argpartition(-score, step - 1, axis=1)[:, :step]
        usable = np.take_along_axis(score, best, 1) > -np.inf
        going = usable.any(axis=1)
        live, best, usable, r = live[going], best[going], usable[going], r[going]
        if not len(live):
            break
        left[r, best] = True
        found = np.where(usable[:, :, None], links[ids[r, best]], -1).reshape(len(live), -1)
        found[seen[r, found]] = -1
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        seen[r, found] = True
        fresh = np.where(found >= 0, np.einsum("qkd,qd->qk", vectors[found], queries[live]), -np.inf).astype(np.float32)
        every, close = np.concatenate([ids[live], found], 1), np.concatenate([near[live], fresh], 1)
        gone = np.concatenate([left[live], found < 0], 1)
        keep = np.argpartition(-close, ids.shape[1] - 1, axis=1)[:, : ids.shape[1]]
        ids[live], near[live], left[live] = (np.take_along_axis(x, keep, 1) for x in (every, close, gone))
    order = np.argsort(-near, axis=1, kind="stable")[:, :width]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def choose_links(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` links per node: the nearest that lie nearer to it than to links already chosen, then the nearest others."""
    near = np.where(candidates >= 0, np.einsum("qkd,qd->qk", vectors[candidates], vectors[nodes]), -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    between = np.matmul(vectors[candidates], vectors[candidates].transpose(0, 2, 1))
    chosen = np.zeros(candidates.shape, bool)
    for k in range(candidates.shape[1]):
        closest = np.where(chosen, between[:, k], -np.inf).max(axis=1)
        chosen[:, k] = (near[:, k] > closest) & (candidates[:, k] >= 0)
    rank = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
    picked = np.take_along_axis(candidates, rank, 1)
    return np.pad(picked, ((0, 0), (0, most - picked.shape[1])), constant_values=-1)


def build_layer(vectors: np.ndarray, size: int, most: int, entries) -> np.ndarray:
    """Link the first ``size`` vectors, in growing batches; ``entries`` gives the start nodes of a batch."""
    links = np.full((size, most), -1)
    done = 0
    while done < size:
        new = np.arange(done, min(size, done + min(max(done, 256), 1024)))
        among = vectors[new] @ vectors[new].T
        np.fill_diagonal(among, -np.inf)
        k = min(most, len(new) - 1)
        candidates = new[np.argpartition(-among, k - 1, axis=1)[:, :k]] if k > 0 else np.full((len(new), 1), -1)
        if done:
            older, _ = beam_search(vectors, links[:done], vectors[new], np.minimum(entries(vectors[new]), done - 1), 2 * most)
            candidates = np.concatenate([candidates, older], 1)
        links[new] = choose_links(vectors, new, candidates, most)
        # Links back: each target chooses anew from its links and the new nodes nearest to it.
        source, target = np.repeat(new, most), links[new].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("kd,kd->k", vectors[source], vectors[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        first = np.flatnonzero(np.diff(target, prepend=-1))
        rank = np.arange(len(target)) - np.repeat(first, np.diff(first, append=len(target)))
        back = np.full((len(first), most), -1)
        fits = rank < most
        back[np.repeat(np.arange(len(first)), np.diff(first, append=len(target)))[fits], rank[fits]] = source[fits]
        nodes = target[first]
        both = np.concatenate([links[nodes], back], 1)
        both.sort(axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        links[nodes] = choose_links(vectors, nodes, both, most)
        done = int(new[-1]) + 1
    return links


class Graph:
    """A small-world graph: nodes in falling order of their top layer, so a layer is a prefix of them.

    Node ``i`` stands for the rows ``ids[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, layers: list[np.ndarray]):
        self.ids, self.bounds, self.vectors, self.layers = ids, bounds, vectors, layers  # layers from the highest down
        lengths = np.einsum("nd,nd->n", vectors.astype(np.float64), vectors)
        rest = np.sqrt(np.maximum(lengths.max(initial=0) - lengths, 0))
        self.even = np.concatenate([vectors, rest[:, None]], 1).astype(np.float32)

    @classmethod
    def build(cls, ids: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, seed: int = 0) -> Graph:
        levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(LINKS)).astype(int)
        order = np.argsort(-levels, kind="stable")
        sizes = np.diff(bounds)[order]
        graph = cls(ids[gather_ragged(bounds[:-1][order], sizes)], np.concatenate([[0], np.cumsum(sizes)]), vectors[order], [])
        for level in range(levels.max(initial=0), -1, -1):
            size = int((levels >= level).sum())
            graph.layers.append(build_layer(graph.even, size, LINKS * (1 + (level == 0)), graph._enter))
        return graph

    def _enter(self, queries: np.ndarray, layers: list[np.ndarray] | None = None) -> np.ndarray:
        """Go down ``layers`` (default: all so far); the nearest nodes found start the next search."""
        entry = np.zeros((len(queries), 1), np.int64)
        for links in self.layers if layers is None else layers:
            entry, _ = beam_search(self.even, links, queries, entry, 4)
            entry = np.where(entry < 0, entry[:, :1], entry)
        return entry

    def search(self, queries: np.ndarray, width: int = BEAM) -> np.ndarray:
        """Places of the nodes nearest to each query, -1 where there are no more."""
        queries = np.concatenate([queries, np.zeros((len(queries), 1), queries.dtype)], 1)
        if len(self.vectors) <= width:
            return np.tile(np.arange(len(self.vectors)), (len(queries), 1))
        return beam_search(self.even, self.layers[-1], queries, self._enter(queries, self.layers[:-1]), width)[0]

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, ids=self.ids, bounds=self.bounds, vectors=self.vectors, **{f"layer{i}": x.astype(np.int32) for i, x in enumerate(self.layers)})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Graph:
        with np.load(io.BytesIO(data)) as file:
            return cls(file["ids"], file["bounds"], file["vectors"], [file[f"layer{i}"] for i in range(len(file.files) - 3)])


@functools.lru_cache(maxsize=1)
def load_graph(path: str) -> Graph:
    with open_file(path) as file:
        return Graph.from_bytes(file.read())


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """Each distinct vector of ``rows`` (id, vector) with its ``most`` smallest ids.

    ``owners`` lists them in order as (id, copies), where copies counts the rows
    that repeat an id, up to ``most``. ``mark`` is a hash of the vector. A common
    vector is shared by several tasks, and each passes on ``most`` ids only.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(COPY_PARTS)).alias("part")
    single = rows.groupBy(F.xxhash64("vector").alias("mark"), "vector", part, "id").agg(F.least(F.count(F.lit(1)), F.lit(most)).alias("copies"))
    smallest = Window.partitionBy("mark", "vector", "part").orderBy("id")
    few = single.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= most)
    parts = few.groupBy("mark", "vector", "part").agg(F.collect_list(F.struct("id", "copies")).alias("own"))
    owners = F.slice(F.array_sort(F.flatten(F.collect_list("own"))), 1, most)
    return parts.groupBy("mark", "vector").agg(owners.alias("owners"))


def build_graphs(rows: DataFrame, folder: str, shards: int) -> DataFrame:
    """Write one graph file per shard of ``rows`` (mark, vector, owners); returns ``shard`` and ``path``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[pa.RecordBatch]] = {}
        for batch in batches:
            for shard in np.unique(batch.column(0)):
                parts.setdefault(int(shard), []).append(batch.filter(pa.array(batch.column(0).to_numpy() == shard)))
        for shard, held in parts.items():
            table = pa.Table.from_batches(held).combine_chunks()
            owners = table.column("owners").combine_chunks()
            ids, copies = (x.to_numpy(zero_copy_only=False) for x in owners.flatten().flatten())
            bounds = np.concatenate([[0], np.cumsum(copies)])[np.concatenate([[0], np.cumsum(owners.value_lengths().to_numpy())])]
            ids = np.repeat(ids, copies)
            order = np.argsort(ids[bounds[:-1]], kind="stable")
            sizes = np.diff(bounds)[order]
            graph = Graph.build(
                ids[gather_ragged(bounds[:-1][order], sizes)], np.concatenate([[0], np.cumsum(sizes)]),
                matrix(table.column("vector").combine_chunks())[order])
            path = f"{folder}/graphs/{shard:06d}.npz"
            write_file(path, graph.to_bytes())
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [path]})

    dealt = rows.select(F.pmod("mark", F.lit(shards)).cast("int").alias("shard"), "vector", "owners")
    return written(dealt.repartition(shards, "shard").mapInArrow(build, "shard int, path string"), folder, "graphs-list")


def nearest(rows: DataFrame, queries: Column, folder: str, key: str, vector: str, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each row where ``queries`` holds, the ``k`` other rows with the largest inner products.

    Returns query_id, rank (from 1), vec_id and score (in double precision); ties
    go to the smaller key. Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows without a key or vectors of
    another length than most. Rows that repeat a key are one candidate each.
    """
    rows = rows.where(usable(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), queries.alias("asks"))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = written(rows.where(F.size("vector") == (common["length"] if common else 0)), folder, "vectors")
    # One more id than asked for, as a row is no neighbour of its own.
    vectors = written(distinct_vectors(rows, k + 1), folder, "distinct")
    shards = max(1, -(-vectors.count() // shard_rows))
    graphs = build_graphs(vectors, folder, shards)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column(0).to_numpy(zero_copy_only=False)
            for path in np.unique(paths):
                own = batch.filter(pa.array(paths == path))
                for start in range(0, len(own), QUERY_ROWS):
                    part = own.slice(start, QUERY_ROWS)
                    yield answer(load_graph(str(path)), part.column(1).to_numpy(), matrix(part.column(2)))

    def answer(graph: Graph, asking: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        found = graph.search(vectors, max(BEAM, 2 * k))
        score = np.einsum("qkd,qd->qk", graph.vectors[found].astype(np.float64), vectors.astype(np.float64))
        query, place = np.nonzero(found >= 0)
        node, score = found[query, place], score[query, place]
        sizes = np.diff(graph.bounds)[node]
        query, score, other = np.repeat(query, sizes), np.repeat(score, sizes), graph.ids[gather_ragged(graph.bounds[node], sizes)]
        good = other != asking[query]
        query, score, other = query[good], score[good], other[good]
        order = np.lexsort((other, -score, query))
        query, score, other = query[order], score[order], other[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pa.RecordBatch.from_pydict({"query_id": asking[query[best]], "vec_id": other[best], "score": score[best]})

    # Every query meets every shard; rows of one shard are dealt to as many tasks as there are blocks of queries.
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = rows.where("asks").withColumn("shard", every).join(graphs, "shard")
    asked = asked.select("path", "id", "vector").repartition("path", F.pmod(F.xxhash64("id"), F.lit(8))).sortWithinPartitions("path")
    found = asked.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = read_table(spark, folder, "embeddings")
    return nearest(rows, F.col("vec_id") % 20 == 0, new_folder(spark, "neighbours"), "vec_id", "embedding", 20)
