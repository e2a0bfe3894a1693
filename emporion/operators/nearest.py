"""Exact nearest rows among vectors, compared in parallel and in bounded memory.

Every row joins the nearest of some pivot rows. Rows of one pivot at similar
distances from it are packed into tiles, and each task finds the neighbours of
one share of the rows: it keeps those in memory and lets the tiles of all other
shares pass by. The triangle inequality tells from the distances to a tile's
pivot which rows cannot have a neighbour in it; only the others are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 1024
# Rows whose neighbours one task looks for: they stay in its memory.
SHARE_ROWS = 25_000
TILE = "cell int, low double, high double, ids array<long>, points array<double>"


def _placing(pivots: np.ndarray) -> Callable:
    """A task that adds each row's nearest pivot (``cell``) and the distance to it (``gap``)."""
    lengths = (pivots ** 2).sum(axis=1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            if not len(rows):
                continue
            cells = np.argmin(lengths - 2 * rows @ pivots.T, axis=1)
            gaps = np.sqrt(((rows - pivots[cells]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("features"), pa.array(cells, pa.int32()), pa.array(gaps)], ["id", "features", "cell", "gap"])

    return place


def _tiling(size: int) -> Callable:
    """A task that packs rows sorted by cell and gap into tiles of one cell and at most ``size`` rows."""
    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cells, gaps = (batch.column(c).to_numpy() for c in ("cell", "gap"))
            ids = batch.column("id").to_numpy()
            rows = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            starts = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
            cuts = [(a, min(a + size, end)) for start, end in zip(starts, starts[1:]) for a in range(start, end, size)]
            for at in range(0, len(cuts), 16):
                some = cuts[at:at + 16]
                yield pa.RecordBatch.from_arrays([
                    pa.array([cells[a] for a, _ in some], pa.int32()),
                    pa.array([gaps[a:b].min() for a, b in some]), pa.array([gaps[a:b].max() for a, b in some]),
                    pa.array([ids[a:b] for a, b in some], pa.list_(pa.int64())),
                    pa.array([rows[a:b].ravel() for a, b in some], pa.list_(pa.float64()))], ["cell", "low", "high", "ids", "points"])

    return tile


def _searching(pivots: np.ndarray, k: int) -> Callable:
    """A task that finds the ``k`` nearest other rows of its own tiles, which come first, in all tiles it is given."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, queries = [], None

        def begin():
            ids, rows = np.concatenate([t[3] for t in own]), np.concatenate([t[4] for t in own])
            found = {"ids": ids, "rows": rows, "lengths": (rows ** 2).sum(axis=1),
                     "near": np.full((len(ids), k), np.inf), "who": np.full((len(ids), k), -1)}
            for t in own:
                compare(found, *t)
            return found

        def compare(q, cell, low, high, ids, rows):
            # Distances by products are rounded: ``slack`` covers that, and rows within it are measured exactly.
            pivot = pivots[cell]
            slack = 1e-12 * (q["lengths"] + max((rows ** 2).sum(axis=1).max(), (pivot ** 2).sum()))
            away = np.sqrt(np.maximum(q["lengths"] - 2 * q["rows"] @ pivot + (pivot ** 2).sum(), 0))
            reach = q["near"][:, -1] + 3 * np.sqrt(slack)
            asking = np.flatnonzero((away - high <= reach) & (low - away <= reach))
            for at in range(0, len(asking), 4096):
                some = asking[at:at + 4096]
                squares = q["lengths"][some, None] - 2 * q["rows"][some] @ rows.T + (rows ** 2).sum(axis=1)
                limit = q["near"][some, -1] ** 2 + slack[some]
                close = squares.min(axis=1) <= limit
                some, squares, limit = some[close], squares[close], limit[close]
                if not len(some):
                    continue
                if len(ids) > k + 1:  # one of them may be the row itself
                    limit = np.minimum(limit, np.partition(squares, k, axis=1)[:, k] + 2 * slack[some])
                left, right = np.nonzero(squares <= limit[:, None])
                left = some[left]
                other = q["ids"][left] != ids[right]
                left, right = left[other], right[other]
                for part in range(0, len(left), 50_000):
                    merge(q, left[part:part + 50_000], ids[right[part:part + 50_000]], rows[right[part:part + 50_000]])

        def merge(q, left, ids, rows):
            # Summed in order of the components, so that equal distances come out equal.
            exact = np.sqrt(np.cumsum((q["rows"][left] - rows) ** 2, axis=1)[:, -1])
            asked = np.unique(left)
            left = np.concatenate([left, np.repeat(asked, k)])
            exact, ids = np.concatenate([exact, q["near"][asked].ravel()]), np.concatenate([ids, q["who"][asked].ravel()])
            order = np.lexsort((ids, exact, left))
            first = np.searchsorted(left[order], asked)
            best = order[first[:, None] + np.arange(k)]
            q["near"][asked], q["who"][asked] = exact[best], ids[best]

        for batch in batches:
            for t in range(batch.num_rows):
                ids = batch.column("ids")[t].values.to_numpy()
                rows = batch.column("points")[t].values.to_numpy().reshape(len(ids), -1)
                tile = (*(batch.column(c)[t].as_py() for c in ("cell", "low", "high")), ids, rows)
                if batch.column("own")[t].as_py():
                    own.append(tile)
                else:
                    queries = queries or begin()
                    compare(queries, *tile)
        if own:
            queries = queries or begin()
            for rank in range(k):
                there = queries["who"][:, rank] >= 0
                yield pa.RecordBatch.from_arrays([
                    pa.array(queries["ids"][there]), pa.array(np.full(there.sum(), rank + 1, np.int32)),
                    pa.array(queries["who"][there, rank])], ["id", "nbr_rank", "nbr_id"])

    return search


def nearest_rows(points: DataFrame, k: int, tile: int = 256, seed: int = 0) -> DataFrame:
    """The exact ``k`` nearest other rows (Euclidean) of every row; ties go to the smaller id.

    Input: id (unique, not negative), features (array of doubles, all of one
    length). Output: id, nbr_rank (1..k), nbr_id. Of equal vectors only the
    first k + 1 ids can be neighbours, so further copies are not compared: they
    get the first k. Needs a checkpoint directory.
    """
    spark = points.sparkSession
    copies = Window.partitionBy("features").orderBy("id")
    first = points.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).checkpoint()
    n = first.count()
    chosen = first.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(max(1, min(PIVOTS, n // tile))).select("features").collect()
    if not chosen:
        return spark.createDataFrame([], "id long, nbr_rank int, nbr_id long")
    pivots = np.array([r[0] for r in chosen], dtype=float)
    shares = max(min(int(spark.conf.get("spark.sql.shuffle.partitions")), n // tile), -(-n // SHARE_ROWS), 1)
    placed = first.select("id", "features").mapInArrow(_placing(pivots), "id long, features array<double>, cell int, gap double")
    tiles = (placed.repartitionByRange(shares, "cell", "gap", "id").sortWithinPartitions("cell", "gap", "id")
             .mapInArrow(_tiling(tile), TILE).withColumn("share", F.spark_partition_id() % shares).checkpoint())
    # A tile goes to every share; in its own one its rows are also those that ask.
    dealt = tiles.withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).withColumn("own", F.col("to") == F.col("share"))
    found = (dealt.repartitionById(shares, "to").sortWithinPartitions(F.col("own").desc(), "cell")
             .mapInArrow(_searching(pivots, k), "id long, nbr_rank int, nbr_id long"))
    further = points.join(first.select("id"), "id", "left_anti").join(
        first.where(F.col("copy") <= k).select("features", F.col("copy").alias("nbr_rank"), F.col("id").alias("nbr_id")), "features")
    return found.unionByName(further.select("id", "nbr_rank", "nbr_id"))
