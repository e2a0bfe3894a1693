"""Centroid clustering against a plain version that compares every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from emporion.llm import centroids


def plain(rows, length, clusters, rounds):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    marks = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centres = [v for _, v in marks[:clusters]]

    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in distances]

    for _ in range(rounds):
        found = assign()
        for c in range(len(centres)):
            own = [v for (_, v), (cluster, _) in zip(kept, found) if cluster == c]
            if own:
                centres[c] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = [sum(d for own, d in found if own == c) for c in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((str(i), c, d, inertia[c], sum(inertia), digest[c]) for (i, _), (c, d) in zip(kept, found))


def odd_rows(length):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(i % 5, 1, length)]) for i in range(120)]
    rows += [(200 + i, [0.0] * length) for i in range(30)]  # copies and ties
    rows += [(7, rows[7][1]), (7, rows[8][1]), (None, rows[9][1]), (300, None), (301, []), (302, [1.0]), (303, [None] * length)]
    return rows + [(304, [math.nan] * length), (305, [math.inf] + [0.0] * (length - 1)), (306, [-0.0001] * length)]


@pytest.mark.parametrize("rows", [odd_rows(6), odd_rows(6)[:3], odd_rows(6)[-6:-1], []], ids=["odd", "few", "unusable", "none"])
def test_equals_the_plain_version(spark, tmp_path, rows):
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "id long, own array<float>, vector string").repartition(3)
    got = centroids.cluster_vectors(vectors, str(tmp_path / "run"), "id", "own", length=6)
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == plain(rows, 6, 8, 10)


def test_search_is_exact():
    rng = np.random.default_rng(2)
    centres = rng.integers(-1000, 1000, (300, 2))
    centres[100:110] = centres[:10]  # equal centroids: the smaller number wins
    vectors = rng.integers(-1200, 1200, (500, 2))
    distance = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    cluster, nearest = centroids.SortedCentroids(centres).nearest(vectors)
    assert (cluster == distance.argmin(axis=1)).all() and (nearest == distance.min(axis=1)).all()
