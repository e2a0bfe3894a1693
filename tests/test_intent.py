import datetime as dt
import threading

import numpy as np

from emporion.context import shared_root
from emporion.plans import intent
from emporion.plans.sessions import CATEGORICAL, RETAINED
from emporion.plans.intent import (
    candidates, compare_models, feature_pipeline, classification_report, nearest_minority, spread, stratified_split,
)


def test_split_is_exact_per_class_and_stable(spark):
    shared_root(spark)
    # Made-up labelled session keys.
    rows = [(f"f{i % 7}.csv", i, dt.datetime(2018, 1, 1 + i % 20), 1 if i % 9 == 0 else 0) for i in range(403)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, landed_at timestamp_ntz, y int")
    a = {(r.file_name, r.line_no): r.split for r in stratified_split(df).collect()}
    b = {(r.file_name, r.line_no): r.split for r in stratified_split(df.repartition(5)).collect()}
    assert a == b
    for label in (0, 1):
        n = sum(1 for r in rows if r[3] == label)
        tests = sum(1 for r in rows if r[3] == label and a[(r[0], r[1])] == "test")
        assert tests == int(np.floor(0.2 * n + 0.5))


def test_nearest_minority_matches_brute_force(spark):
    shared_root(spark)
    # Made-up feature vectors.
    rng = np.random.default_rng(7)
    points = rng.normal(size=(150, 4)).round(3)
    points[10] = points[11]  # an exact duplicate point
    df = spark.createDataFrame([(i + 1, p.tolist()) for i, p in enumerate(points)], "id long, features array<double>")
    got = {}
    for r in nearest_minority(df, k=2, band=8).collect():
        got.setdefault(r.id, {})[r.nbr_rank] = r.nbr_id
    for i, p in enumerate(points):
        d = np.sqrt(((points - p) ** 2).sum(axis=1))
        d[i] = np.inf
        order = sorted(range(len(points)), key=lambda j: (d[j], j))[:2]
        assert [got[i + 1][1], got[i + 1][2]] == [j + 1 for j in order]


def test_many_copies_and_clusters_keep_exact_neighbours(spark):
    shared_root(spark)
    # Made-up feature vectors: a large group of copies, far clusters and points on a grid with many equal distances.
    rng = np.random.default_rng(3)
    points = np.concatenate([
        np.tile([[0.5, 0.25, 0.0]], (400, 1)), rng.integers(0, 4, size=(300, 3)), 1000 + rng.normal(size=(200, 3)), rng.normal(size=(300, 3))])
    points = points[rng.permutation(len(points))].astype(float)
    df = spark.createDataFrame([(i + 1, p.tolist()) for i, p in enumerate(points)], "id long, features array<double>")
    found = nearest_minority(df, k=2, band=16)
    got = {(r.id, r.nbr_rank): r.nbr_id for r in found.collect()}
    assert len(got) == found.count() == 2 * len(points)
    for i, p in enumerate(points):
        d = np.sqrt(np.cumsum((points - p) ** 2, axis=1)[:, -1])
        d[i] = np.inf
        assert [got[i + 1, 1], got[i + 1, 2]] == (np.lexsort((np.arange(len(d)), d))[:2] + 1).tolist()


def test_neighbour_search_takes_no_more_jobs_for_more_rows(spark):
    shared_root(spark)
    context, rng, jobs = spark.sparkContext, np.random.default_rng(5), []
    for n in (100, 1600):  # made-up vectors of many dimensions, in which hardly any pair is far apart
        df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(rng.normal(size=(n, 24)))], "id long, features array<double>")
        context.setJobGroup(f"neighbours-{n}", "neighbour search")
        assert nearest_minority(df, k=2, band=8).count() == 2 * n
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"neighbours-{n}")))
    context.setJobGroup("", "")
    assert jobs[0] and jobs[1] <= jobs[0] + 4


def test_report_follows_confusion_counts(spark):
    preds = spark.createDataFrame([(1, 1)] * 3 + [(1, 0)] * 1 + [(0, 1)] * 2 + [(0, 0)] * 4, "y int, prediction int")
    rows = {r.row_label: r for r in classification_report(preds).collect()}
    assert (rows["1"].tp, rows["1"].fp, rows["1"].fn, rows["1"].tn) == (3, 2, 1, 4)
    assert abs(rows["1"].precision - 0.6) < 1e-12 and abs(rows["1"].recall - 0.75) < 1e-12
    assert abs(rows["accuracy"].f1 - 0.7) < 1e-12 and rows["accuracy"].support == 10
    assert abs(rows["macro avg"].f1 - (rows["0"].f1 + rows["1"].f1) / 2) < 1e-12


def test_unseen_and_missing_values_have_no_indicator(spark):
    # Made-up sessions: three months in training, then an unseen one, a NULL and a NaN measure.
    def row(month, value):
        return tuple([value] * len(RETAINED) + [month if c == "Month" else "1" for c in CATEGORICAL])

    schema = ", ".join([f"`{c}` double" for c in RETAINED] + [f"`{c}` string" for c in CATEGORICAL])
    train = spark.createDataFrame([row("Feb", 1.0), row("Mar", 2.0), row("May", 3.0)], schema)
    model = feature_pipeline(train).fit(train)
    new = spark.createDataFrame([row("Mar", 2.0), row("Smarch", 2.0), row(None, float("nan"))], schema)
    got = [r.features.toArray() for r in model.transform(new).collect()]
    months = len(RETAINED) + CATEGORICAL.index("Month")
    assert all(len(v) == len(RETAINED) + len(CATEGORICAL) - 1 + 3 for v in got)
    assert got[0][months:months + 3].tolist() == [0, 1, 0]
    assert not got[1][months:months + 3].any() and not got[2][months:months + 3].any()
    assert not got[2][:len(RETAINED)].any()


def test_deep_forest_keeps_nodes_with_the_rows(spark):
    forest = candidates(1)["random_forest"]
    assert forest.getCacheNodeIds() and (forest.getNumTrees(), forest.getMaxDepth()) == (100, 20)


def test_training_rows_are_spread_over_the_cores(spark):
    rows = spark.range(0, 4000, 1, 37)
    cores = spark.sparkContext.defaultParallelism
    got = spread(rows, 4000, ["id"]).rdd.glom().map(lambda part: [r.id for r in part]).collect()
    assert len(got) == cores and all(part == sorted(part) and len(part) > 2000 / cores for part in got)
    assert sorted(i for part in got for i in part) == list(range(4000))
    assert spread(rows, cores * intent.TASK_ROWS + 1, ["id"]).rdd.getNumPartitions() == 2 * cores


def test_candidates_are_fitted_together(spark, monkeypatch):
    predictions = spark.createDataFrame([(1, 1), (0, 0), (0, 1)], "y int, prediction int")
    meeting = threading.Barrier(intent.FITS_AT_ONCE, timeout=60)

    def fit(prepared, name):
        meeting.wait()
        return predictions

    monkeypatch.setattr(intent, "fit_predict", fit)
    got = compare_models(intent.Prepared(predictions, None)).collect()
    assert [r.model for r in sorted(got, key=lambda r: r["rank"])] == sorted(candidates(1))


def test_single_deep_tree_keeps_nodes_with_the_rows(spark):
    tree = candidates(1)["decision_tree"]
    assert tree.getCacheNodeIds() and tree.getMaxDepth() == 30
