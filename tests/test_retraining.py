import os

import numpy as np

from emporion.context import run_folder, shared_root
from emporion.operators.numbering import running_totals
from emporion.plans.drift import feature_drift
from emporion.plans.retraining import SCORES, outcome, published_model, retrain
from emporion.plans.intent import labelled_sessions
from emporion.plans.sessions import CATEGORICAL, RETAINED, read_sessions
from emporion.sources.landing import read_table
from emporion.sources.store import TableStore


def test_running_totals_cross_partitions(spark):
    shared_root(spark)
    rows = [("a" if i % 10 else "b", i, i % 7) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, o int, n int").repartition(5)
    for r in running_totals(df, "g", "o", {"upto": "n"}, partitions=6).collect():
        assert r.upto == sum(n for g, o, n in rows if g == r.g and o <= r.o)


def test_drift_equals_plain_distances(spark):
    shared_root(spark)
    rng = np.random.default_rng(3)
    schema = ", ".join([f"`{c}` double" for c in RETAINED] + [f"`{c}` string" for c in CATEGORICAL])

    # Made-up sessions: one measure and one category have values, in any spelling; the second measure has them on one side only.
    def rows(numbers, names, second):
        return [(float(v), second, *[None] * (len(RETAINED) - 2), c, *[""] * (len(CATEGORICAL) - 1)) for v, c in zip(numbers, names)]

    old, new = rng.integers(0, 9, 80), rng.integers(2, 12, 50)
    old_names, new_names = rng.choice(["Feb", "mar ", "May"], 80), rng.choice(["feb", "MAR", "Dec"], 50)
    sessions = spark.createDataFrame(rows(old, map(str, old_names), 1.0) + [(float("nan"), *[None] * (len(schema.split(",")) - 1))], schema)
    got = {r.feature: r for r in feature_drift(sessions, spark.createDataFrame(rows(new, map(str, new_names), None), schema)).collect()}
    assert set(got) == set(RETAINED + CATEGORICAL)
    number, name, half, empty = got[RETAINED[0]], got[CATEGORICAL[0]], got[RETAINED[1]], got[CATEGORICAL[1]]
    assert (number.sessions, number.requests, number.unseen) == (80, 50, None)
    assert np.isclose(number.drift, max(abs((old <= v).mean() - (new <= v).mean()) for v in range(12)))
    a, b = np.char.lower(np.char.strip(old_names)), np.char.lower(np.char.strip(new_names))
    assert np.isclose(name.drift, sum(abs((a == v).mean() - (b == v).mean()) for v in ("feb", "mar", "may", "dec")) / 2)
    assert name.unseen == (b == "dec").sum()
    assert (half.sessions, half.requests, half.drift) == (80, 0, None)
    assert (empty.sessions, empty.requests, empty.drift, empty.unseen) == (0, 0, None, 0)


def test_only_a_better_model_is_published(spark, sf001):
    store = TableStore(spark, run_folder(spark, "test_retraining"))
    sessions, requests = read_sessions(spark, sf001), read_table(spark, sf001, "score_requests")
    current, renewed = retrain(sessions, requests, store, "2018-01-01", "2018-07-01").collect()
    assert renewed.published == (renewed.macro_f1 > current.macro_f1) and current.published != renewed.published
    assert current.train_rows < renewed.train_rows and all(r.tp + r.fp + r.fn + r.tn == r.test_rows for r in (current, renewed))
    best = renewed if renewed.published else current
    newest = labelled_sessions(sessions).where("landed_at >= '2018-07-01'")
    assert outcome(published_model(store), newest)["macro_f1"] == best.macro_f1
    assert store.table(SCORES).count() == requests.count()
