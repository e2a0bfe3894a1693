"""Renewing the stored purchase-intent model when newer sessions make it better.

Each model is a version of its store. A new one is saved beside the current one
and published only if it predicts newer sessions better; until then, and after
a run that was cut off, readers keep the current model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.plans.intent import candidates, classification_report, feature_pipeline, labelled_sessions, score_requests
from emporion.sources.landing import landed_before
from emporion.sources.store import TableStore

MODEL, SCORES = "purchase_intent_model", "purchase_intent_scores"


def fit_model(train: DataFrame) -> PipelineModel:
    """Feature preparation and boosted trees, both learned from all of ``train``, which must have rows."""
    features = feature_pipeline(train).fit(train)
    trees = candidates(1)["gradient_boosting"].fit(features.transform(train).select("y", "features").checkpoint())
    return PipelineModel(stages=[*features.stages, trees])


def save_model(store: TableStore, model: PipelineModel) -> TableStore:
    """Save ``model`` as a version that is not yet published."""
    version = store.new_version()
    model.write().overwrite().save(version.path(MODEL))
    return version


def published_model(store: TableStore) -> PipelineModel:
    """The model that readers use now."""
    return PipelineModel.load(store.version(store.versions()[-1]).path(MODEL))


def outcome(model: PipelineModel, sessions: DataFrame) -> dict[str, int | float]:
    """Sessions right and wrong (a purchase is positive) and the mean F1 of both labels."""
    report = {r.row_label: r for r in classification_report(model.transform(sessions).select("y", "prediction")).collect()}
    bought = report["1"]
    return {"test_rows": report["accuracy"].support, "tp": bought.tp, "fp": bought.fp, "fn": bought.fn, "tn": bought.tn,
            "macro_f1": report["macro avg"].f1}


def retrain(web_sessions: DataFrame, requests: DataFrame, store: TableStore, learned: str, renewed: str) -> DataFrame:
    """Store a model of the sessions landed before ``learned``, try one of those before ``renewed``, score all requests.

    Both models predict the sessions landed from ``renewed`` on. The later one
    replaces the stored one only if its macro F1 is higher. One row per model;
    the scores are the store's table ``purchase_intent_scores``. Requires a
    checkpoint directory.
    """
    sessions = labelled_sessions(web_sessions).checkpoint()
    newest = sessions.where(F.col("landed_at") >= F.lit(renewed).cast("timestamp_ntz"))
    rows = []
    for name, end in (("current", learned), ("retrained", renewed)):
        train = landed_before(sessions, end)
        version = save_model(store, fit_model(train))
        result = {"model": name, "train_rows": train.count(), **outcome(PipelineModel.load(version.path(MODEL)), newest)}
        result["published"] = not rows or result["macro_f1"] > rows[0]["macro_f1"]
        if result["published"]:
            store.publish(version)
            for earlier in rows:
                earlier["published"] = False
        rows.append(result)
    store.write(score_requests(published_model(store), requests), SCORES)
    return sessions.sparkSession.createDataFrame(
        rows, "model string, train_rows bigint, test_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, macro_f1 double, published boolean")
