import os
import tempfile

from pyspark.ml import PipelineModel

from emporion.context import shared_root
from emporion.plans import intent
from emporion.plans.sessions import read_sessions


def test_reloaded_model_scores_identically(spark, data_dir):
    shared_root(spark)
    prepared = intent.prepare(read_sessions(spark, os.path.join(data_dir, "sf0.001")))
    model = intent.fit_scoring_model(prepared)
    path = os.path.join(tempfile.mkdtemp(prefix="emporion-model-"), "model")
    model.write().overwrite().save(path)
    test = prepared.test.drop("features", *[c for c in prepared.test.columns if "__" in c])
    before = {(r.file_name, r.line_no): (r.prediction, r.probability)
              for r in intent._predictions(model.transform(test)).collect()}
    after = {(r.file_name, r.line_no): (r.prediction, r.probability)
             for r in intent._predictions(PipelineModel.load(path).transform(test)).collect()}
    assert before == after and len(before) > 0


def test_requests_that_are_not_objects_get_no_output(spark, data_dir):
    shared_root(spark)
    prepared = intent.prepare(read_sessions(spark, os.path.join(data_dir, "sf0.001")))
    model = intent.fit_scoring_model(prepared)
    # Made-up request payloads: a valid object with an unseen month, an array and broken text.
    requests = spark.createDataFrame([
        (1, '{"input_Administrative": 2, "input_PageValues": 30.5, "input_Month": "Smarch", "input_TrafficType": 25}'),
        (2, "[1, 2]"), (3, "not json"),
    ], "request_id long, payload string")
    rows = {r.request_id: r for r in intent.score_requests(model, requests).collect()}
    assert rows[1].output in ("TRUE", "FALSE") and 0.0 <= rows[1].probability <= 1.0
    assert rows[2].output is None and rows[3].output is None
    assert set(rows) == {1, 2, 3}
