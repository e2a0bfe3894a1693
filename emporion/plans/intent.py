"""Purchase-intent modelling on visitor sessions with Spark ML.

Sessions are the distinct normalised sessions; the label ``y`` is 1 for
'true' and 0 for 'false' Revenue text. Training and test parts are an exact
stratified 80/20 split drawn from a seeded hash of each session's landing
columns, so membership does not depend on partitioning. Features are fitted
once on training rows: the eight retained measures z-scored with population
statistics (NULL becomes 0), then one indicator per training category of the
seven categorical columns (unseen or NULL gives all zeros).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
    MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from emporion.operators.nearest import nearest_rows
from emporion.operators.numbering import number_rows
from emporion.plans.sessions import CATEGORICAL, LABEL, RETAINED, distinct_sessions, label_of
from emporion.sources.landing import typed_value
from emporion.specs import LANDING_COLUMNS, SESSIONS

SEED = 2
TEST_SHARE = 0.2
Z = "__z"
CODE = "__code"
IDX = "__idx"
OHE = "__ohe"
IMPORTANCE_DEPTH = 10
# Training rows of one task: they stay in memory between the passes of a solver.
TASK_ROWS = 250_000
# Candidates that are fitted at the same time.
FITS_AT_ONCE = 4


def labelled_sessions(web_sessions: DataFrame) -> DataFrame:
    """Distinct sessions with a known label ``y``."""
    s = distinct_sessions(web_sessions).withColumn("y", label_of(F.col(LABEL)))
    return s.filter(F.col("y").isNotNull())


def _draw(seed: int, *cols: str | Column) -> Column:
    """A seeded pseudo-random 64-bit draw from the given columns."""
    return F.xxhash64(F.lit(seed), *cols)


def stratified_split(sessions: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``split``: exactly round-half-up(share x n) test rows per class.

    Rows are ranked inside their class by a seeded hash of the landing
    columns with the distributed gap-free numbering; the lowest ranks are
    the test part.
    """
    ranked = number_rows(
        sessions.withColumn("_draw", _draw(seed, *LANDING_COLUMNS)),
        [F.col("y"), F.col("_draw"), *[F.col(c) for c in LANDING_COLUMNS]], "_rank")
    tenths = int(round(test_share * 10))
    per_class = ranked.groupBy("y").agg(
        F.min("_rank").alias("_start"),
        F.floor((F.count(F.lit(1)) * tenths * 2 + 10) / 20).alias("_test"))
    # One row per class: a bounded table.
    return (ranked.join(F.broadcast(per_class), "y")
            .withColumn("split", F.when(F.col("_rank") - F.col("_start") < F.col("_test"), "test").otherwise("train"))
            .drop("_rank", "_start", "_test", "_draw"))


def finite(column: str) -> str:
    """SQL for a measure as a double; NaN and infinities count as missing."""
    return f"CASE WHEN abs(CAST(`{column}` AS DOUBLE)) < double('Infinity') THEN CAST(`{column}` AS DOUBLE) END"


def scaling_statement(train: DataFrame, fill_null: bool) -> str:
    """SQL that z-scores the retained measures with training mean and population std."""
    row = train.agg(*[F.avg(F.expr(finite(c))).alias(f"m{i}") for i, c in enumerate(RETAINED)],
                    *[F.stddev_pop(F.expr(finite(c))).alias(f"s{i}") for i, c in enumerate(RETAINED)]).first()
    exprs = []
    for i, c in enumerate(RETAINED):
        mean = row[f"m{i}"] if row[f"m{i}"] is not None else 0.0
        std = row[f"s{i}"] if row[f"s{i}"] not in (None, 0.0) else 1.0
        z = f"({finite(c)} - {mean!r}) / {std!r}"
        exprs.append(f"coalesce({z}, 0.0) AS `{c}{Z}`" if fill_null else f"{z} AS `{c}{Z}`")
    codes = [f"CAST(`{c}` AS STRING) AS `{c}{CODE}`" for c in CATEGORICAL]
    return f"SELECT *, {', '.join(exprs + codes)} FROM __THIS__"


def feature_pipeline(train: DataFrame) -> Pipeline:
    """Scaling, category indexing, indicators and assembly, to be fitted on ``train``.

    The indexer keeps one extra index for NULL and unseen values; the encoder
    drops that last one, so such values have no indicator.
    """
    return Pipeline(stages=[
        SQLTransformer(statement=scaling_statement(train, fill_null=True)),
        StringIndexer(inputCols=[f"{c}{CODE}" for c in CATEGORICAL], outputCols=[f"{c}{IDX}" for c in CATEGORICAL],
                      stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}{IDX}" for c in CATEGORICAL], outputCols=[f"{c}{OHE}" for c in CATEGORICAL],
                      dropLast=True),
        VectorAssembler(inputCols=[f"{c}{Z}" for c in RETAINED] + [f"{c}{OHE}" for c in CATEGORICAL],
                        outputCol="features"),
    ])


@dataclass
class Prepared:
    """The split sessions with fitted features."""

    data: DataFrame
    features: PipelineModel

    @property
    def train(self) -> DataFrame:
        return self.data.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.data.filter(F.col("split") == "test")


def spread(rows: DataFrame, count: int, keys: list[str]) -> DataFrame:
    """``rows``, about ``count`` of them, dealt evenly over the cores by ``keys``.

    Solvers pass over their rows hundreds of times. Each pass starts one task a
    partition, and each of those sends figures for every tree node it met, so
    more partitions than cores only add work. Rows are sorted by ``keys``, as
    seeded draws depend on their order.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * max(1, -(-count // (cores * TASK_ROWS))), *keys).sortWithinPartitions(*keys)


def prepare(web_sessions: DataFrame) -> Prepared:
    split = stratified_split(labelled_sessions(web_sessions))
    data = spread(split, split.count(), LANDING_COLUMNS).checkpoint()
    train = data.filter(F.col("split") == "train")
    model = feature_pipeline(train).fit(train)
    return Prepared(model.transform(data).checkpoint(), model)


def standard_scaled(web_sessions: DataFrame) -> DataFrame:
    data = stratified_split(labelled_sessions(web_sessions)).checkpoint()
    stmt = scaling_statement(data.filter(F.col("split") == "train"), fill_null=False)
    scaled = SQLTransformer(statement=stmt).transform(data)
    return scaled.select(*LANDING_COLUMNS, "split",
                         *[F.col(f"{c}{Z}").alias(f"z_{c.lower()}") for c in RETAINED])


def one_hot_positions(prepared: Prepared) -> DataFrame:
    """Index of each categorical value among training categories, NULL when unseen."""
    indexer = prepared.features.stages[1]
    sizes = [len(labels) for labels in indexer.labelsArray]
    return prepared.data.select(*LANDING_COLUMNS, "split", *[
        F.when(F.col(f"{c}{IDX}") < n, F.col(f"{c}{IDX}").cast("int")).alias(f"idx_{c.lower()}")
        for c, n in zip(CATEGORICAL, sizes)])


def feature_vectors(prepared: Prepared) -> DataFrame:
    return prepared.data.select(*LANDING_COLUMNS, "split", "y", vector_to_array("features").alias("features"))


# Classifiers ----------------------------------------------------------------

def candidates(n_train: int, seed: int = SEED) -> dict[str, object]:
    """The eight candidates; parameters follow the usual library defaults.

    Deep trees keep the node of every row with the rows: otherwise each pass
    sends all trees to the tasks and walks every row down from the roots.
    """
    label = {"labelCol": "y", "featuresCol": "features"}
    return {
        "logistic_regression": LogisticRegression(regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                                                  standardization=False, maxIter=100, **label),
        "rbf_svm": "rbf_svm",
        "decision_tree": DecisionTreeClassifier(maxDepth=30, impurity="gini", cacheNodeIds=True, seed=seed, **label),
        "random_forest": RandomForestClassifier(numTrees=100, featureSubsetStrategy="sqrt", maxDepth=20,
                                                bootstrap=True, cacheNodeIds=True, seed=seed, **label),
        "gradient_boosting": GBTClassifier(maxIter=100, maxDepth=3, stepSize=0.1, seed=seed, **label),
        "gradient_boosting_deep": GBTClassifier(maxIter=100, maxDepth=6, stepSize=0.3, seed=seed, **label),
        "gradient_boosting_binned": GBTClassifier(maxIter=100, maxDepth=5, maxBins=255, stepSize=0.1, seed=seed, **label),
        "neural_network": "neural_network",
    }


def _predictions(scored: DataFrame, prob: Column | None = None) -> DataFrame:
    probability = prob if prob is not None else vector_to_array("probability")[1]
    return scored.select(*LANDING_COLUMNS, "y", F.col("prediction").cast("int").alias("prediction"),
                         probability.alias("probability"))


def _random_features(d: int, gamma: float, count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d, count)), rng.uniform(0.0, 2 * math.pi, size=count)


def rbf_svm(prepared: Prepared, c: float = 0.025, count: int = 300, seed: int = SEED) -> DataFrame:
    """RBF-kernel SVM approximated with random Fourier features and a linear SVM.

    gamma = 1 / (features x variance of all training feature values). Scores
    are calibrated to probabilities with a one-feature logistic fit on the
    training margins.
    """
    train = prepared.train
    d = len(prepared.data.select("features").first()[0])
    stats = train.select(F.explode(vector_to_array("features")).alias("v")).agg(F.var_pop("v").alias("var")).first()
    gamma = 1.0 / (d * (stats["var"] or 1.0))
    weights, offsets = _random_features(d, gamma, count, seed)
    scale = math.sqrt(2.0 / count)

    @F.pandas_udf(ArrayType(DoubleType()))
    def fourier(x: pd.Series) -> pd.Series:
        m = np.stack(x.to_numpy())
        return pd.Series(list(scale * np.cos(m @ weights + offsets)))

    def lift(df: DataFrame) -> DataFrame:
        return df.withColumn("rff", array_to_vector(fourier(vector_to_array("features"))))

    # The lifted training rows are reused by every solver pass: materialise them once.
    lifted = lift(train).select("y", "rff").checkpoint()
    n = lifted.count()
    svm = LinearSVC(featuresCol="rff", labelCol="y", regParam=1.0 / (c * n), maxIter=100, standardization=False).fit(lifted)
    margin = vector_to_array("rawPrediction")[1]
    calib_in = svm.transform(lifted).select("y", array_to_vector(F.array(margin)).alias("margin")).checkpoint()
    platt = LogisticRegression(featuresCol="margin", labelCol="y", regParam=0.0).fit(calib_in)
    scored = svm.transform(lift(prepared.test)).withColumn("margin", array_to_vector(F.array(margin)))
    calibrated = platt.setPredictionCol("calibrated").setProbabilityCol("platt").setRawPredictionCol("raw2").transform(scored)
    # Few buyers against a weak penalty leave every margin negative, so the calibrated class decides.
    return _predictions(calibrated.withColumn("prediction", F.col("calibrated")), vector_to_array("platt")[1])


def fit_predict(prepared: Prepared, name: str) -> DataFrame:
    """Fit candidate ``name`` on training rows and predict the test rows."""
    if name == "rbf_svm":
        return rbf_svm(prepared)
    if name == "neural_network":
        d = len(prepared.data.select("features").first()[0])
        est = MultilayerPerceptronClassifier(layers=[d, 100, 2], maxIter=200, seed=SEED,
                                             labelCol="y", featuresCol="features")
    else:
        est = candidates(1)[name] if name != "logistic_regression" else candidates(prepared.train.count())[name]
    model = est.fit(prepared.train)
    return _predictions(model.transform(prepared.test))


# Evaluation -----------------------------------------------------------------

METRIC_COLUMNS = ["row_label", "precision", "recall", "f1", "support", "tp", "fp", "fn", "tn"]


def classification_report(predictions: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, macro and weighted means, accuracy."""
    c = predictions.agg(
        F.count_if((F.col("y") == 1) & (F.col("prediction") == 1)).alias("tp1"),
        F.count_if((F.col("y") == 0) & (F.col("prediction") == 1)).alias("fp1"),
        F.count_if((F.col("y") == 1) & (F.col("prediction") == 0)).alias("fn1"),
        F.count_if((F.col("y") == 0) & (F.col("prediction") == 0)).alias("tn1"),
    )

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    tp1, fp1, fn1, tn1 = (F.col(x).cast("double") for x in ("tp1", "fp1", "fn1", "tn1"))
    p1, r1 = ratio(tp1, tp1 + fp1), ratio(tp1, tp1 + fn1)
    p0, r0 = ratio(tn1, tn1 + fn1), ratio(tn1, tn1 + fp1)
    s1, s0 = tp1 + fn1, tn1 + fp1
    n = s0 + s1
    none = F.lit(None).cast("double")

    def row(label, precision, recall, f, support, tp=none, fp=none, fn=none, tn=none):
        values = [F.lit(label), precision, recall, f, support, tp, fp, fn, tn]
        return F.struct(*[v.cast("string" if i == 0 else "double").alias(name)
                          for i, (v, name) in enumerate(zip(values, METRIC_COLUMNS))])

    rows = F.array(
        row("0", p0, r0, f1(p0, r0), s0, tn1, fn1, fp1, tp1),
        row("1", p1, r1, f1(p1, r1), s1, tp1, fp1, fn1, tn1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, n),
        row("weighted avg", ratio(p0 * s0 + p1 * s1, n), ratio(r0 * s0 + r1 * s1, n),
            ratio(f1(p0, r0) * s0 + f1(p1, r1) * s1, n), n),
        row("accuracy", none, none, ratio(tp1 + tn1, n), n),
    )
    out = c.select(F.inline(rows))
    return out.select("row_label", "precision", "recall", "f1", F.col("support").cast("bigint"),
                      *[F.col(x).cast("bigint") for x in ("tp", "fp", "fn", "tn")])


def compare_models(prepared: Prepared) -> DataFrame:
    """All eight candidates on one split, ranked by macro F1 (ties by name).

    Most passes of a solver are too short to keep all cores busy, so several
    candidates are fitted at once, those of most passes first.
    """
    names, rows = list(candidates(1))[::-1], None
    fit = inheritable_thread_target(prepared.data.sparkSession)(lambda name: fit_predict(prepared, name))
    with ThreadPool(FITS_AT_ONCE) as pool:
        predicted = pool.map(fit, names, chunksize=1)
    for name, predictions in zip(names, predicted):
        report = classification_report(predictions).groupBy().pivot(
            "row_label", ["accuracy", "macro avg", "weighted avg"]).agg(F.first("f1"))
        row = report.select(F.lit(name).alias("model"), F.col("accuracy"),
                            F.col("macro avg").alias("macro_f1"), F.col("weighted avg").alias("weighted_f1"))
        rows = row if rows is None else rows.unionByName(row)
    w = Window.orderBy(F.col("macro_f1").desc(), F.col("model"))
    return rows.withColumn("rank", F.row_number().over(w))


# Balancing ------------------------------------------------------------------

def nearest_minority(minority: DataFrame, k: int = 2, band: int = 256, seed: int = 100) -> DataFrame:
    """Exact k nearest other rows (Euclidean) of every row, without comparing all pairs.

    Ties in distance go to the smaller ``id``. At most ``band`` rows are ruled
    out at once. Input: id, features (array). Output: id, nbr_rank (1..k), nbr_id.
    """
    return nearest_rows(minority, k, tile=band, seed=seed)


def smote(prepared: Prepared, k: int = 2, seed: int = 100) -> DataFrame:
    """Training rows plus synthetic minority rows up to the majority's count.

    Synthetic row j takes minority row a = draw(j) mod m, one of its k
    nearest minority neighbours b and u in [0, 1), all from seeded hashes of
    j, and is a + u (b - a).
    """
    train = prepared.train.select(*LANDING_COLUMNS, "y", vector_to_array("features").alias("features"))
    counts = {r["y"]: r["n"] for r in train.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    minority_label = min(counts, key=lambda y: (counts[y], y))
    majority = max(counts.values())
    m = counts[minority_label]
    needed = majority - m
    originals = train.select(F.lit(False).alias("synthetic"), "y", "features")
    if needed <= 0 or m < 2:
        return originals
    minority = number_rows(train.filter(F.col("y") == minority_label),
                           [F.col(c) for c in LANDING_COLUMNS], "id").select("id", "features").checkpoint()
    nbrs = nearest_minority(minority, k=min(k, m - 1), seed=seed).checkpoint()
    spark = train.sparkSession
    jobs_ = spark.range(needed).select(
        F.col("id").alias("j"),
        (F.pmod(_draw(seed, F.col("id"), F.lit("row")), F.lit(m)) + 1).alias("id"),
        (F.pmod(_draw(seed, F.col("id"), F.lit("nbr")), F.lit(min(k, m - 1))) + 1).alias("nbr_rank"),
        (F.pmod(_draw(seed, F.col("id"), F.lit("gap")), F.lit(1 << 30)) / float(1 << 30)).alias("u"))
    base = minority.select("id", F.col("features").alias("a"))
    other = minority.select(F.col("id").alias("nbr_id"), F.col("features").alias("b"))
    synth = (jobs_.join(nbrs, ["id", "nbr_rank"]).join(base, "id").join(other, "nbr_id")
             .select(F.lit(True).alias("synthetic"), F.lit(minority_label).alias("y"),
                     F.zip_with("a", "b", lambda a, b: a + F.col("u") * (b - a)).alias("features")))
    return originals.unionByName(synth)


def feature_names(prepared: Prepared) -> list[str]:
    """Input names from the feature vector's own metadata (numeric, or column=value)."""
    meta = prepared.data.schema["features"].metadata["ml_attr"]["attrs"]
    attrs = sorted([a for group in meta.values() for a in group], key=lambda a: a["idx"])
    names = []
    for a in attrs:
        name = a["name"]
        if OHE in name:
            col, value = name.split(f"{OHE}_", 1)
            names.append(f"{col}={value}")
        else:
            names.append(name.replace(Z, ""))
    return names


def feature_importance(prepared: Prepared, top: int = 20) -> DataFrame:
    """The ``top`` importances of a 100-tree forest trained on balanced rows."""
    # Balancing at most doubles the rows. They are written once, as the forest reads them several times.
    balanced = spread(smote(prepared).select("y", "features"), 2 * prepared.train.count(), ["y", "features"]).select(
        "y", array_to_vector("features").alias("features")).checkpoint()
    # Depth is bounded: synthetic rows are all distinct, so unbounded trees grow one leaf per row
    # and 100 of them no longer fit in a driver's memory; the importance ranking is stable to depth.
    forest = RandomForestClassifier(numTrees=100, featureSubsetStrategy="sqrt", maxDepth=IMPORTANCE_DEPTH, cacheNodeIds=True,
                                    seed=SEED, labelCol="y", featuresCol="features").fit(balanced)
    names = feature_names(prepared)
    spark = balanced.sparkSession
    imp = spark.createDataFrame(
        [(n, float(v)) for n, v in zip(names, forest.featureImportances.toArray())], "feature string, raw double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return (imp.select("feature", F.round("raw", 3).alias("importance"))
            .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select(F.col("rank").cast("int"), "feature", "importance"))


# Storing and scoring --------------------------------------------------------

def fit_scoring_model(prepared: Prepared) -> PipelineModel:
    """Feature preparation plus the gradient-boosted model as one pipeline."""
    gbt = candidates(1)["gradient_boosting"].fit(prepared.train)
    return PipelineModel(stages=[*prepared.features.stages, gbt])


def request_sessions(requests: DataFrame) -> DataFrame:
    """Prediction requests as typed session columns; ``valid`` is false for non-objects."""
    inputs = [c for c in SESSIONS.names if c != LABEL]
    fields = F.from_json("payload", "map<string,string>")
    parsed = requests.select("request_id", fields.alias("_f"))
    text = parsed.select("request_id", F.col("_f").isNotNull().alias("valid"),
                         *[F.col("_f")[f"input_{c}"].alias(c) for c in inputs])
    return text.select("request_id", "valid", *[typed_value(SESSIONS, c).alias(c) for c in inputs])


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Label text and purchase probability per request (NULL for non-objects)."""
    scored = model.transform(request_sessions(requests))
    return scored.select(
        "request_id",
        F.when(F.col("valid"), F.when(F.col("prediction") == 1, "TRUE").otherwise("FALSE")).alias("output"),
        F.when(F.col("valid"), vector_to_array("probability")[1]).alias("probability"))
