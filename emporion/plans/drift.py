"""How far the values that a model is asked about have moved from those it learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporion.functions.parse import strip_outer
from emporion.operators.numbering import running_totals
from emporion.plans.intent import finite
from emporion.plans.sessions import CATEGORICAL, RETAINED


def _counted(sessions: DataFrame, requests: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Sessions and requests per feature and value; missing values are left out."""
    def side(df: DataFrame, asked: int) -> DataFrame:
        long = df.select(*[v.alias(c) for c, v in values.items()]).unpivot([], list(values), "feature", "value")
        return long.where(F.col("value").isNotNull()).withColumn("asked", F.lit(asked))

    return side(sessions, 0).unionByName(side(requests, 1)).groupBy("feature", "value").agg(
        F.count_if(F.col("asked") == 0).alias("learned"), F.count_if(F.col("asked") == 1).alias("asked")).checkpoint()


def feature_drift(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per model input: values on both sides, their distance, and requests with a category no session has.

    The distance of a measure is the largest gap between both cumulative
    distributions; that of a category is half the summed difference of its shares.
    It is NULL where a side has no values. NaN, infinities and empty texts are
    missing. Requires a checkpoint directory.
    """
    numbers = _counted(sessions, requests, {c: F.expr(finite(c)) for c in RETAINED})
    names = _counted(sessions, requests, {
        c: F.nullif(F.lower(strip_outer(F.col(c).cast("string"))), F.lit("")) for c in CATEGORICAL})

    def totals(counts: DataFrame) -> DataFrame:
        return counts.groupBy("feature").agg(
            F.sum("learned").alias("sessions"), F.sum("asked").alias("requests"),
            F.sum(F.when(F.col("learned") == 0, F.col("asked")).otherwise(0)).alias("unseen"))

    def gap(learned: str, asked: str):
        return F.abs(F.try_divide(learned, "sessions") - F.try_divide(asked, "requests"))

    # Totals hold one row per feature.
    of_numbers, of_names = totals(numbers).withColumn("unseen", F.lit(None).cast("bigint")), totals(names)
    upto = running_totals(numbers, "feature", "value", {"learned_upto": "learned", "asked_upto": "asked"})
    distance = (
        upto.join(F.broadcast(of_numbers), "feature").groupBy("feature").agg(F.max(gap("learned_upto", "asked_upto")).alias("drift"))
        .unionByName(names.join(F.broadcast(of_names), "feature").groupBy("feature").agg((F.sum(gap("learned", "asked")) / 2).alias("drift"))))
    features = sessions.sparkSession.createDataFrame([(c, c in CATEGORICAL) for c in RETAINED + CATEGORICAL], "feature string, named boolean")
    return features.join(of_numbers.unionByName(of_names), "feature", "left").join(distance, "feature", "left").select(
        "feature", F.coalesce("sessions", F.lit(0)).alias("sessions"), F.coalesce("requests", F.lit(0)).alias("requests"),
        F.when(F.col("drift") > 1, 1.0).otherwise(F.col("drift")).alias("drift"), F.when(F.col("named"), F.coalesce("unseen", F.lit(0))).alias("unseen"))
