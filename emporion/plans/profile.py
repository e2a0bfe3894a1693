"""Profiles of the visitor sessions: the tables behind the exploratory charts.

All profiles run over distinct sessions (one row per distinct normalised
session, earliest copy kept); landing and hash columns are never profiled.
Wide per-column statistics are computed in one aggregate where possible, or
after unpivoting to (column_name, value) so one grouped aggregate covers
every column. Quantiles are exact (linear interpolation between order
statistics) and computed by distributed ranking, never by collecting a
column's values in one task; ``approx_quartiles`` is the cheaper sketch.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporion.functions.parse import strip_outer
from emporion.operators.quantiles import exact_quantiles
from emporion.plans.sessions import CATEGORICAL, LABEL, NUMERIC, RETAINED, SESSION_COLUMNS
from emporion.specs import DOUBLE, INT, SESSIONS, SPARK_TYPES, TEXT

TEXT_COLUMNS = [c for c, k in SESSIONS.columns if k == TEXT]
NUMBER_COLUMNS = [c for c, k in SESSIONS.columns if k in (INT, DOUBLE)]
QUARTILES = [0.25, 0.5, 0.75]


def _long(df: DataFrame, columns: list[str], ids: list[str] | None = None) -> DataFrame:
    """(ids..., column_name, value) with numeric values as doubles."""
    cast = df.select(*(ids or []), *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(ids or [], columns, "column_name", "value")


def _ordinal(columns: list[str]):
    expr = F.lit(None).cast("int")
    for i, c in enumerate(columns):
        expr = F.when(F.col("column_name") == c, i + 1).otherwise(expr)
    return expr


def overview(sessions: DataFrame) -> DataFrame:
    """Per column: position, Spark type, non-null count, and the session count."""
    stats = sessions.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in SESSION_COLUMNS])
    types = {c: SPARK_TYPES[SESSIONS.kind(c)].simpleString() for c in SESSION_COLUMNS}
    long = stats.unpivot(["_rows"], SESSION_COLUMNS, "column_name", "non_null")
    data_type = F.lit(None).cast("string")
    for c, t in types.items():
        data_type = F.when(F.col("column_name") == c, t).otherwise(data_type)
    return long.select("column_name", _ordinal(SESSION_COLUMNS).alias("ordinal"), data_type.alias("data_type"),
                       "non_null", F.col("_rows").alias("rows"))


def nulls(sessions: DataFrame) -> DataFrame:
    """NULL (or NaN) count per column."""
    def missing(c):
        kind = SESSIONS.kind(c)
        cond = F.col(c).isNull() | F.isnan(c) if kind == DOUBLE else F.col(c).isNull()
        return F.count_if(cond).alias(c)
    stats = sessions.agg(*[missing(c) for c in SESSION_COLUMNS])
    return stats.unpivot([], SESSION_COLUMNS, "column_name", "nulls")


def describe(sessions: DataFrame) -> DataFrame:
    """Numeric moments and quartiles, or text cardinality and the most frequent value."""
    long = _long(sessions, NUMBER_COLUMNS)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    num = moments.join(exact_quantiles(long, ["column_name"], QUARTILES, ["q25", "q50", "q75"]), "column_name", "left")
    num = num.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max",
                     F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
                     F.lit(None).cast("bigint").alias("freq"))
    counts = (sessions.select(*TEXT_COLUMNS).unpivot([], TEXT_COLUMNS, "column_name", "value")
              .groupBy("column_name", "value").agg(F.count("value").alias("n")))
    text = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count("value").alias("unique"),
        F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))).alias("_top"))
    text = text.select("column_name", F.col("count").cast("bigint"),
                       *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
                       F.col("unique").cast("bigint"), F.col("_top.value").alias("top"),
                       (-F.col("_top.neg")).cast("bigint").alias("freq"))
    return num.unionByName(text)


def class_balance(sessions: DataFrame) -> DataFrame:
    """Sessions and share per exact ``Revenue`` text."""
    per = sessions.groupBy(F.col(LABEL).alias("revenue")).agg(F.count(F.lit(1)).alias("sessions"))
    # A window over the few aggregated rows gives the total without a join.
    return per.select("revenue", "sessions", (F.col("sessions") / F.sum("sessions").over(Window.partitionBy())).alias("share"))


def value_counts(sessions: DataFrame) -> DataFrame:
    """Count and share of every value of every categorical column (codes as text)."""
    text = sessions.select(*[F.col(c).cast("string").alias(c) for c in CATEGORICAL])
    per = (text.unpivot([], CATEGORICAL, "column_name", "value")
           .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    # Every column's counts sum to the session count.
    total = F.sum("count").over(Window.partitionBy("column_name"))
    return per.select("column_name", "value", "count", (F.col("count") / total).alias("share"))


def by_class(sessions: DataFrame) -> DataFrame:
    """Distribution of every numeric measure within each ``Revenue`` text, also where no session has a value."""
    long = _long(sessions.withColumnRenamed(LABEL, "revenue"), NUMERIC, ["revenue"])
    agg = long.groupBy("column_name", "revenue").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = exact_quantiles(long, ["column_name", "revenue"], QUARTILES, ["q25", "q50", "q75"])
    return agg.join(q, [agg["column_name"] == q["column_name"], agg["revenue"].eqNullSafe(q["revenue"])], "left").select(
        agg["column_name"], agg["revenue"], "count", "mean", "min", "q25", "q50", "q75", "max")


def _ranges(sessions: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Min and max of each column: 2 numbers per column reach the driver."""
    row = sessions.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in columns],
                       *[F.max(F.col(c).cast("double")).alias(f"{c}__max") for c in columns]).first()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in columns}


def _bin(c: str, lo: float | None, hi: float | None):
    """Ten equal-width bins over [lo, hi], last bin closed, constant column in bin 1."""
    x = F.col(c).cast("double")
    if lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(1))
    width = (hi - lo) / 10.0
    return F.when(x.isNotNull(), F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(10)).cast("int"))


def histogram(sessions: DataFrame) -> DataFrame:
    """Ten-bin histogram rows (including empty bins) of every numeric measure."""
    ranges = _ranges(sessions, NUMERIC)
    binned = sessions.select(*[_bin(c, *ranges[c]).alias(c) for c in NUMERIC])
    counts = (binned.unpivot([], NUMERIC, "column_name", "bin").filter(F.col("bin").isNotNull())
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    spark = sessions.sparkSession
    edges = []
    for c, (lo, hi) in ranges.items():
        if lo is None:
            continue
        width = (hi - lo) / 10.0
        for b in range(1, 11):
            edges.append((c, b, lo + (b - 1) * width, hi if b == 10 else lo + b * width))
    grid = spark.createDataFrame(edges, "column_name string, bin int, lo double, hi double")
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).alias("count")))


CURVE_POINTS = 100
BINS_PER_BANDWIDTH = 128  # a bin's values then count as their mean with a relative error of (u² + 1) / 130,000, u bandwidths away


def density(sessions: DataFrame) -> DataFrame:
    """Gaussian density curves of every numeric measure, over all sessions and per purchase label.

    Each curve has 100 points from the measure's smallest to its largest value.
    Its bandwidth is the sample deviation times n^(-1/5); with fewer than two
    different values, bandwidth and density are NULL. Values are first counted in
    bins far narrower than the bandwidth, so work at the points does not grow with
    the number of sessions. NaN and infinities count as missing.
    """
    label = F.lower(strip_outer(F.col(LABEL)))
    groups = F.when(label.isin("true", "false"), F.array(F.lit("all"), label)).otherwise(F.array(F.lit("all")))
    values = (_long(sessions.withColumn("groups", groups), NUMERIC, ["groups"])
              .where(F.abs("value") < float("inf")).select("column_name", F.explode("groups").alias("revenue"), "value"))
    found = {(r.column_name, r.revenue): r for r in values.groupBy("column_name", "revenue").agg(
        F.count("value").alias("n"), F.stddev_samp("value").alias("sd"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    curves = []  # at most three for each measure
    for c in [c for c in NUMERIC if (c, "all") in found]:
        span = found[c, "all"]
        for group in ("all", "true", "false"):
            own = found.get((c, group))
            width = own.sd * own.n ** -0.2 if own and own.lo < own.hi else None
            curves.append((c, group, span.lo, span.hi, own.n if own else 0, width))
    curves = F.broadcast(sessions.sparkSession.createDataFrame(
        curves, "column_name string, revenue string, lo double, hi double, count bigint, bandwidth double"))
    place = F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / (CURVE_POINTS - 1)
    points = curves.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(CURVE_POINTS - 1)))).withColumn("x", place)
    bins = (values.join(curves.where("bandwidth IS NOT NULL"), ["column_name", "revenue"])
            .groupBy("column_name", "revenue", F.floor((F.col("value") - F.col("lo")) / F.col("bandwidth") * BINS_PER_BANDWIDTH).alias("bin"))
            .agg(F.count("value").alias("held"), F.avg("value").alias("centre")))
    away = (F.col("x") - F.col("centre")) / F.col("bandwidth")
    heights = (bins.join(F.broadcast(points), ["column_name", "revenue"]).groupBy("column_name", "revenue", "point")
               .agg(F.sum(F.col("held") * F.exp(-away * away / 2)).alias("height")))
    return points.join(heights, ["column_name", "revenue", "point"], "left").select(
        "column_name", "revenue", "point", "x", "count", "bandwidth",
        (F.col("height") / (F.col("count") * F.col("bandwidth") * math.sqrt(2 * math.pi))).alias("density"))


def pairs(sessions: DataFrame) -> DataFrame:
    """Joint 10x10 bin counts of every pair of numeric measures (non-empty cells)."""
    ranges = _ranges(sessions, NUMERIC)
    binned = sessions.select(*[_bin(c, *ranges[c]).alias(c) for c in NUMERIC])
    cells = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).alias("bin_x"), F.col(y).alias("bin_y"))
                      for x, y in combinations(NUMERIC, 2)])
    return (binned.select(F.inline(cells)).filter(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
            .groupBy("x", "y", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("count")))


def correlation(sessions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson matrix over pairwise non-null rows, rounded half up to 3 places.

    NULL on fewer than 2 rows or a zero variance. Each row is expanded into
    one (x, y) entry per column pair where both values exist, and one grouped
    aggregate computes the co-moments with Spark's numerically stable merging
    (combined map-side, so the shuffle carries one partial row per pair).
    """
    cols = columns or NUMERIC
    pairs_ = [(x, y) for i, x in enumerate(cols) for y in cols[i:]]
    entries = F.array(*[
        F.when(F.col(x).isNotNull() & F.col(y).isNotNull(),
               F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                        F.col(x).cast("double").alias("xv"), F.col(y).cast("double").alias("yv")))
        for x, y in pairs_])
    present = (sessions.select(F.explode(entries).alias("e")).filter(F.col("e").isNotNull())
               .select("e.*"))
    stats = present.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("xv", "yv").alias("c"),
        F.var_pop("xv").alias("vx"), F.var_pop("yv").alias("vy"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.when(ok, F.round(F.col("c") / F.sqrt(F.col("vx") * F.col("vy")), 3))
    upper = stats.select("x", "y", r.alias("corr"))
    lower = upper.filter(F.col("x") != F.col("y")).select(F.col("y").alias("x"), F.col("x").alias("y"), "corr")
    grid = sessions.sparkSession.createDataFrame([(x, y) for x in cols for y in cols], "x string, y string")
    # Pairs with no complete row still get a (NULL) entry.
    return grid.join(upper.unionByName(lower), ["x", "y"], "left")


def drop_collinear(sessions: DataFrame) -> DataFrame:
    """The correlation matrix without the hand-picked ProductRelated and ExitRates."""
    return correlation(sessions.drop("ProductRelated", "ExitRates"), RETAINED)


def _quartile_fences(sessions: DataFrame, columns: list[str]) -> DataFrame:
    q = exact_quantiles(_long(sessions, columns), ["column_name"], QUARTILES, ["q1", "median", "q3"])
    # Columns without any value still get a (NULL) entry.
    every = sessions.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(q, "column_name", "left").withColumn("iqr", F.col("q3") - F.col("q1"))


def box(sessions: DataFrame) -> DataFrame:
    """Quartiles and 1.5 IQR whiskers of the eight retained measures."""
    fences = _quartile_fences(sessions, RETAINED)
    long = _long(sessions, RETAINED)
    low, high = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    whiskers = long.join(F.broadcast(fences), "column_name").groupBy("column_name").agg(
        F.min(F.when(F.col("value") >= low, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= high, F.col("value"))).alias("whisker_high"))
    return fences.join(whiskers, "column_name").select(
        "column_name", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high")


def outliers(sessions: DataFrame) -> DataFrame:
    """Sessions strictly outside the 1.5 IQR fences, and their percent of all sessions."""
    fences = _quartile_fences(sessions, RETAINED)
    long = _long(sessions, RETAINED)
    outside = (F.col("value") < F.col("q1") - 1.5 * F.col("iqr")) | (F.col("value") > F.col("q3") + 1.5 * F.col("iqr"))
    counts = long.join(F.broadcast(fences), "column_name").groupBy("column_name").agg(
        F.count_if(outside).alias("outliers"))
    total = sessions.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    return counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        "column_name", "outliers", (F.col("outliers") * 100.0 / F.col("_total")).alias("percent"))


def approx_quartiles(sessions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles (rank error within 1/accuracy of n) with exact counts."""
    long = _long(sessions, NUMERIC)
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.percentile_approx("value", QUARTILES, accuracy).alias("_q"))
    return agg.select("column_name", "count", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])


def column_roles(sessions: DataFrame) -> DataFrame:
    """Modelling role of each session column present in the table."""
    roles = {**{c: "numeric" for c in NUMERIC}, **{c: "categorical" for c in CATEGORICAL}, LABEL: "label"}
    rows = [(c, roles[c]) for c in sessions.columns if c in roles]
    return sessions.sparkSession.createDataFrame(rows, "column_name string, role string")


# The profile tables of the full session report, in report order.
REPORT = {
    "profile_overview": overview,
    "profile_nulls": nulls,
    "profile_describe": describe,
    "profile_class_balance": class_balance,
    "profile_value_counts": value_counts,
    "profile_correlation": correlation,
    "drop_collinear": drop_collinear,
    "profile_box": box,
    "profile_outliers": outliers,
}
