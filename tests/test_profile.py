from emporion.plans import profile


def test_quartile_fences_and_outliers(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "Administrative int")
    fences = profile._quartile_fences(df, ["Administrative"]).first()
    assert (fences.q1, fences.q3) == (1.75, 4.75)
    long = profile._long(df, ["Administrative"])
    low, high = fences.q1 - 1.5 * fences.iqr, fences.q3 + 1.5 * fences.iqr
    assert [r.value for r in long.collect() if r.value < low or r.value > high] == [10.0]


def test_correlation_is_null_for_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 6.1)], "a double, b double, c double")
    got = {(r.x, r.y): r.corr for r in profile.correlation(df, ["a", "b", "c"]).collect()}
    assert got[("b", "b")] is None and got[("a", "b")] is None
    assert got[("a", "a")] == 1.0 and got[("a", "c")] == got[("c", "a")] == 1.0


def test_approximate_quartiles_are_values_within_rank_bound(spark):
    from emporion.plans.sessions import NUMERIC

    # Made-up measures: 0..1999 shuffled in one column, the others empty.
    n = 2000
    values = [(i * 7919) % n for i in range(n)]
    schema = ", ".join(f"`{c}` double" for c in NUMERIC)
    rows = [tuple(float(v) if c == "ProductRelated_Duration" else None for c in NUMERIC) for v in values]
    out = profile.approx_quartiles(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.column_name for r in out) == sorted(NUMERIC)
    assert all(r["count"] == 0 and r.q50 is None for r in out if r.column_name != "ProductRelated_Duration")
    row = next(r for r in out if r.column_name == "ProductRelated_Duration")
    assert row["count"] == n
    ordered = sorted(values)
    for p, q in zip((0.25, 0.5, 0.75), (row.q25, row.q50, row.q75)):
        assert q in ordered
        assert abs(ordered.index(q) - p * n) <= 0.01 * n


def test_columns_without_values_keep_their_row(spark):
    from emporion.plans.sessions import RETAINED

    schema = ", ".join(f"`{c}` double" for c in RETAINED)
    # Made-up measures: only the first column has values.
    df = spark.createDataFrame([(v, *[None] * (len(RETAINED) - 1)) for v in (1.0, 2.0, 3.0, 100.0)], schema)
    box = {r.column_name: r for r in profile.box(df).collect()}
    assert sorted(box) == sorted(RETAINED)
    assert box[RETAINED[0]].median == 2.5 and box[RETAINED[1]].median is None and box[RETAINED[1]].whisker_low is None
    assert {r.column_name: r.outliers for r in profile.outliers(df).collect()} == {c: int(c == RETAINED[0]) for c in RETAINED}


def test_density_curves_equal_the_direct_sum_of_kernels(spark):
    import numpy as np

    from emporion.plans.sessions import NUMERIC

    # Made-up sessions: a long-tailed measure, a constant one, and labels with odd spelling.
    rng = np.random.default_rng(5)
    values = np.append(rng.lognormal(size=499).round(3), 900.0)
    labels = [[" TRUE", "false", None, "maybe"][i % 4] for i in range(500)]
    schema = ", ".join(f"`{c}` double" for c in NUMERIC) + ", Revenue string"
    rows = [(float(v), 3.0, float("nan"), *[None] * (len(NUMERIC) - 3), r) for v, r in zip(values, labels)]
    got = {}
    for r in profile.density(spark.createDataFrame(rows, schema)).collect():
        got.setdefault((r.column_name, r.revenue), {})[r.point] = r
    assert set(got) == {(c, g) for c in NUMERIC[:2] for g in ("all", "true", "false")}
    assert all(r.bandwidth is None and r.density is None and r.x == 3.0 for r in got[NUMERIC[1], "all"].values())
    x = np.linspace(values.min(), values.max(), 100)
    for group, held in (("all", values), ("true", values[0::4]), ("false", values[1::4])):
        h = held.std(ddof=1) * len(held) ** -0.2
        exact = np.exp(-(((x[:, None] - held) / h) ** 2) / 2).mean(axis=1) / (h * np.sqrt(2 * np.pi))
        curve = [got[NUMERIC[0], group][i] for i in range(100)]
        assert np.allclose([r.x for r in curve], x) and curve[0]["count"] == len(held)
        assert np.abs(np.array([r.density for r in curve]) - exact).max() <= 0.001 * exact.max()
