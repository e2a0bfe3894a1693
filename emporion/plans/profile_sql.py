"""Reference SQL (DuckDB dialect) for the session profiles.

Each statement works on the distinct sessions of ``sessions_sql`` and states
the profile per column with plain aggregates (``quantile_cont`` is the same
linear interpolation between order statistics).
"""

from __future__ import annotations

from itertools import combinations

from emporion.plans.sessions import CATEGORICAL, NUMERIC, RETAINED, SESSION_COLUMNS
from emporion.plans.sessions_sql import DISTINCT_SESSIONS_CTE
from emporion.specs import SESSIONS, SPARK_TYPES

TEXT_COLUMNS = [c for c, k in SESSIONS.columns if k == "text"]
NUMBER_COLUMNS = [c for c, k in SESSIONS.columns if k in ("int", "double")]


def _q(c: str) -> str:
    return f'"{c}"'


def _with(body: str) -> str:
    return f"WITH {DISTINCT_SESSIONS_CTE}\n{body}"


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


OVERVIEW_SQL = _with(_union(
    f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, '{SPARK_TYPES[SESSIONS.kind(c)].simpleString()}' AS data_type, "
    f"count({_q(c)}) AS non_null, count(*) AS rows FROM distinct_sessions"
    for i, c in enumerate(SESSION_COLUMNS)))

NULLS_SQL = _with(_union(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL"
    + (f" OR isnan({_q(c)})" if SESSIONS.kind(c) == "double" else "") + ") AS nulls FROM distinct_sessions"
    for c in SESSION_COLUMNS))


def _numeric_describe(c: str) -> str:
    x = f"CAST({_q(c)} AS DOUBLE)"
    return (f"SELECT '{c}' AS column_name, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS std, "
            f"min({x}) AS min, quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
            f"quantile_cont({x}, 0.75) AS q75, max({x}) AS max, CAST(NULL AS BIGINT) AS unique, "
            f"CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq FROM distinct_sessions")


def _text_describe(c: str) -> str:
    top = (f"(SELECT {_q(c)} FROM distinct_sessions WHERE {_q(c)} IS NOT NULL GROUP BY 1 "
           f"ORDER BY count(*) DESC, 1 LIMIT 1)")
    freq = (f"(SELECT count(*) FROM distinct_sessions WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)} "
            f"ORDER BY count(*) DESC LIMIT 1)")
    return (f"SELECT '{c}', count({_q(c)}), NULL, NULL, NULL, NULL, NULL, NULL, NULL, "
            f"count(DISTINCT {_q(c)}), {top}, {freq} FROM distinct_sessions")


DESCRIBE_SQL = _with(_union([_numeric_describe(c) for c in NUMBER_COLUMNS] + [_text_describe(c) for c in TEXT_COLUMNS]))

CLASS_BALANCE_SQL = _with("""SELECT "Revenue" AS revenue, count(*) AS sessions,
       count(*) / sum(count(*)) OVER () AS share
FROM distinct_sessions GROUP BY 1""")

VALUE_COUNTS_SQL = _with(_union(
    f"SELECT '{c}' AS column_name, CAST({_q(c)} AS VARCHAR) AS value, count(*) AS count, "
    f"count(*) / (SELECT count(*) FROM distinct_sessions) AS share FROM distinct_sessions GROUP BY 2"
    for c in CATEGORICAL))

BY_CLASS_SQL = _with(_union(
    f"SELECT '{c}' AS column_name, \"Revenue\" AS revenue, count({_q(c)}) AS count, avg(CAST({_q(c)} AS DOUBLE)) AS mean, "
    f"min(CAST({_q(c)} AS DOUBLE)) AS min, quantile_cont(CAST({_q(c)} AS DOUBLE), 0.25) AS q25, "
    f"quantile_cont(CAST({_q(c)} AS DOUBLE), 0.5) AS q50, quantile_cont(CAST({_q(c)} AS DOUBLE), 0.75) AS q75, "
    f"max(CAST({_q(c)} AS DOUBLE)) AS max FROM distinct_sessions GROUP BY 2"
    for c in NUMERIC))


def _bin_sql(c: str) -> str:
    x = f"CAST({_q(c)} AS DOUBLE)"
    lo, hi = f"(SELECT min({x}) FROM distinct_sessions)", f"(SELECT max({x}) FROM distinct_sessions)"
    return (f"(CASE WHEN {x} IS NULL THEN NULL WHEN {hi} = {lo} THEN 1 "
            f"ELSE least(CAST(floor(({x} - {lo}) / (({hi} - {lo}) / 10.0)) AS INTEGER) + 1, 10) END)")


def _histogram(c: str) -> str:
    x = f"CAST({_q(c)} AS DOUBLE)"
    return f"""SELECT '{c}' AS column_name, b AS bin,
       mn + (b - 1) * ((mx - mn) / 10.0) AS lo, CASE WHEN b = 10 THEN mx ELSE mn + b * ((mx - mn) / 10.0) END AS hi,
       (SELECT count(*) FROM distinct_sessions WHERE {_bin_sql(c)} = b) AS count
FROM (SELECT min({x}) AS mn, max({x}) AS mx FROM distinct_sessions) s, range(1, 11) r(b)
WHERE mn IS NOT NULL"""


HISTOGRAM_SQL = _with(_union(_histogram(c) for c in NUMERIC))

PAIRS_SQL = _with(_union(
    f"SELECT '{x}' AS x, '{y}' AS y, {_bin_sql(x)} AS bin_x, {_bin_sql(y)} AS bin_y, count(*) AS count "
    f"FROM distinct_sessions WHERE {_q(x)} IS NOT NULL AND {_q(y)} IS NOT NULL GROUP BY 3, 4"
    for x, y in combinations(NUMERIC, 2)))


def _corr(x: str, y: str) -> str:
    both = f"{_q(x)} IS NOT NULL AND {_q(y)} IS NOT NULL"
    xv, yv = f"CAST({_q(x)} AS DOUBLE)", f"CAST({_q(y)} AS DOUBLE)"
    return (f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND var_pop({xv}) FILTER (WHERE {both}) > 0 AND var_pop({yv}) FILTER (WHERE {both}) > 0 "
            f"THEN round(corr({xv}, {yv}) FILTER (WHERE {both}), 3) END AS corr FROM distinct_sessions")


CORRELATION_SQL = _with(_union(_corr(x, y) for x in NUMERIC for y in NUMERIC))
DROP_COLLINEAR_SQL = _with(_union(_corr(x, y) for x in RETAINED for y in RETAINED))


def _fences(c: str) -> str:
    x = f"CAST({_q(c)} AS DOUBLE)"
    return (f"SELECT '{c}' AS column_name, quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.5) AS median, "
            f"quantile_cont({x}, 0.75) AS q3 FROM distinct_sessions WHERE {_q(c)} IS NOT NULL")


def _box(c: str) -> str:
    x = f"CAST({_q(c)} AS DOUBLE)"
    return f"""SELECT f.column_name, q1, median, q3, q3 - q1 AS iqr,
       (SELECT min({x}) FROM distinct_sessions WHERE {x} >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       (SELECT max({x}) FROM distinct_sessions WHERE {x} <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM ({_fences(c)}) f"""


BOX_SQL = _with(_union(_box(c) for c in RETAINED))


def _outliers(c: str) -> str:
    x = f"CAST({_q(c)} AS DOUBLE)"
    return f"""SELECT f.column_name,
       (SELECT count(*) FROM distinct_sessions WHERE {x} < q1 - 1.5 * (q3 - q1) OR {x} > q3 + 1.5 * (q3 - q1)) AS outliers,
       (SELECT count(*) FROM distinct_sessions WHERE {x} < q1 - 1.5 * (q3 - q1) OR {x} > q3 + 1.5 * (q3 - q1)) * 100.0
         / (SELECT count(*) FROM distinct_sessions) AS percent
FROM ({_fences(c)}) f"""


OUTLIERS_SQL = _with(_union(_outliers(c) for c in RETAINED))

# Row counts of the nine tables the session profile report writes.
SESSION_PROFILE_REPORT_SQL = _union(
    f"SELECT '{name}' AS name, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"
    for name, sql in [("profile_overview", OVERVIEW_SQL), ("profile_nulls", NULLS_SQL),
                      ("profile_describe", DESCRIBE_SQL), ("profile_class_balance", CLASS_BALANCE_SQL),
                      ("profile_value_counts", VALUE_COUNTS_SQL), ("profile_correlation", CORRELATION_SQL),
                      ("drop_collinear", DROP_COLLINEAR_SQL), ("profile_box", BOX_SQL),
                      ("profile_outliers", OUTLIERS_SQL)])
