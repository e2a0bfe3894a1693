"""Reference SQL (DuckDB dialect) building blocks for visitor sessions.

Session identity is stated here by comparing the 18 normalised typed values
directly (NULL, '', 0 and 0.0 as one value; text stripped and lower-cased),
independently of how the Spark side renders them into a fingerprint.
"""

from __future__ import annotations

from emporion.plans.warehouse_sql import double_sql, int_sql, strip_sql
from emporion.specs import SESSIONS

LANDING = "file_name, line_no, landed_at"


def typed_session_sql(column: str) -> str:
    kind = SESSIONS.kind(column)
    q = f'"{column}"'
    if kind == "int":
        return int_sql(q)
    if kind == "double":
        return double_sql(q)
    return q


def normalized_session_sql(column: str) -> str:
    kind = SESSIONS.kind(column)
    v = typed_session_sql(column)
    if kind == "text":
        return f"lower({strip_sql(f'coalesce({v}, {chr(39)}{chr(39)})')})"
    return f"(CASE WHEN {v} IS NULL OR {v} = 0 THEN NULL ELSE {v} END)"


NORMALIZED = [f"n{i}" for i in range(len(SESSIONS.names))]

# Session rows typed, with the normalised identity columns n0..n17.
TYPED_SESSIONS_CTE = "typed_sessions AS (\n  SELECT " + LANDING + ", " + ", ".join(
    [f'{typed_session_sql(c)} AS "{c}"' for c in SESSIONS.names]
    + [f"{normalized_session_sql(c)} AS n{i}" for i, c in enumerate(SESSIONS.names)]
) + "\n  FROM web_sessions\n)"

# One row per distinct session: the earliest copy by landed_at, then line.
DISTINCT_SESSIONS_CTE = TYPED_SESSIONS_CTE + """,
distinct_sessions AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY """ + ", ".join(NORMALIZED) + """
                                 ORDER BY landed_at, line_no, file_name) AS rk
    FROM typed_sessions
  ) WHERE rk = 1
)"""

SESSION_LABELS_SQL = f"""SELECT {LANDING}, "Revenue" AS revenue,
       CASE lower({strip_sql('"Revenue"')}) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS y
FROM web_sessions"""
