"""Reference SQL (DuckDB dialect) for exploding REST response bodies."""

from __future__ import annotations

_KEY = """CASE endpoint WHEN '/products/' THEN 'product_id' WHEN '/sellers/' THEN 'seller_id'
                   WHEN '/users/' THEN 'user_name' WHEN '/feedback/' THEN 'feedback_id' ELSE 'order_id' END"""

BODY_SUMMARY_SQL = f"""
WITH arrays AS (
  SELECT response_id, endpoint, CAST(body AS JSON) AS arr FROM api_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), elems AS (
  SELECT response_id, endpoint, unnest(json_extract(arr, '$[*]')) AS rec,
         generate_subscripts(json_extract(arr, '$[*]'), 1) AS position
  FROM arrays
)
SELECT response_id, endpoint, CAST(position AS INTEGER) AS position,
       json_extract_string(rec, '$."' || {_KEY} || '"') AS key_text,
       CAST(len(list_filter(json_keys(rec), lambda k: json_type(rec, '$."' || k || '"') <> 'NULL')) AS INTEGER) AS field_count
FROM elems WHERE json_type(rec) = 'OBJECT'"""
