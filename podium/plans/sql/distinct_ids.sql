-- distinct_ids: DuckDB over the contest tables registered as views under their names.
WITH banned AS (
  SELECT DISTINCT regexp_replace(userid, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS user_id
  FROM banned_ids
  WHERE regexp_replace(userid, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> ''
)
SELECT user_id FROM banned
