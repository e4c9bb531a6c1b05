-- normalize_keys: DuckDB over the contest tables registered as views under their names.
SELECT entry_id, regexp_replace(userid, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS user_id FROM banned_ids
