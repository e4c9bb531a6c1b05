-- source_last_modified: DuckDB over the contest tables registered as views under their names.
WITH t AS (
  SELECT max(modified_at) FILTER (WHERE path = 'standings/result1_data.csv') AS p,
         max(modified_at) FILTER (WHERE path = 'standings/result_data.csv') AS f
  FROM upload_files
)
SELECT CASE WHEN p IS NOT NULL THEN 'standings/result1_data.csv'
            WHEN f IS NOT NULL THEN 'standings/result_data.csv' END AS source,
       COALESCE(p, f, TIMESTAMPTZ '2025-10-05 00:00:00+00') AS updated_at
FROM t
