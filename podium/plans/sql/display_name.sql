-- display_name: DuckDB over the contest tables registered as views under their names.
SELECT user_id,
       CASE WHEN username IS NULL OR username IN ('', 'Hidden Hero') THEN user_id ELSE username END AS display_name
FROM accounts
