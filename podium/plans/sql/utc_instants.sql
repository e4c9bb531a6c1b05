-- utc_instants: DuckDB over the contest tables registered as views under their names.
SELECT user_id, timezone('UTC', created_at) AS created_utc FROM accounts
