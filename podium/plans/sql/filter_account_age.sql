-- filter_account_age: DuckDB over the contest tables registered as views under their names.
SELECT user_id, username, created_at, updated_at FROM accounts WHERE created_at < TIMESTAMP '2025-09-13 00:00:00'
