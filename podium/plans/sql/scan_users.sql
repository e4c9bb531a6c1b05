-- scan_users: DuckDB over the contest tables registered as views under their names.
SELECT user_id, username, created_at FROM accounts
