-- current_accounts: DuckDB over the contest tables registered as views under their names.
WITH ranked_accounts AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY updated_at DESC, username DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM accounts
),
current_accounts AS (
  SELECT user_id, username, created_at, updated_at FROM ranked_accounts WHERE rn = 1
)
SELECT user_id, username, created_at, updated_at FROM current_accounts
