-- require_columns: DuckDB over the contest tables registered as views under their names.
SELECT user_id, created_at, name, payload FROM game_events
