-- filter_time_window: DuckDB over the contest tables registered as views under their names.
SELECT event_id, user_id, created_at, name, payload, received_at FROM game_events WHERE created_at >= TIMESTAMPTZ '2025-09-23 16:00:00+00' AND created_at < TIMESTAMPTZ '2025-09-29 16:00:00+00'
