-- filter_event_types: DuckDB over the contest tables registered as views under their names.
SELECT event_id, user_id, created_at, name, payload, received_at FROM game_events WHERE name IN ('ClaimQuestAction', 'UnlockQuestAction', 'SpendLootAction')
