-- live_event_counts: DuckDB over the contest tables registered as views under their names.
SELECT timezone('UTC', date_trunc('hour', created_at AT TIME ZONE 'UTC')) AS hour, name,
       CAST(count(*) AS BIGINT) AS events
FROM game_events
WHERE name IN ('ClaimQuestAction', 'UnlockQuestAction', 'SpendLootAction')
GROUP BY ALL
