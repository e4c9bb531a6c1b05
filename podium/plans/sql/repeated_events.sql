-- repeated_events: DuckDB over the contest tables registered as views under their names.
SELECT event_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT {'u': user_id, 'c': created_at, 'n': name, 'p': payload, 'pl': platform, 'r': received_at}) AS BIGINT) AS distinct_rows
FROM game_events
GROUP BY event_id
HAVING count(*) > 1
