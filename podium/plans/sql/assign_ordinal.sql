-- assign_ordinal: DuckDB over the contest tables registered as views under their names.
WITH graded AS (
  SELECT user_id, name = 'SpendLootAction' AS is_draw,
         list_sum(list_transform(json_extract_string(payload, ['$.output.points.amount', '$.output.rewards.points.amount']),
                                 lambda a: CAST(NULLIF(a, '') AS BIGINT))) AS amount,
         CASE WHEN json_type(payload, '$.output') = 'ARRAY' THEN json_array_length(payload, '$.output') ELSE 0 END AS n_drawn,
         len(list_filter(json_extract_string(payload, '$.output[*].rarity'), lambda r: CAST(r AS INTEGER) = 2)) AS n_rare
  FROM game_events
  WHERE created_at BETWEEN TIMESTAMPTZ '2025-09-23 16:00:00+00' AND TIMESTAMPTZ '2025-09-29 15:59:59.999999+00'
    AND name IN ('ClaimQuestAction', 'UnlockQuestAction', 'SpendLootAction')
),
raw AS (
  SELECT user_id, CAST(points * (10 + bonus_items) / 10.0 AS DECIMAL(38, 2)) AS score, points, bonus_items
  FROM (SELECT user_id,
               CAST(COALESCE(SUM(amount) FILTER (NOT is_draw), 0) AS DECIMAL(29, 0)) AS points,
               CAST(COALESCE(SUM(n_rare) FILTER (is_draw), 0) AS BIGINT) AS bonus_items
        FROM graded
        WHERE NOT is_draw OR n_drawn > 0
        GROUP BY user_id, user_id IS NULL AND is_draw)
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, points DESC, bonus_items DESC, user_id ASC NULLS FIRST) AS BIGINT) AS ord, user_id, score
FROM raw
