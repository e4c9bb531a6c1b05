-- assign_rank: DuckDB over the contest tables registered as views under their names.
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
),
ranked_accounts AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY updated_at DESC, username DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM accounts
),
current_accounts AS (
  SELECT user_id, username, created_at, updated_at FROM ranked_accounts WHERE rn = 1
),
eligible AS (
  SELECT user_id,
         CASE WHEN username IS NULL OR username IN ('', 'Hidden Hero') THEN user_id ELSE username END AS username
  FROM current_accounts
  WHERE created_at < TIMESTAMP '2025-09-13 00:00:00'
    AND lower(left(user_id, 4)) <> 'line'
),
banned AS (
  SELECT DISTINCT regexp_replace(userid, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') AS user_id
  FROM banned_ids
  WHERE regexp_replace(userid, '^[\pZ\t\n\x0B\f\r\x{85}]+|[\pZ\t\n\x0B\f\r\x{85}]+$', '', 'g') <> ''
),
board AS (
  SELECT CAST(row_number() OVER (ORDER BY r.score DESC, r.points DESC, r.bonus_items DESC, r.user_id ASC) AS INTEGER) AS position,
         e.username, r.score, r.points, r.bonus_items, r.user_id
  FROM raw r
  JOIN eligible e ON e.user_id = r.user_id
  WHERE r.user_id NOT IN (SELECT user_id FROM banned)
  ORDER BY r.score DESC, r.points DESC, r.bonus_items DESC, r.user_id ASC
  LIMIT 3000
),
display AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, points DESC, bonus_items DESC, username COLLATE en_us ASC, user_id ASC) AS INTEGER) AS position,
         user_id, username, score, points, bonus_items
  FROM board
  ORDER BY score DESC, points DESC, bonus_items DESC, username COLLATE en_us ASC, user_id ASC
  LIMIT 3000
)
SELECT position AS rank, user_id FROM display
