-- invalid_payloads: DuckDB over the contest tables registered as views under their names.
WITH scoring AS (
  SELECT event_id, user_id, name, payload FROM game_events WHERE name IN ('ClaimQuestAction', 'UnlockQuestAction', 'SpendLootAction')
),
checked AS (
  SELECT event_id, user_id, name,
    CASE
      WHEN payload IS NOT NULL AND NOT json_valid(payload) THEN 'malformed_json'
      WHEN payload IS NOT NULL AND name IN ('ClaimQuestAction', 'UnlockQuestAction') AND (
             (NULLIF(json_extract_string(payload, '$.output.points.amount'), '') IS NOT NULL
              AND (NOT regexp_matches(json_extract_string(payload, '$.output.points.amount'), '^\s*[+-]?[0-9]+\s*$')
                   OR TRY_CAST(json_extract_string(payload, '$.output.points.amount') AS BIGINT) IS NULL))
          OR (NULLIF(json_extract_string(payload, '$.output.rewards.points.amount'), '') IS NOT NULL
              AND (NOT regexp_matches(json_extract_string(payload, '$.output.rewards.points.amount'), '^\s*[+-]?[0-9]+\s*$')
                   OR TRY_CAST(json_extract_string(payload, '$.output.rewards.points.amount') AS BIGINT) IS NULL)))
        THEN 'bad_amount'
      WHEN payload IS NOT NULL AND name = 'SpendLootAction' AND json_type(payload, '$.output') = 'ARRAY'
           AND list_bool_or(list_transform(json_extract(payload, '$.output[*]'),
                 lambda x: json_type(x) = 'OBJECT' AND json_extract_string(x, '$.rarity') IS NOT NULL
                      AND (NOT regexp_matches(json_extract_string(x, '$.rarity'), '^\s*[+-]?[0-9]+\s*$')
                           OR TRY_CAST(json_extract_string(x, '$.rarity') AS INTEGER) IS NULL)))
        THEN 'bad_rarity'
    END AS reason
  FROM scoring
)
SELECT event_id, user_id, name, reason FROM checked WHERE reason IS NOT NULL
