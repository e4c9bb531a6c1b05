-- prize_schedule_issues: DuckDB over the contest tables registered as views under their names.
WITH lines AS (
  SELECT line_no, place, tokens, usd,
         CASE WHEN regexp_matches(regexp_replace(place, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN COALESCE(TRY_CAST(regexp_replace(place, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g') AS DECIMAL(38, 6)), 0) ELSE CAST(0 AS DECIMAL(38, 6)) END AS p, CASE WHEN regexp_matches(regexp_replace(tokens, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN COALESCE(TRY_CAST(regexp_replace(tokens, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g') AS DECIMAL(38, 6)), 0) ELSE CAST(0 AS DECIMAL(38, 6)) END AS t, CASE WHEN regexp_matches(regexp_replace(usd, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN COALESCE(TRY_CAST(regexp_replace(usd, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g') AS DECIMAL(38, 6)), 0) ELSE CAST(0 AS DECIMAL(38, 6)) END AS u,
         COALESCE(regexp_matches(COALESCE(place, '') || COALESCE(tokens, '') || COALESCE(usd, ''), '^[\pZ\t\n\x0B\f\r\x{85},]*$'), true) AS blank
  FROM prize_schedule
),
typed AS (
  SELECT *, (p >= 1 AND p = floor(p) AND p <= 2147483647) AS whole FROM lines
),
ranked AS (
  SELECT *, max(CASE WHEN whole THEN line_no END) OVER (PARTITION BY CASE WHEN whole THEN p END) AS last_line FROM typed
)
SELECT line_no, place, tokens, usd, issue FROM (
  SELECT *, 'blank' AS issue FROM ranked WHERE blank
  UNION ALL SELECT *, 'bad_rank' FROM ranked WHERE NOT blank AND NOT whole
  UNION ALL SELECT *, 'repeated_rank' FROM ranked WHERE whole AND line_no < last_line
  UNION ALL SELECT *, 'past_paid_ranks' FROM ranked WHERE whole AND p > 1000
  UNION ALL SELECT *, 'off_rate' FROM ranked WHERE NOT blank AND u <> t * 0.031
)
