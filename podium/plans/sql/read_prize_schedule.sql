-- read_prize_schedule: DuckDB over the contest tables registered as views under their names.
WITH prize_rows AS (
  SELECT line_no, CASE WHEN regexp_matches(regexp_replace(place, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN COALESCE(TRY_CAST(regexp_replace(place, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g') AS DECIMAL(38, 6)), 0) ELSE CAST(0 AS DECIMAL(38, 6)) END AS place, CASE WHEN regexp_matches(regexp_replace(tokens, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN COALESCE(TRY_CAST(regexp_replace(tokens, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g') AS DECIMAL(38, 6)), 0) ELSE CAST(0 AS DECIMAL(38, 6)) END AS tokens, CASE WHEN regexp_matches(regexp_replace(usd, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN COALESCE(TRY_CAST(regexp_replace(usd, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g') AS DECIMAL(38, 6)), 0) ELSE CAST(0 AS DECIMAL(38, 6)) END AS usd
  FROM prize_schedule
),
prizes AS (
  SELECT CAST(place AS INTEGER) AS rank, arg_max(tokens, line_no) AS tokens, arg_max(usd, line_no) AS usd
  FROM prize_rows
  WHERE place >= 1 AND place = floor(place)
  GROUP BY place
)
SELECT rank, tokens, usd FROM prizes
