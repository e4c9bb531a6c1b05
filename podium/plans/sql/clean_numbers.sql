-- clean_numbers: DuckDB over the contest tables registered as views under their names.
SELECT line_no, CASE WHEN regexp_matches(regexp_replace(place, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN COALESCE(TRY_CAST(regexp_replace(place, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g') AS DECIMAL(38, 6)), 0) ELSE CAST(0 AS DECIMAL(38, 6)) END AS place_num, CASE WHEN regexp_matches(regexp_replace(tokens, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN COALESCE(TRY_CAST(regexp_replace(tokens, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g') AS DECIMAL(38, 6)), 0) ELSE CAST(0 AS DECIMAL(38, 6)) END AS tokens_num, CASE WHEN regexp_matches(regexp_replace(usd, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN COALESCE(TRY_CAST(regexp_replace(usd, '[\pZ\t\n\x0B\f\r\x{85},]', '', 'g') AS DECIMAL(38, 6)), 0) ELSE CAST(0 AS DECIMAL(38, 6)) END AS usd_num
FROM prize_schedule
