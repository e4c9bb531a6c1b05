-- parse_payload: DuckDB over the contest tables registered as views under their names.
SELECT event_id,
       CASE WHEN payload IS NULL THEN NULL ELSE json_valid(payload) END AS valid,
       CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN
         CASE WHEN json_type(payload, '$.output') IS NULL THEN NULL
              WHEN json_type(payload, '$.output') = 'OBJECT' THEN 'object'
              WHEN json_type(payload, '$.output') = 'ARRAY' THEN 'array'
              WHEN json_type(payload, '$.output') = 'VARCHAR' THEN 'string'
              WHEN json_type(payload, '$.output') = 'BOOLEAN' THEN 'boolean'
              WHEN json_type(payload, '$.output') = 'NULL' THEN 'null'
              ELSE 'number' END END AS output_type
FROM game_events
