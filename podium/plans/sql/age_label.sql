-- age_label: DuckDB over the contest tables registered as views under their names.
WITH ages AS (
  SELECT file_id,
         greatest(CAST(floor((epoch_us(TIMESTAMPTZ '2025-10-05 00:00:00+00') - epoch_us(modified_at)) / 1000000.0) AS BIGINT), 0) AS s
  FROM upload_files
)
SELECT file_id,
       CASE WHEN s < 60 THEN s || ' sec ago'
            WHEN s < 3600 THEN (s // 60) || ' min ago'
            WHEN s < 86400 THEN (s // 3600) || ' h ago'
            WHEN s // 86400 < 30 THEN (s // 86400) || ' d ago'
            WHEN s // 86400 < 360 THEN (s // 86400 // 30) || ' mo ago'
            ELSE (s // 86400 // 360) || ' y ago' END AS label
FROM ages
