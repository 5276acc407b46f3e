-- Per 12-hour bucket and country code: count, stacked height and share.
WITH c AS (
  SELECT TIMESTAMPTZ '2024-03-09 09:40:47+00'
           + to_hours(CAST(12 * floor(epoch(created_at - TIMESTAMPTZ '2024-03-09 09:40:47+00') / 43200) AS BIGINT)) AS bucket_start,
         country_code AS series, count(*) AS n
  FROM geo_documents
  WHERE created_at >= TIMESTAMPTZ '2024-03-09 09:40:47+00' AND created_at < TIMESTAMPTZ '2024-04-09 09:40:47+00'
    AND country_code IS NOT NULL
  GROUP BY 1, 2
)
SELECT bucket_start, series, n,
       sum(n) OVER (PARTITION BY bucket_start ORDER BY series ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stacked,
       100.0 * n / sum(n) OVER (PARTITION BY bucket_start) AS pct
FROM c
