-- The leading country of each non-empty 12-hour bucket and its share.
WITH c AS (
  SELECT TIMESTAMPTZ '2024-03-09 09:40:47+00'
           + to_hours(CAST(12 * floor(epoch(created_at - TIMESTAMPTZ '2024-03-09 09:40:47+00') / 43200) AS BIGINT)) AS bucket_start,
         country, count(*) AS n
  FROM geo_documents
  WHERE created_at >= TIMESTAMPTZ '2024-03-09 09:40:47+00' AND created_at < TIMESTAMPTZ '2024-04-09 09:40:47+00'
  GROUP BY 1, 2
), r AS (
  SELECT *, sum(n) OVER (PARTITION BY bucket_start) AS total,
         row_number() OVER (PARTITION BY bucket_start ORDER BY n DESC, country) AS k
  FROM c
)
SELECT bucket_start, country, n, total, 100.0 * n / total AS share FROM r WHERE k = 1
