-- 30-day range ending now against the same range moved back 5 minutes.
WITH c AS (
  SELECT
    count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-03-09 09:40:47+00' AND created_at < TIMESTAMPTZ '2024-04-08 09:40:47+00') AS current,
    count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-03-09 09:35:47+00' AND created_at < TIMESTAMPTZ '2024-04-08 09:35:47+00') AS previous
  FROM geo_documents
)
SELECT current, previous,
       CASE WHEN previous = 0 THEN NULL ELSE round(100.0 * (current - previous) / previous, 2)::DOUBLE END AS pct_change
FROM c
