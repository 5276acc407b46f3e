-- Per country: the last 30 days against the same range moved back one day.
WITH c AS (
  SELECT country,
    count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-03-09 09:40:47+00' AND created_at < TIMESTAMPTZ '2024-04-08 09:40:47+00') AS current,
    count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-03-08 09:40:47+00' AND created_at < TIMESTAMPTZ '2024-04-07 09:40:47+00') AS previous
  FROM geo_documents WHERE country IS NOT NULL
  GROUP BY country
)
SELECT country, current, previous,
       CASE WHEN previous = 0 THEN NULL ELSE round(100.0 * (current - previous) / previous, 2)::DOUBLE END AS pct_change
FROM c WHERE current > 0 OR previous > 0
