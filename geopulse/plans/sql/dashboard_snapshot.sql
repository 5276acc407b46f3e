-- All six panels at now = 2024-04-08T09:40:47Z as (panel, key, value).
WITH r AS (
  SELECT * FROM geo_documents
  WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-09 09:40:47+00' AND TIMESTAMPTZ '2024-04-09 09:40:47+00'
), countries AS (
  SELECT country AS key, count(*) AS n FROM r WHERE country IS NOT NULL GROUP BY country
), codes AS (
  SELECT country_code AS key, count(*) AS n FROM r WHERE country_code IS NOT NULL GROUP BY country_code
), b AS (
  SELECT TIMESTAMPTZ '2024-03-09 09:40:47+00' + to_hours(CAST(12 * k AS BIGINT)) AS bucket_start FROM range(62) t(k)
), hist AS (
  SELECT strftime(timezone('UTC', b.bucket_start), '%Y-%m-%dT%H:%M:%SZ') AS key, count(r.id) AS n
  FROM b LEFT JOIN r ON r.created_at >= b.bucket_start AND r.created_at < b.bucket_start + INTERVAL 12 HOUR
   AND r.created_at < TIMESTAMPTZ '2024-04-09 09:40:47+00'
  GROUP BY b.bucket_start
), ticker AS (
  SELECT
    count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-03-09 09:40:47+00' AND created_at < TIMESTAMPTZ '2024-04-08 09:40:47+00') AS cur,
    count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2024-03-09 09:35:47+00' AND created_at < TIMESTAMPTZ '2024-04-08 09:35:47+00') AS prev
  FROM geo_documents
)
SELECT 'total' AS panel, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS DOUBLE) AS value FROM r
UNION ALL SELECT 'country_filter', key, n FROM (SELECT * FROM countries ORDER BY n DESC, key LIMIT 10)
UNION ALL SELECT 'histogram', key, n FROM hist
UNION ALL SELECT 'map', key, n FROM (SELECT * FROM codes ORDER BY n DESC, key LIMIT 200)
UNION ALL SELECT 'tag_cloud', key, n FROM (SELECT * FROM countries ORDER BY n DESC, key LIMIT 200)
UNION ALL SELECT 'ticker_current', NULL, cur FROM ticker
UNION ALL SELECT 'ticker_previous', NULL, prev FROM ticker
UNION ALL SELECT 'ticker_pct', NULL, CASE WHEN prev = 0 THEN NULL ELSE round(100.0 * (cur - prev) / prev, 2)::DOUBLE END FROM ticker
