-- The defaults pick 12-hour buckets: 62 of them from 2024-03-09T09:40:47Z.
WITH b AS (
  SELECT TIMESTAMPTZ '2024-03-09 09:40:47+00' + to_hours(CAST(12 * k AS BIGINT)) AS bucket_start FROM range(62) t(k)
)
SELECT '12h' AS interval, b.bucket_start, count(d.id) AS n
FROM b LEFT JOIN geo_documents d
  ON d.created_at >= b.bucket_start AND d.created_at < b.bucket_start + INTERVAL 12 HOUR
 AND d.created_at < TIMESTAMPTZ '2024-04-09 09:40:47+00'
GROUP BY b.bucket_start
