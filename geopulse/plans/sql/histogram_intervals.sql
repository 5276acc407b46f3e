-- Hourly buckets from 2024-04-01T09:40:47Z to 2024-04-09T09:40:47Z, labelled in New York time.
WITH b AS (
  SELECT TIMESTAMPTZ '2024-04-01 09:40:47+00' + to_hours(CAST(k AS BIGINT)) AS bucket_start FROM range(192) t(k)
)
SELECT b.bucket_start,
       strftime(timezone('America/New_York', b.bucket_start), '%Y-%m-%d %H:%M:%S') AS label,
       count(d.id) AS n
FROM b LEFT JOIN geo_documents d
  ON d.created_at >= b.bucket_start AND d.created_at < b.bucket_start + INTERVAL 1 HOUR
 AND d.created_at < TIMESTAMPTZ '2024-04-09 09:40:47+00'
GROUP BY b.bucket_start
