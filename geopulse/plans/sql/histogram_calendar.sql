-- Monthly buckets stepped from 2019-01-31 (day clamped), cut at the end.
WITH b AS (
  SELECT TIMESTAMPTZ '2019-01-31 00:00:00+00' + to_months(CAST(k AS INTEGER)) AS bucket_start,
         TIMESTAMPTZ '2019-01-31 00:00:00+00' + to_months(CAST(k + 1 AS INTEGER)) AS next_start
  FROM range(0, 100) t(k)
), kept AS (SELECT * FROM b WHERE bucket_start < TIMESTAMPTZ '2024-04-09 09:40:47+00')
SELECT kept.bucket_start, count(d.id) AS n
FROM kept LEFT JOIN geo_documents d
  ON d.created_at >= kept.bucket_start AND d.created_at < kept.next_start
 AND d.created_at < TIMESTAMPTZ '2024-04-09 09:40:47+00'
GROUP BY kept.bucket_start
