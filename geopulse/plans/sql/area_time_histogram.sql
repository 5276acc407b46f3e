-- The 62 twelve-hour buckets for documents inside area 1000.
WITH a AS (SELECT vertices FROM areas WHERE area_id = 1000)
, x AS (SELECT d.* FROM a, geo_documents d WHERE (coalesce(list_bool_or(list_transform(range(1, len(a.vertices) + 1), lambda i: ((a.vertices[(i % len(a.vertices)) + 1].lon - a.vertices[i].lon) * (d.latitude - a.vertices[i].lat) - (a.vertices[(i % len(a.vertices)) + 1].lat - a.vertices[i].lat) * (d.longitude - a.vertices[i].lon) = 0 AND d.longitude BETWEEN least(a.vertices[i].lon, a.vertices[(i % len(a.vertices)) + 1].lon) AND greatest(a.vertices[i].lon, a.vertices[(i % len(a.vertices)) + 1].lon) AND d.latitude BETWEEN least(a.vertices[i].lat, a.vertices[(i % len(a.vertices)) + 1].lat) AND greatest(a.vertices[i].lat, a.vertices[(i % len(a.vertices)) + 1].lat)))), false)
     OR len(list_filter(range(1, len(a.vertices) + 1), lambda i: ((a.vertices[i].lat > d.latitude) <> (a.vertices[(i % len(a.vertices)) + 1].lat > d.latitude) AND d.longitude < (a.vertices[(i % len(a.vertices)) + 1].lon - a.vertices[i].lon) * (d.latitude - a.vertices[i].lat) / (a.vertices[(i % len(a.vertices)) + 1].lat - a.vertices[i].lat) + a.vertices[i].lon))) % 2 = 1))
, b AS (
  SELECT TIMESTAMPTZ '2024-03-09 09:40:47+00' + to_hours(CAST(12 * k AS BIGINT)) AS bucket_start FROM range(62) t(k)
)
SELECT b.bucket_start, count(x.id) AS n
FROM b LEFT JOIN x ON x.created_at >= b.bucket_start AND x.created_at < b.bucket_start + INTERVAL 12 HOUR
 AND x.created_at < TIMESTAMPTZ '2024-04-09 09:40:47+00'
GROUP BY b.bucket_start
