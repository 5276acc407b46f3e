-- Documents inside each map area per UTC day.
WITH a AS (SELECT area_id, name, vertices FROM areas)
SELECT a.area_id, a.name, CAST(timezone('UTC', d.created_at) AS DATE) AS day, count(*) AS n
FROM a, geo_documents d
WHERE (coalesce(list_bool_or(list_transform(range(1, len(a.vertices) + 1), lambda i: ((a.vertices[(i % len(a.vertices)) + 1].lon - a.vertices[i].lon) * (d.latitude - a.vertices[i].lat) - (a.vertices[(i % len(a.vertices)) + 1].lat - a.vertices[i].lat) * (d.longitude - a.vertices[i].lon) = 0 AND d.longitude BETWEEN least(a.vertices[i].lon, a.vertices[(i % len(a.vertices)) + 1].lon) AND greatest(a.vertices[i].lon, a.vertices[(i % len(a.vertices)) + 1].lon) AND d.latitude BETWEEN least(a.vertices[i].lat, a.vertices[(i % len(a.vertices)) + 1].lat) AND greatest(a.vertices[i].lat, a.vertices[(i % len(a.vertices)) + 1].lat)))), false)
     OR len(list_filter(range(1, len(a.vertices) + 1), lambda i: ((a.vertices[i].lat > d.latitude) <> (a.vertices[(i % len(a.vertices)) + 1].lat > d.latitude) AND d.longitude < (a.vertices[(i % len(a.vertices)) + 1].lon - a.vertices[i].lon) * (d.latitude - a.vertices[i].lat) / (a.vertices[(i % len(a.vertices)) + 1].lat - a.vertices[i].lat) + a.vertices[i].lon))) % 2 = 1)
GROUP BY 1, 2, 3
