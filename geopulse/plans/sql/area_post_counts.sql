-- Documents inside each map area's polygon (edges included, even-odd rule), zero included.
WITH a AS (SELECT area_id, name, vertices FROM areas)
, pairs AS (
  SELECT a.area_id, d.id FROM a, geo_documents d
  WHERE d.latitude BETWEEN list_min(list_transform(a.vertices, lambda p: p.lat)) AND list_max(list_transform(a.vertices, lambda p: p.lat))
    AND (coalesce(list_bool_or(list_transform(range(1, len(a.vertices) + 1), lambda i: ((a.vertices[(i % len(a.vertices)) + 1].lon - a.vertices[i].lon) * (d.latitude - a.vertices[i].lat) - (a.vertices[(i % len(a.vertices)) + 1].lat - a.vertices[i].lat) * (d.longitude - a.vertices[i].lon) = 0 AND d.longitude BETWEEN least(a.vertices[i].lon, a.vertices[(i % len(a.vertices)) + 1].lon) AND greatest(a.vertices[i].lon, a.vertices[(i % len(a.vertices)) + 1].lon) AND d.latitude BETWEEN least(a.vertices[i].lat, a.vertices[(i % len(a.vertices)) + 1].lat) AND greatest(a.vertices[i].lat, a.vertices[(i % len(a.vertices)) + 1].lat)))), false)
     OR len(list_filter(range(1, len(a.vertices) + 1), lambda i: ((a.vertices[i].lat > d.latitude) <> (a.vertices[(i % len(a.vertices)) + 1].lat > d.latitude) AND d.longitude < (a.vertices[(i % len(a.vertices)) + 1].lon - a.vertices[i].lon) * (d.latitude - a.vertices[i].lat) / (a.vertices[(i % len(a.vertices)) + 1].lat - a.vertices[i].lat) + a.vertices[i].lon))) % 2 = 1)
)
SELECT a.area_id, a.name, count(pairs.id) AS n FROM a LEFT JOIN pairs ON pairs.area_id = a.area_id GROUP BY a.area_id, a.name
