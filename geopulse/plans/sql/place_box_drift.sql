-- Versions of a place whose box differs from that of the version before, and how far its centre moved.
WITH counted AS (
  SELECT version_id, place_id, published_at,
    list_min([c.lon FOR c IN ring]) AS w, list_max([c.lon FOR c IN ring]) AS e,
    list_min([c.lat FOR c IN ring]) AS s, list_max([c.lat FOR c IN ring]) AS n
  FROM place_versions
  WHERE len(ring) >= 3
    AND len([c FOR c IN ring IF c.lon BETWEEN -180 AND 180 AND c.lat BETWEEN -90 AND 90]) = len(ring)
), paired AS (
  SELECT *, lag(struct_pack(id := version_id, w := w, e := e, s := s, n := n)) OVER (PARTITION BY place_id ORDER BY published_at, version_id) AS p
  FROM counted
)
SELECT version_id, place_id, p.id AS previous_id,
  round(2 * 6371.0088 * asin(sqrt(
    pow(sin(radians((s + n - p.s - p.n) / 2) / 2), 2)
    + cos(radians((p.s + p.n) / 2)) * cos(radians((s + n) / 2)) * pow(sin(radians((w + e - p.w - p.e) / 2) / 2), 2))), 3) AS moved_km
FROM paired
WHERE p IS NOT NULL AND (w <> p.w OR e <> p.e OR s <> p.s OR n <> p.n)
