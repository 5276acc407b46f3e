-- Documents matched by every active saved query (preset range; country list when given).
WITH q AS (
  SELECT query_id, countries,
         CASE coalesce(preset, '30d') WHEN '5m' THEN INTERVAL 5 MINUTE WHEN '15m' THEN INTERVAL 15 MINUTE
              WHEN '1h' THEN INTERVAL 1 HOUR WHEN '6h' THEN INTERVAL 6 HOUR WHEN '12h' THEN INTERVAL 12 HOUR
              WHEN '24h' THEN INTERVAL 24 HOUR WHEN '7d' THEN INTERVAL 7 DAY ELSE INTERVAL 30 DAY END AS back
  FROM saved_queries WHERE active
)
SELECT q.query_id, count(d.id) AS n
FROM q LEFT JOIN geo_documents d
  ON d.created_at BETWEEN TIMESTAMPTZ '2024-04-08 09:40:47+00' - q.back AND TIMESTAMPTZ '2024-04-09 09:40:47+00'
 AND (q.countries IS NULL OR list_contains(list_filter(q.countries, lambda x: x IS NOT NULL), d.country))
GROUP BY q.query_id
