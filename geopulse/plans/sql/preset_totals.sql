-- Documents for each time-picker preset, all ending at now + 1 day.
WITH p(preset, back) AS (
  VALUES ('5m', INTERVAL 5 MINUTE), ('15m', INTERVAL 15 MINUTE), ('1h', INTERVAL 1 HOUR), ('6h', INTERVAL 6 HOUR),
         ('12h', INTERVAL 12 HOUR), ('24h', INTERVAL 24 HOUR), ('7d', INTERVAL 7 DAY), ('30d', INTERVAL 30 DAY)
)
SELECT p.preset, count(d.id) AS n
FROM p LEFT JOIN geo_documents d
  ON d.created_at BETWEEN TIMESTAMPTZ '2024-04-08 09:40:47+00' - p.back AND TIMESTAMPTZ '2024-04-09 09:40:47+00'
GROUP BY p.preset
