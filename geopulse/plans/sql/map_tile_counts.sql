-- Documents of the dashboard's range per web Mercator tile, each zoom level from 0 to 12 counted on its own.
WITH docs AS (
  SELECT unnest(range(13))::INTEGER AS zoom, longitude, radians(latitude) AS lat FROM geo_documents
  WHERE created_at BETWEEN TIMESTAMPTZ '2024-04-08 09:40:47+00' - INTERVAL 720 HOURS AND TIMESTAMPTZ '2024-04-08 09:40:47+00' + INTERVAL 24 HOURS
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT zoom,
  greatest(least(floor(pow(2, zoom) * (longitude + 180) / 360), pow(2, zoom) - 1), 0)::INTEGER AS x,
  greatest(least(floor(pow(2, zoom) * (1 - ln(tan(lat) + 1 / cos(lat)) / pi()) / 2), pow(2, zoom) - 1), 0)::INTEGER AS y,
  count(*) AS n
FROM docs GROUP BY ALL
