-- Documents within 800 km of (39, -98), nearest first, top 50.
WITH d AS (
  SELECT id, 2 * 6371.0088 * asin(sqrt(
           pow(sin(radians(latitude - 39.0) / 2), 2)
           + cos(radians(39.0)) * cos(radians(latitude)) * pow(sin(radians(longitude - (-98.0)) / 2), 2))) AS distance_km
  FROM geo_documents
), r AS (SELECT row_number() OVER (ORDER BY distance_km, id) AS rank, id, distance_km FROM d WHERE distance_km <= 800.0)
SELECT CAST(rank AS INTEGER) AS rank, id, distance_km FROM r WHERE rank <= 50
