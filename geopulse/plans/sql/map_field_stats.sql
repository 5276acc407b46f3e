-- Latitude statistics per country code in the dashboard range, rounded to whole degrees.
SELECT country_code AS region, count(*) AS n,
       round(min(latitude), 0) AS min, round(max(latitude), 0) AS max,
       round(sum(latitude), 0) AS sum, round(avg(latitude), 0) AS mean
FROM geo_documents
WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-09 09:40:47+00' AND TIMESTAMPTZ '2024-04-09 09:40:47+00'
  AND country_code IS NOT NULL
GROUP BY country_code
