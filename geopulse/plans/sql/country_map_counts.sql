-- Top 200 country codes in the dashboard range.
WITH c AS (
  SELECT country_code, count(*) AS n
  FROM geo_documents
  WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-09 09:40:47+00' AND TIMESTAMPTZ '2024-04-09 09:40:47+00'
    AND country_code IS NOT NULL
  GROUP BY country_code
), r AS (SELECT *, row_number() OVER (ORDER BY n DESC, country_code) AS rank FROM c)
SELECT country_code, n, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 200
