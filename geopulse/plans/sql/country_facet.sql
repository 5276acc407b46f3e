-- Top 10 countries in the dashboard range.
WITH c AS (
  SELECT country AS value, count(*) AS n
  FROM geo_documents
  WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-09 09:40:47+00' AND TIMESTAMPTZ '2024-04-09 09:40:47+00'
    AND country IS NOT NULL
  GROUP BY country
), r AS (SELECT *, row_number() OVER (ORDER BY n DESC, value) AS rank FROM c)
SELECT 'country' AS field, value, n, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
