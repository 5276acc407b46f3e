-- Top 20 authors in the dashboard range.
WITH c AS (
  SELECT user_name, count(*) AS n
  FROM geo_documents
  WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-09 09:40:47+00' AND TIMESTAMPTZ '2024-04-09 09:40:47+00'
    AND user_name IS NOT NULL
  GROUP BY user_name
), r AS (SELECT *, row_number() OVER (ORDER BY n DESC, user_name) AS rank FROM c)
SELECT user_name, n, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 20
