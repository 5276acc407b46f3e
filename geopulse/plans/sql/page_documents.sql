-- The first page of 10 documents in the range, by id.
WITH r AS (
  SELECT row_number() OVER (ORDER BY id) AS pos, *
  FROM geo_documents
  WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-09 09:40:47+00' AND TIMESTAMPTZ '2024-04-09 09:40:47+00'
)
SELECT * FROM r WHERE pos BETWEEN 1 AND 10
