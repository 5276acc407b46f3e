-- How often an author's next post comes from another country, and how many authors moved so.
WITH steps AS (
  SELECT user_name, lag(country_code) OVER (PARTITION BY user_name ORDER BY created_at, id) AS from_code, country_code AS to_code
  FROM geo_documents
)
SELECT from_code, to_code, count(*) AS moves, count(DISTINCT user_name) AS authors
FROM steps WHERE from_code <> to_code GROUP BY ALL
