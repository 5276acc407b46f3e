-- Saved queries per distinct country in their country list, all ranked.
WITH e AS (
  SELECT query_id, unnest(list_distinct(list_filter(countries, lambda x: x IS NOT NULL))) AS value FROM saved_queries
), c AS (SELECT value, count(*) AS n FROM e GROUP BY value)
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank FROM c
