-- Documents in the range per tracked hashtag, matched as whole lower-cased tags.
WITH tags(tag) AS (
  VALUES ('#corona'), ('#coronavirus'), ('#covid'), ('#stayathome'), ('#stayhome'), ('#coronalockdown'), ('#covid19'), ('#covid2019')
), d AS (
  SELECT id, list_distinct(regexp_extract_all(lower(text), '(?:^|[^\p{L}\p{N}_])(#[\p{L}\p{N}_]+)', 1)) AS found
  FROM geo_documents
  WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-09 09:40:47+00' AND TIMESTAMPTZ '2024-04-09 09:40:47+00'
)
SELECT tags.tag, count(d.id) AS n FROM tags LEFT JOIN d ON list_contains(d.found, tags.tag) GROUP BY tags.tag
