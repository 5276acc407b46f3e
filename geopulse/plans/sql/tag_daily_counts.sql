-- Documents per UTC day and tracked hashtag (whole lower-cased tags), days with documents only.
WITH tags(tag) AS (
  VALUES ('#corona'), ('#coronavirus'), ('#covid'), ('#stayathome'), ('#stayhome'), ('#coronalockdown'), ('#covid19'), ('#covid2019')
), d AS (
  SELECT id, CAST(timezone('UTC', created_at) AS DATE) AS day,
         list_distinct(regexp_extract_all(lower(text), '(?:^|[^\p{L}\p{N}_])(#[\p{L}\p{N}_]+)', 1)) AS found
  FROM geo_documents
)
SELECT d.day, tags.tag, count(*) AS n FROM d JOIN tags ON list_contains(d.found, tags.tag) GROUP BY d.day, tags.tag
