-- Hashtags that occur in the same document, with the documents of both and of each.
WITH tags AS (
  SELECT DISTINCT id, unnest(regexp_extract_all(lower(text), '(?:^|[^\p{L}\p{N}_])(#[\p{L}\p{N}_]+)', 1)) AS tag FROM geo_documents
), single AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n FROM tags a JOIN tags b ON a.id = b.id AND a.tag < b.tag GROUP BY ALL
)
SELECT tag_a, tag_b, pairs.n, a.n AS n_a, b.n AS n_b, pairs.n / (a.n + b.n - pairs.n) AS jaccard
FROM pairs JOIN single a ON a.tag = tag_a JOIN single b ON b.tag = tag_b
