-- Feed lines that are JSON objects in English with a tracked hashtag and a place, as topic payloads.
WITH obj AS (
  SELECT value, received_at,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM feed_lines
), f AS (
  SELECT value, received_at, is_obj,
    CASE WHEN is_obj THEN json_extract_string(value, '$.id_str') END AS id,
    CASE WHEN is_obj THEN json_extract_string(value, '$.lang') END AS lang,
    CASE WHEN is_obj THEN json_extract_string(value, '$.text') END AS text,
    CASE WHEN is_obj AND json_type(value, '$.place') = 'OBJECT' THEN len(json_keys(value, '$.place')) > 0 ELSE false END AS geotagged
  FROM obj
), lines AS (
  SELECT *, coalesce(len(list_intersect(regexp_extract_all(lower(text), '(?:^|[^\p{L}\p{N}_])(#[\p{L}\p{N}_]+)', 1), ['#corona', '#coronavirus', '#covid', '#stayathome', '#stayhome', '#coronalockdown', '#covid19', '#covid2019'])) > 0, false) AS tracked
  FROM f
)
SELECT encode(value) AS value, received_at FROM lines WHERE is_obj AND lang = 'en' AND tracked AND geotagged
