-- Every JSON-object topic message with an id, as a basic document with constant coordinates.
WITH raw AS (
  SELECT decode(value) AS s FROM topic_messages
), obj AS (
  SELECT s, CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END AS is_obj FROM raw
)
SELECT json_extract_string(s, '$.created_at') AS created_at, json_extract_string(s, '$.id_str') AS id_str,
       json_extract_string(s, '$.text') AS text,
       CASE WHEN json_type(s, '$.user') = 'OBJECT' THEN json_extract_string(s, '$.user.screen_name') END AS user_name,
       33.704538 AS lat, -118.668404 AS lng
FROM obj WHERE is_obj AND json_extract_string(s, '$.id_str') IS NOT NULL
