-- Every document in order of the a-to-z letters of its lower-cased city.
WITH k AS (SELECT id, regexp_replace(lower(city), '[^a-z]', '', 'g') AS sort_key FROM geo_documents)
SELECT row_number() OVER (ORDER BY sort_key ASC NULLS LAST, id) AS pos, id, sort_key FROM k
