-- Saved query terms split on white space into term and finite decimal weight.
WITH t AS (
  SELECT query_id, list_filter(regexp_split_to_array(terms, '[ \t\n\r\f\x0B]+'), lambda x: x <> '') AS toks FROM saved_queries
), e AS (
  SELECT query_id, generate_subscripts(toks, 1) AS pos, unnest(toks) AS token FROM t
), s AS (
  SELECT query_id, pos, token, strpos(token, '|') AS bar FROM e
)
SELECT query_id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN bar > 0 THEN substr(token, 1, bar - 1) ELSE token END AS term,
       CASE WHEN bar > 0 AND regexp_full_match(substr(token, bar + 1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(substr(token, bar + 1) AS DOUBLE))
            THEN TRY_CAST(substr(token, bar + 1) AS DOUBLE) END AS weight
FROM s
