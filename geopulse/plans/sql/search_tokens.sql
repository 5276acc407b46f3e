-- Documents whose white-space tokens include '#covid19' and 'home'.
WITH t AS (
  SELECT id, list_filter(regexp_split_to_array(text, '[ \t\n\r\f\x0B]+'), lambda x: x <> '') AS tokens FROM geo_documents
)
SELECT id, CAST(len(tokens) AS INTEGER) AS n_tokens FROM t
WHERE list_contains(tokens, '#covid19') AND list_contains(tokens, 'home')
