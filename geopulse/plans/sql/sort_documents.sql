-- Saved queries by folder ascending, missing folders last, ties by query_id.
SELECT row_number() OVER (ORDER BY folder ASC NULLS LAST, query_id) AS pos, query_id, folder AS value FROM saved_queries
