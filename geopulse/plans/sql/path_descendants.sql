-- Saved queries in '/health' or below it.
SELECT query_id, folder FROM saved_queries WHERE folder = '/health' OR starts_with(folder, '/health/')
