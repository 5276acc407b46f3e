-- Start of today (UTC) minus 7 days to start of today plus 1 day.
SELECT * FROM geo_documents
WHERE created_at BETWEEN TIMESTAMPTZ '2024-04-01 00:00:00+00' AND TIMESTAMPTZ '2024-04-09 00:00:00+00'
