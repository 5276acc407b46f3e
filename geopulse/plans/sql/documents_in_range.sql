-- Documents in [now - 30 days, now + 1 day].
SELECT * FROM geo_documents
WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-09 09:40:47+00' AND TIMESTAMPTZ '2024-04-09 09:40:47+00'
