-- Documents created in [now - 30 days, now + 1 day], now = 2024-04-08T09:40:47Z.
SELECT count(*) AS total
FROM geo_documents
WHERE created_at BETWEEN TIMESTAMPTZ '2024-03-09 09:40:47+00' AND TIMESTAMPTZ '2024-04-09 09:40:47+00'
