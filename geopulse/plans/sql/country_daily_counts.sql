-- Documents per UTC day and country code.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, country_code, count(*) AS n
FROM geo_documents
GROUP BY 1, 2
