-- Sum of latitude per 12-hour bucket and country code (null code kept).
SELECT TIMESTAMPTZ '2024-03-09 09:40:47+00'
         + to_hours(CAST(12 * floor(epoch(created_at - TIMESTAMPTZ '2024-03-09 09:40:47+00') / 43200) AS BIGINT)) AS bucket_start,
       country_code AS series, sum(latitude) AS total, count(*) AS n
FROM geo_documents
WHERE created_at >= TIMESTAMPTZ '2024-03-09 09:40:47+00' AND created_at < TIMESTAMPTZ '2024-04-09 09:40:47+00'
GROUP BY 1, 2
