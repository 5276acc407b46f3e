-- Country names under each country code.
WITH p AS (SELECT country_code, country, count(*) AS n FROM geo_documents GROUP BY 1, 2)
SELECT country_code, country, n, count(country) OVER (PARTITION BY country_code) AS variants FROM p
