-- Documents, distinct authors and first and last post per (city, country code).
SELECT city, country_code, count(*) AS n, count(DISTINCT user_name) AS users,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM geo_documents GROUP BY city, country_code
