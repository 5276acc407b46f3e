-- Documents in the box west -125, south 24, east -66, north 50.
SELECT id, latitude, longitude FROM geo_documents
WHERE latitude BETWEEN 24.0 AND 50.0 AND longitude BETWEEN -125.0 AND -66.0
