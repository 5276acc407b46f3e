-- Documents whose country is 'united states' ignoring case.
SELECT id, country AS value FROM geo_documents WHERE lower(country) = 'united states'
