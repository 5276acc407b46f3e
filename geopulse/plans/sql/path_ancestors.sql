-- Saved queries in '/health/ashmor/belcor' or one of its ancestors.
SELECT query_id, folder FROM saved_queries WHERE folder IN ('/health', '/health/ashmor', '/health/ashmor/belcor')
