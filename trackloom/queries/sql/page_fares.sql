WITH pages AS (FROM route_pages)
FROM {{_fares}}
