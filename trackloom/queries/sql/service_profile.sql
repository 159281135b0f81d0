WITH wide AS (FROM service_rows)
SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
    max(length(value)) FILTER (NOT regexp_matches(column_name, '_(id|rs|km)$')) AS max_length
FROM {{_service_cells}} GROUP BY column_name
