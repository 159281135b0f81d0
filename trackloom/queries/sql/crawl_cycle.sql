WITH stations AS (SELECT pos AS row_id, network_id, station_id, station_name FROM {{station_catalog}})
SELECT DISTINCT network_id, start_id, end_id, coalesce(is_due, false) AS in_first_plan, source,
    coalesce(n, 0) AS n_services, source IS NULL AS in_next_plan
FROM {{od_pairs}}
LEFT JOIN (SELECT start_id, end_id, true AS is_due FROM {{crawl_plan}}) USING (start_id, end_id)
LEFT JOIN {{route_crawl_log}} USING (start_id, end_id)
LEFT JOIN (SELECT start_station_id AS start_id, end_station_id AS end_id, count(*) AS n FROM {{route_crawl}}
    GROUP BY ALL) USING (start_id, end_id)
