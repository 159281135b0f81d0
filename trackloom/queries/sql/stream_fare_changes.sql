SELECT page_id, fare_class, start_station_id, end_station_id,
    lag(fare) OVER (PARTITION BY start_station_id, end_station_id, fare_class ORDER BY page_id) AS old_fare,
    fare AS new_fare
FROM (
    SELECT *, unnest(['1st', '2nd', '3rd']) AS fare_class, unnest([price_1st_rs, price_2nd_rs, price_3rd_rs]) AS fare
    FROM {{page_fares}} JOIN (SELECT DISTINCT * EXCLUDE (html) FROM route_pages) USING (page_id)
)
WHERE fare IS NOT NULL
QUALIFY old_fare != new_fare
