SELECT fare_class, band_km, count(*) AS n_fares, min(fare) AS min_fare, median(fare) AS median_fare,
    max(fare) AS max_fare,
    sum(fare) / sum(total_distance_km) AS fare_per_km
FROM (
    SELECT total_distance_km, (floor(total_distance_km / 25) * 25)::BIGINT AS band_km,
        unnest(['1st', '2nd', '3rd']) AS fare_class, unnest([price_1st_rs, price_2nd_rs, price_3rd_rs]) AS fare
    FROM {{_first_of_pair}} WHERE total_distance_km > 0 AND total_distance_km < 100000
)
WHERE fare > 0 AND isfinite(fare)
GROUP BY fare_class, ROLLUP (band_km)
