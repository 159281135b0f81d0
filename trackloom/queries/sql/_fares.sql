SELECT page_id, prices[1] AS price_1st_rs, prices[2] AS price_2nd_rs, prices[3] AS price_3rd_rs,
    try_cast(regexp_extract(text, '(?i)Total Distance: ?(\d+(?:\.\d+)?) ?km', 1) AS DOUBLE) AS total_distance_km
FROM (
    SELECT *, CASE WHEN contains(text, 'Ticket Prices') THEN list_transform(['1st', '2nd', '3rd'], lambda class:
        try_cast(regexp_extract(text, '(?i)' || class || ' Class (\d+(?:\.\d+)?)', 1) AS DOUBLE)) END AS prices
    FROM {{_texts}}
)
