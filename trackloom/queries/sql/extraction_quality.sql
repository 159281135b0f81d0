WITH contexts AS {{anchor_context}}
SELECT fetched_at::DATE AS fetch_day,
    count(DISTINCT page_id) AS n_pages,
    count(*) FILTER (anchor_seq IS NULL) AS n_empty_pages,
    count(anchor_seq) AS n_trains,
    count(anchor_seq) FILTER (your_station IS NULL) AS n_no_schedule,
    count(anchor_seq) FILTER (train_ends_at IS NULL) AS n_no_terminus,
    count(anchor_seq) FILTER (coalesce(price_1st_rs, price_2nd_rs, price_3rd_rs) IS NULL) AS n_no_fare,
    count(anchor_seq) FILTER (regexp_matches(rest, '(?i)Train No: ?\d')) AS n_borrowed
FROM (SELECT DISTINCT page_id, fetched_at FROM route_pages)
JOIN {{page_fares}} USING (page_id)
LEFT JOIN {{_fields}} USING (page_id)
GROUP BY fetch_day
