SELECT network_id, start_id, count(*) AS n_planned,
    count(*) FILTER (state = 'fresh') AS n_fresh, count(*) FILTER (state = 'stale') AS n_stale,
    count(*) FILTER (state = 'unfinished') AS n_unfinished, count(*) FILTER (state IS NULL) AS n_unvisited,
    (n_fresh + n_stale) / n_planned AS coverage
FROM (SELECT DISTINCT network_id, start_id, end_id FROM {{od_pairs}})
LEFT JOIN (
    SELECT start_id, end_id,
        CASE WHEN bool_or(is_success AND is_recent) THEN 'fresh' WHEN bool_or(is_success) THEN 'stale'
            ELSE 'unfinished' END
            AS state
    FROM {{_whole_entries}} GROUP BY ALL
) USING (start_id, end_id)
GROUP BY ROLLUP (network_id, start_id) HAVING count(*) > 0
