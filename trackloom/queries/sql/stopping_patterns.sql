SELECT network_id, min(train_no) AS first_train, pattern, len(pattern) AS n_stops, count(*) AS n_trains
FROM (
    SELECT network_id, train_no, list(name ORDER BY stop_seq) AS pattern
    FROM (
        SELECT *, upper(trim(regexp_replace(station, ' +', ' ', 'g'), ' ')) AS name
        FROM (SELECT DISTINCT * REPLACE (regexp_replace(train_no, '^0+(.)', '\1') AS train_no) FROM stop_rows)
        QUALIFY visit_id = max(visit_id) OVER (PARTITION BY network_id, train_no)
    )
    WHERE name != '' GROUP BY ALL
)
GROUP BY network_id, pattern
