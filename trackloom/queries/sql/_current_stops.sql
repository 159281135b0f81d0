-- Each train's latest visit, with comparable names and valid times in seconds.
SELECT * EXCLUDE (seconds), seconds[1] AS arrival_s, seconds[2] AS departure_s
FROM (
    SELECT *, upper(trim(regexp_replace(station, ' +', ' ', 'g'), ' ')) AS name,
        list_transform([arrival, departure], lambda t:
            CASE WHEN regexp_full_match(t, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN epoch(t::TIME)::BIGINT END) AS seconds
    FROM (SELECT DISTINCT * REPLACE (regexp_replace(train_no, '^0+(.)', '\1') AS train_no) FROM stop_rows)
    QUALIFY visit_id = max(visit_id) OVER (PARTITION BY train_no)
)
