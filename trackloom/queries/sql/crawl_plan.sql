SELECT network_id, pair_idx, start_id, end_id, shard_tag,
    'https://timetable.example/search?lang=en&selectedLocale=en&searchCriteria.startTime=00%3A00%3A01'
        || '&searchCriteria.startStationID=' || start_id || '&searchCriteria.endStationID=' || end_id AS url
FROM {{od_pairs}}
ANTI JOIN (FROM crawl_log WHERE logged_at > TIMESTAMP '2024-01-24') USING (start_id, end_id)
