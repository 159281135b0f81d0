WITH latest AS (
    SELECT page_id, network_id FROM form_pages WHERE code < 400
    QUALIFY row_number() OVER (PARTITION BY network_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT *, row_number() OVER (PARTITION BY network_id ORDER BY station_name, station_id) AS pos
FROM (
    SELECT DISTINCT network_id, try_cast(value AS BIGINT) AS station_id, label AS station_name
    FROM latest JOIN {{select_options}} USING (page_id)
    WHERE regexp_full_match(value, '[+-]?\d+') AND value != '-1' AND label NOT IN ('', '--- Select ---')
)
WHERE station_id IS NOT NULL
