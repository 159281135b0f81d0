WITH form AS (SELECT network_id, station_id, max(station_name) AS form_name FROM {{station_catalog}} GROUP BY ALL),
file AS (
    SELECT * FROM stations WHERE network_id IN (SELECT network_id FROM form)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY network_id, station_id)
)
SELECT network_id, station_id,
    CASE WHEN row_id IS NULL THEN 'added' WHEN form_name IS NULL THEN 'removed' ELSE 'renamed' END AS change,
    station_name AS file_name, form_name
FROM form FULL JOIN file USING (network_id, station_id)
WHERE (station_name = form_name) IS NOT TRUE
