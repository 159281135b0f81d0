WITH states AS (
    SELECT *, (start_departure_time, dest_time, frequency, price_3rd_rs) AS state FROM {{_plain_rows}}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY train_no, start_station_id, end_station_id, written_at)
), changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state)
        OVER (PARTITION BY train_no, start_station_id, end_station_id ORDER BY written_at)
)
SELECT train_no, start_station_id, end_station_id, row_number() OVER in_time AS version, written_at AS valid_from,
    lead(written_at) OVER in_time AS valid_to, start_departure_time, dest_time, frequency, price_3rd_rs
FROM changes
WINDOW in_time AS (PARTITION BY train_no, start_station_id, end_station_id ORDER BY written_at)
