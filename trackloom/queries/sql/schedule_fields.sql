WITH contexts AS {{anchor_context}}
SELECT page_id, anchor_seq, your_station, start_arrival_time, start_departure_time, dest_station, dest_time,
    end_station, end_arrival_time, rest
FROM {{_fields}}
