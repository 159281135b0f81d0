SELECT fetch_id AS page_id, start_id AS start_station_id, end_id AS end_station_id,
    coalesce(try(decode(body)), array_to_string(
        list_transform(regexp_extract_all(hex(body), '..'), lambda byte: chr(('0x' || byte)::INTEGER)), '')) AS html
FROM page_store
