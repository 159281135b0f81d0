SELECT file_path, line_no, try_cast(regexp_extract(field['station_id'], '^[+-]?\d+$') AS BIGINT) AS station_id,
    field['station_name'] AS station_name
FROM {{_csv_lines}} WHERE file_path LIKE '%/stations.csv' AND fits AND station_id IS NOT NULL
