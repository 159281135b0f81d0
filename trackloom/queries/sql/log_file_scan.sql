SELECT file_path, line_no,
    try_strptime(regexp_extract(field['timestamp'], '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$'),
        '%Y-%m-%dT%H:%M:%S') AS logged_at,
    try_cast(regexp_extract(field['start_id'], '^[+-]?\d+$') AS BIGINT) AS start_id,
    try_cast(regexp_extract(field['end_id'], '^[+-]?\d+$') AS BIGINT) AS end_id,
    try_cast(regexp_extract(field['rows_written'], '^[+-]?\d+$') AS BIGINT) AS rows_written, field['source'] AS source
FROM {{_csv_lines}}
WHERE regexp_matches(file_path, '(^|/)completed_pairs\.([^/]*\.)?csv$') AND fits
    AND start_id IS NOT NULL AND end_id IS NOT NULL
