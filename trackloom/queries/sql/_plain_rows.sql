SELECT * REPLACE (regexp_replace(train_no, '^0+(.)', '\1') AS train_no) FROM service_rows
