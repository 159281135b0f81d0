-- Every non-empty line below a header, with its fields in a map by column name.
WITH lines AS (
    SELECT *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1), lambda field:
        nullif(if(field LIKE '"%', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field),
            '')) AS fields
    FROM (
        SELECT file_path, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT file_path, regexp_split_to_array(content, '\r?\n') AS parts FROM crawl_files)
    )
)
SELECT file_path, body.line_no, len(body.fields) <= len(head.fields) AS fits,
    map(head.fields, list_resize(body.fields, len(head.fields))) AS field
FROM lines body JOIN lines head USING (file_path)
WHERE head.line_no = 1 AND body.line_no > 1 AND body.line != ''
