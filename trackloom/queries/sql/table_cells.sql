WITH found AS (
    SELECT DISTINCT page_id,
        regexp_extract_all({{_without_hidden}}, '(?is)<table\b.*?(?:</table>|$)') AS tables FROM stop_pages
), first_tables AS (
    SELECT page_id, regexp_split_to_array(tables[1], '(?i)<tr\b[^>]*>')[2:] AS table_rows FROM found
    WHERE len(list_filter(tables, lambda markup: {{_visible}} ILIKE '%arrival time%')) > 0
)
SELECT page_id, row_seq,
    list_transform(regexp_extract_all(table_row, '(?is)<td\b.*?</td>'), lambda markup: {{_visible}}) AS cells
FROM (SELECT page_id, unnest(table_rows) AS table_row, generate_subscripts(table_rows, 1) AS row_seq FROM first_tables)
