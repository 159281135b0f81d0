SELECT page_id, option_seq, parts[1] AS value, parts[2] AS label
FROM (
    SELECT *, list_transform(
        [trim(regexp_extract(option, '(?i)^[^>]*?\svalue\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"'''), option],
        lambda markup: regexp_replace(coalesce({{_decoded}}, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS parts
    FROM (
        SELECT page_id, unnest(options) AS option, generate_subscripts(options, 1) AS option_seq
        FROM (
            SELECT page_id, regexp_extract_all(
                regexp_extract({{_without_hidden}},
                    '(?is)<select[^>]*?\sid\s*=\s*["'']?(?-i:startStation)["''\s>].*?(?:</select|$)'),
                '(?i)<option[^>]*>[^<]*') AS options
            FROM form_pages
        )
    )
)
