SELECT page_id, prices[1] AS price_1st_rs, prices[2] AS price_2nd_rs, prices[3] AS price_3rd_rs,
    prices IS DISTINCT FROM [plain.price_1st_rs, plain.price_2nd_rs, plain.price_3rd_rs] AS was_misread
FROM (
    SELECT page_id, list_transform(['1st', '2nd', '3rd'], lambda class: try_cast(replace(regexp_extract(
        text, 'Ticket Prices.*?(?i:' || class || ' Class) (\d+(?:,\d\d\d)*(?:\.\d+)?)', 1), ',',
        '') AS DOUBLE)) AS prices
    FROM {{page_text}}
)
JOIN {{page_fares}} plain USING (page_id)
