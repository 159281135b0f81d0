-- Each anchor with its wide contexts, and with the contexts that stop at its neighbours.
SELECT * EXCLUDE (gaps, hits, place),
    regexp_extract(hits[anchor_seq], '\d+') AS train_no,
    trim(right(left(text, place), 1200), ' ') AS left_ctx,
    substr(text, place + length(hits[anchor_seq]) + 1, 600) AS right_ctx,
    trim(right(gaps[anchor_seq], 1200), ' ') AS own_left_ctx,
    left(gaps[anchor_seq + 1], 600) AS own_right_ctx
FROM (
    SELECT *, (sum(length(gaps[anchor_seq]) + length(hits[anchor_seq])) OVER (PARTITION BY page_id ORDER BY anchor_seq)
        - length(hits[anchor_seq]))::BIGINT AS place
    FROM (
        SELECT *, unnest(generate_series(1, len(hits))) AS anchor_seq
        FROM (
            SELECT *, regexp_split_to_array(text, '(?i)Train No: ?\d+') AS gaps,
                regexp_extract_all(text, '(?i)Train No: ?\d+') AS hits
            FROM {{_texts}}
        )
    )
)
