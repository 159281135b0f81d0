-- Expression: markup with each tag made a space and its entities decoded.
array_to_string(list_transform(
    regexp_extract_all(regexp_replace(markup, '</?[A-Za-z](?:"[^"]*"|''[^'']*''|[^>"''])*>', ' ', 'g'),
        '&#?\w+;|&|[^&]+'),
    lambda token: CASE
        WHEN regexp_full_match(token, '&#\d+;') THEN chr(token[3:-2]::INTEGER)
        WHEN regexp_full_match(token, '(?i)&#x[0-9a-f]+;') THEN chr(('0x' || token[4:-2])::INTEGER)
        ELSE coalesce(MAP {
            '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160),
            '&copy;': chr(169), '&middot;': chr(183), '&Eacute;': chr(201)
        }[token], token)
    END), '')
