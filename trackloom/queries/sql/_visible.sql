-- Expression: the text that markup shows, on one line.
coalesce(trim(regexp_replace({{_decoded}}, '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' '), '')
