-- Everything read from left_ctx and right_ctx of a table named contexts.
WITH matched AS (
    SELECT *, unnest(regexp_extract(left_ctx,
        replace(replace('(NAME) (TIME) (TIME) (NAME) (TIME) (NAME) (TIME) (.+)$',
            'NAME', '[A-Za-z][A-Za-z \-()''/&.]+?'), 'TIME', '\d\d:\d\d:\d\d'),
        ['f_your_station', 'f_start_arrival_time', 'f_start_departure_time', 'f_dest_station', 'f_dest_time',
         'f_end_station', 'f_end_arrival_time', 'f_rest']))
    FROM contexts
), typed AS (
    SELECT *, nullif(COLUMNS('^f_(.*)'), '') AS '\1',
        nullif(regexp_extract(f_rest, '(?i)EXPRESS TRAIN|LOCAL TRAINS|INTERCITY|MIXED|COMMUTER|SPECIAL'),
            '') AS train_type,
        trim(regexp_replace(regexp_replace(f_rest, '(?i)EXPRESS TRAIN|LOCAL TRAINS|INTERCITY|MIXED|COMMUTER|SPECIAL',
            '', 'g'),
            ' +', ' ', 'g'), ' ') AS untyped
    FROM matched
), dated AS (
    SELECT *, list_filter(
        ['Monday to Friday', 'Saturday and Sunday', 'Monday to Saturday', 'Monday to Sunday', 'Public Holidays',
         'Weekends', 'Weekdays', 'Saturday', 'Sunday', 'Daily', 'Mon-Fri'],
        lambda phrase: starts_with(lower(untyped), lower(phrase)))[1] AS frequency
    FROM typed
)
SELECT *,
    nullif(rtrim(ltrim(substr(untyped, coalesce(length(frequency), 0) + 1), ' '), ' -'), '') AS train_name,
    nullif(replace(trim(regexp_extract(right_ctx, '(?i)Available Classes:(.+?) Train ends at', 1), ' '), ' ,', ','), '')
        AS available_classes,
    nullif(regexp_extract(right_ctx, '(?i)Train ends at ([A-Z \-()/&.]+?) at (\d\d:\d\d:\d\d)', 1),
        '') AS train_ends_at,
    nullif(regexp_extract(right_ctx, '(?i)Train ends at ([A-Z \-()/&.]+?) at (\d\d:\d\d:\d\d)', 2),
        '') AS train_ends_time
FROM dated
