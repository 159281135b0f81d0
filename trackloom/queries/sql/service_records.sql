WITH pages AS (FROM route_pages), contexts AS {{_anchors}}
FROM {{_records}}
