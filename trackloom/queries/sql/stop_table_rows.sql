SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY row_seq) AS stop_seq, train_no,
    cells[1] AS arrival, cells[2] AS departure, cells[3] AS station
FROM {{table_cells}} JOIN (SELECT DISTINCT page_id, train_no FROM stop_pages) USING (page_id)
WHERE len(cells) >= 3 AND cells[1] NOT ILIKE 'arrival%' AND lower(cells[3]) != 'station'
