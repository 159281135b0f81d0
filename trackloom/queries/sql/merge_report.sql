SELECT file_path, coalesce(lines, 0) AS n_lines, n_lines - coalesce(accepted, 0) AS n_rejected,
    coalesce(accepted, 0) - coalesce(kept, 0) AS n_repeated, coalesce(kept, 0) AS n_kept
FROM crawl_files
LEFT JOIN (SELECT file_path, count(*) AS lines FROM {{_csv_lines}} GROUP BY ALL) USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS accepted FROM {{shard_glob_scan}} GROUP BY ALL) USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS kept FROM {{merge_shards}} GROUP BY ALL) USING (file_path)
WHERE file_path LIKE '%.partial.csv'
