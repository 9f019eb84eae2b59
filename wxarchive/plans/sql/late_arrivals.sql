-- Files landed after a file modified more than 7 days later.
WITH o AS (
  SELECT file_path, landed_at, file_modification_time,
         max(file_modification_time) OVER (ORDER BY landed_at, file_path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
  FROM landed_files
)
SELECT file_path, landed_at, file_modification_time, newest_seen,
       CAST((epoch_us(newest_seen) - epoch_us(file_modification_time)) // 86400000000 AS INTEGER) AS lag_days,
       (SELECT count(*) FROM observation_rows r WHERE r.file_path = o.file_path) AS row_count
FROM o WHERE epoch_us(newest_seen) - epoch_us(file_modification_time) > 7 * 86400000000
