-- Exact nearest-rank 10th, 50th and 90th percentiles of daily highs per station and month.
WITH files AS (
  SELECT file_path, header, file_modification_time, landed_at,
         list_filter(['ID','DATE','ELEMENT','DATA_VALUE','M_FLAG','Q_FLAG','S_FLAG','OBS_TIME'],
                     lambda c: NOT list_contains(list_transform(string_split(header, ','), lambda h: upper(trim(h))), c)) AS missing_columns
  FROM landed_files
),
weather AS (
  SELECT r.id AS station_id,
         CASE WHEN regexp_full_match(r.date, '[0-9]{8}') THEN CAST(try_strptime(r.date, '%Y%m%d') AS DATE) END AS date,
         CASE WHEN regexp_full_match(r.data_value, '[+-]?[0-9]+') THEN TRY_CAST(r.data_value AS BIGINT) END AS data_value,
         r.m_flag, r.q_flag, r.s_flag, r.obs_time, r.element,
         r.file_path AS source_file_path, f.file_modification_time AS source_file_modification_time
  FROM observation_rows r JOIN files f ON r.file_path = f.file_path
  WHERE len(f.missing_columns) = 0
),
valid AS (
  SELECT * FROM weather
  WHERE date IS NOT NULL AND data_value IS NOT NULL AND coalesce(trim(q_flag), '') = ''
),
c AS (SELECT station_id, CAST(month(date) AS INTEGER) AS month, data_value AS v, count(*) AS cnt
      FROM valid WHERE element = 'TMAX' GROUP BY ALL),
w AS (SELECT *, sum(cnt) OVER (PARTITION BY station_id, month ORDER BY v ROWS UNBOUNDED PRECEDING) AS cum,
             sum(cnt) OVER (PARTITION BY station_id, month) AS n FROM c)
SELECT station_id, month, CAST(max(n) AS BIGINT) AS n_values,
       min(v) FILTER (WHERE cum * 10 >= n) / 10 AS p10_tmax_c,
       min(v) FILTER (WHERE cum * 2 >= n) / 10 AS p50_tmax_c,
       min(v) FILTER (WHERE cum * 10 >= n * 9) / 10 AS p90_tmax_c
FROM w GROUP BY station_id, month
