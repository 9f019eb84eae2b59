-- January mean snow depth per station and year against the station's long-term January mean.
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
d AS (SELECT station_id, date, sum(data_value) AS s, count(*) AS n FROM valid WHERE element = 'SNWD' AND month(date) = 1 GROUP BY ALL),
y AS (SELECT station_id, CAST(year(date) AS INTEGER) AS year, sum(s) / CAST(sum(n) AS DOUBLE) AS mean_depth_mm, count(*) AS days
      FROM d GROUP BY ALL),
q AS (SELECT * FROM y WHERE days * 100 >= 80 * 31),
nrm AS (SELECT station_id, avg(mean_depth_mm) AS normal_depth_mm FROM q GROUP BY station_id HAVING count(*) >= 3)
SELECT q.station_id, q.year, q.mean_depth_mm, nrm.normal_depth_mm, q.mean_depth_mm - nrm.normal_depth_mm AS anomaly_mm
FROM q JOIN nrm ON q.station_id = nrm.station_id
