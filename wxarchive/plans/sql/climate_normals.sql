-- Monthly 1991-2020 normals of daily high and low where coverage reaches 80%.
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
daily AS (
  SELECT station_id, date,
         avg(data_value) FILTER (WHERE element = 'TMAX') / 10 AS tmax_c,
         avg(data_value) FILTER (WHERE element = 'TMIN') / 10 AS tmin_c,
         avg(data_value) FILTER (WHERE element = 'PRCP') / 10 AS prcp_mm,
         CAST(avg(data_value) FILTER (WHERE element = 'SNOW') AS DOUBLE) AS snow_mm,
         CAST(avg(data_value) FILTER (WHERE element = 'SNWD') AS DOUBLE) AS snwd_mm
  FROM valid
  WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')
  GROUP BY station_id, date
),
normals AS (
  SELECT station_id, month,
         CASE WHEN nt * 100 >= 80 * (CASE month WHEN 2 THEN 848 WHEN 4 THEN 900 WHEN 6 THEN 900 WHEN 9 THEN 900 WHEN 11 THEN 900 ELSE 930 END) THEN t END AS normal_tmax_c,
         CASE WHEN nl * 100 >= 80 * (CASE month WHEN 2 THEN 848 WHEN 4 THEN 900 WHEN 6 THEN 900 WHEN 9 THEN 900 WHEN 11 THEN 900 ELSE 930 END) THEN l END AS normal_tmin_c
  FROM (SELECT station_id, CAST(month(date) AS INTEGER) AS month, avg(tmax_c) AS t, count(tmax_c) AS nt,
               avg(tmin_c) AS l, count(tmin_c) AS nl
        FROM daily WHERE date BETWEEN DATE '1991-01-01' AND DATE '2020-12-31' GROUP BY ALL)
)
SELECT * FROM normals WHERE normal_tmax_c IS NOT NULL OR normal_tmin_c IS NOT NULL
