-- Monthly heating and cooling degree days per station against a 65 F base.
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
t AS (SELECT station_id, date, (tmax_c + tmin_c) / 2 AS t FROM daily WHERE tmax_c IS NOT NULL AND tmin_c IS NOT NULL)
SELECT station_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       sum(greatest(0.0::DOUBLE, (65.0::DOUBLE - 32) * 5 / 9 - t)) AS hdd,
       sum(greatest(0.0::DOUBLE, t - (65.0::DOUBLE - 32) * 5 / 9)) AS cdd, count(*) AS days
FROM t GROUP BY ALL
