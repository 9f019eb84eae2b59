-- Yearly highest daily high and lowest daily low per station, with their earliest dates.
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
t AS (SELECT station_id, CAST(year(date) AS INTEGER) AS year, element, data_value, date FROM valid WHERE element IN ('TMAX', 'TMIN')),
ext AS (SELECT station_id, year, max(data_value) FILTER (WHERE element = 'TMAX') AS mx,
               min(data_value) FILTER (WHERE element = 'TMIN') AS mn FROM t GROUP BY ALL)
SELECT e.station_id, e.year, e.mx / 10 AS max_tmax_c,
       min(t.date) FILTER (WHERE t.element = 'TMAX' AND t.data_value = e.mx) AS max_tmax_date,
       e.mn / 10 AS min_tmin_c,
       min(t.date) FILTER (WHERE t.element = 'TMIN' AND t.data_value = e.mn) AS min_tmin_date
FROM ext e JOIN t ON t.station_id IS NOT DISTINCT FROM e.station_id AND t.year = e.year
GROUP BY e.station_id, e.year, e.mx, e.mn
