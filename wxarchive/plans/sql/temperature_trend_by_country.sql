-- Yearly mean of well-covered station mean highs per country, with its slope.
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
station_rows AS (
  SELECT trim(substring(value, 1, 11)) AS station_id,
         trim(substring(value, 1, 2)) AS country_code,
         TRY_CAST(substring(value, 13, 8) AS DOUBLE) AS latitude,
         TRY_CAST(substring(value, 22, 9) AS DOUBLE) AS longitude,
         TRY_CAST(substring(value, 32, 6) AS DOUBLE) AS elevation,
         trim(substring(value, 39, 2)) AS state_code,
         trim(substring(value, 42, 30)) AS station_name,
         trim(substring(value, 73, 3)) AS gsn_flag,
         trim(substring(value, 77, 3)) AS hcn_crn_flag,
         CASE WHEN regexp_full_match(trim(substring(value, 81, 5)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(substring(value, 81, 5)) AS INTEGER) END AS wmo_id,
         value AS line
  FROM station_lines
),
stations AS (
  SELECT * EXCLUDE (line, rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY line) AS rn FROM station_rows)
  WHERE rn = 1
),
per AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year, count(DISTINCT date) AS days, sum(data_value) AS s, count(*) AS n
  FROM valid WHERE element = 'TMAX' GROUP BY ALL
),
q AS (SELECT * FROM per WHERE days * 100 >= 80 * datediff('day', make_date(CAST(year AS BIGINT), 1, 1), make_date(CAST(year AS BIGINT) + 1, 1, 1))),
y AS (SELECT s.country_code, q.year, avg(q.s / CAST(q.n AS DOUBLE) / 10) AS mean_temp_c, count(*) AS station_count
      FROM q JOIN stations s ON q.station_id = s.station_id GROUP BY s.country_code, q.year)
SELECT country_code, year, mean_temp_c, station_count, CASE WHEN count(*) OVER (PARTITION BY country_code) > 1 THEN regr_slope(mean_temp_c, year) OVER (PARTITION BY country_code) END AS slope_c_per_year FROM y
