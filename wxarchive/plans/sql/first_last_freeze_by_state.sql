-- Median last spring frost and first autumn frost per U.S. state and decade, as days of the year.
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
frosts AS (
  SELECT station_id, year(date) AS year, count(*) AS days,
         dayofyear(max(date) FILTER (WHERE tmin_c <= 0 AND month(date) < 7)) AS spring,
         dayofyear(min(date) FILTER (WHERE tmin_c <= 0 AND month(date) >= 7)) AS autumn
  FROM daily WHERE tmin_c IS NOT NULL GROUP BY ALL
)
SELECT s.state_code, CAST(f.year // 10 * 10 AS INTEGER) AS decade,
       median(spring) AS median_last_spring_day, median(autumn) AS median_first_autumn_day,
       count(*) AS station_years, count(spring) AS spring_frosts, count(autumn) AS autumn_frosts
FROM frosts f JOIN stations s ON f.station_id = s.station_id
WHERE s.country_code = 'US' AND s.state_code IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY')
  AND 100 * f.days >= 80 * dayofyear(make_date(f.year, 12, 31))
GROUP BY s.state_code, decade
