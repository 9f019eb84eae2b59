-- Per country: stations, stations with 80% daily-high coverage over 1991-2020, and their share.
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
country_rows AS (
  SELECT trim(substring(value, 1, 2)) AS country_code, trim(substring(value, 3, 63)) AS country, value AS line
  FROM country_lines
),
countries AS (
  SELECT country_code, country
  FROM (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY line) AS rn FROM country_rows)
  WHERE rn = 1
),
ids AS (SELECT DISTINCT station_id FROM station_rows),
els AS (SELECT unnest(['TMAX']) AS element),
obs AS (
  SELECT station_id, element, count(DISTINCT date) AS observed_days, min(date) AS first_date, max(date) AS last_date
  FROM valid WHERE element IN (SELECT element FROM els) AND date BETWEEN DATE '1991-01-01' AND DATE '2020-12-31' GROUP BY station_id, element
),
coverage AS (
  SELECT i.station_id, e.element, coalesce(o.observed_days, 0) AS observed_days, CAST(10958 AS BIGINT) AS expected_days,
         coalesce(o.observed_days, 0) / CAST(10958 AS DOUBLE) AS coverage, o.first_date, o.last_date
  FROM ids i CROSS JOIN els e LEFT JOIN obs o ON o.station_id = i.station_id AND o.element = e.element
),
g AS (SELECT s.country_code, count(*) AS station_count, count(*) FILTER (WHERE c.observed_days * 100 >= 80 * c.expected_days) AS complete_count
      FROM coverage c JOIN stations s ON c.station_id = s.station_id GROUP BY s.country_code)
SELECT g.country_code, n.country, g.station_count, g.complete_count, g.complete_count / CAST(g.station_count AS DOUBLE) AS complete_share
FROM g LEFT JOIN countries n ON g.country_code = n.country_code
