-- Share of days with at least 1 mm of precipitation per station and calendar month, with its coverage.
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
rain AS (SELECT station_id, date, prcp_mm FROM daily WHERE prcp_mm IS NOT NULL AND station_id IS NOT NULL),
span AS (SELECT station_id, min(year(date)) AS first, max(year(date)) AS last FROM rain GROUP BY station_id),
calendar AS (
  SELECT station_id, month(day) AS month, count(*) AS expected_days
  FROM (SELECT station_id, unnest(generate_series(make_date(first, 1, 1), make_date(last, 12, 31), INTERVAL 1 DAY)) AS day FROM span)
  GROUP BY ALL
),
observed AS (
  SELECT station_id, month(date) AS month, count(*) FILTER (WHERE prcp_mm >= 1) AS wet_days, count(*) AS days_observed
  FROM rain GROUP BY ALL
)
SELECT station_id, CAST(month AS INTEGER) AS month, wet_days, days_observed, expected_days,
       wet_days / days_observed AS wet_share, days_observed / expected_days AS coverage
FROM observed JOIN calendar USING (station_id, month)
