-- Wettest day and longest dry spell per station and year.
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
rain AS (SELECT station_id, date, prcp_mm FROM daily WHERE prcp_mm IS NOT NULL),
wet AS (SELECT station_id, CAST(year(date) AS INTEGER) AS year, max(prcp_mm) AS max_prcp_mm FROM rain GROUP BY ALL),
wettest AS (
  SELECT w.station_id, w.year, w.max_prcp_mm, min(r.date) AS max_prcp_date
  FROM wet w JOIN rain r ON r.station_id IS NOT DISTINCT FROM w.station_id AND year(r.date) = w.year AND r.prcp_mm = w.max_prcp_mm
  GROUP BY ALL
),
dry AS (SELECT station_id, date, date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS anchor
        FROM rain WHERE prcp_mm = 0),
spells AS (SELECT station_id, min(date) AS start_date, count(*) AS days FROM dry GROUP BY station_id, anchor),
longest AS (SELECT station_id, CAST(year(start_date) AS INTEGER) AS year, max(days) AS d FROM spells GROUP BY ALL)
SELECT w.station_id, w.year, w.max_prcp_mm, w.max_prcp_date, CAST(coalesce(l.d, 0) AS INTEGER) AS longest_dry_spell_days
FROM wettest w LEFT JOIN longest l ON l.station_id IS NOT DISTINCT FROM w.station_id AND l.year = w.year
