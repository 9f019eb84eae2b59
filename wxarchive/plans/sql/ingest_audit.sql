-- Per landed file: loadable or not, and counts of bad dates, values and unknown stations.
WITH files AS (
  SELECT file_path, header, file_modification_time, landed_at,
         list_filter(['ID','DATE','ELEMENT','DATA_VALUE','M_FLAG','Q_FLAG','S_FLAG','OBS_TIME'],
                     lambda c: NOT list_contains(list_transform(string_split(header, ','), lambda h: upper(trim(h))), c)) AS missing_columns
  FROM landed_files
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
ids AS (SELECT DISTINCT station_id FROM station_rows),
r AS (
  SELECT o.file_path,
         o.date IS NULL AS null_date,
         o.date IS NOT NULL AND NOT coalesce(regexp_full_match(o.date, '[0-9]{8}') AND try_strptime(o.date, '%Y%m%d') IS NOT NULL, false) AS bad_date,
         o.data_value IS NULL AS null_value,
         o.data_value IS NOT NULL AND NOT coalesce(regexp_full_match(o.data_value, '[+-]?[0-9]+') AND TRY_CAST(o.data_value AS BIGINT) IS NOT NULL, false) AS bad_value,
         o.id IS NOT NULL AND i.station_id IS NULL AS orphan
  FROM observation_rows o LEFT JOIN ids i ON o.id = i.station_id
)
SELECT f.file_path, len(f.missing_columns) = 0 AS loadable,
       count(r.file_path) AS row_count,
       count(*) FILTER (WHERE r.null_date) AS null_dates,
       count(*) FILTER (WHERE r.bad_date) AS bad_dates,
       count(*) FILTER (WHERE r.null_value) AS null_values,
       count(*) FILTER (WHERE r.bad_value) AS bad_values,
       count(*) FILTER (WHERE r.orphan) AS orphan_rows
FROM files f LEFT JOIN r ON r.file_path = f.file_path
GROUP BY f.file_path, f.missing_columns
