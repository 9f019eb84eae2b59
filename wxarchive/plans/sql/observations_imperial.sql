-- Each observation with its imperial value and unit.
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
)
SELECT station_id, date, element, data_value, q_flag, source_file_path,
       CASE WHEN element IN ('TMAX', 'TMIN') THEN (CAST(data_value AS DOUBLE) * 18 + 3200) / 100
            WHEN element = 'PRCP' THEN CAST(data_value AS DOUBLE) / 254
            WHEN element IN ('SNOW', 'SNWD') THEN CAST(data_value AS DOUBLE) / 25.4::DOUBLE END AS value,
       CASE WHEN element IN ('TMAX', 'TMIN') THEN 'F' WHEN element IN ('PRCP', 'SNOW', 'SNWD') THEN 'in' END AS unit
FROM weather
