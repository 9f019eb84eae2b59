-- Station dimension, unparsable numbers as NULL: every line of the station file.
WITH station_rows AS (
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
)
SELECT * EXCLUDE (line) FROM station_rows
