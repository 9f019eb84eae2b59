-- Repeated keys of the three dimensions, with row and distinct-row counts.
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
),
c AS (SELECT trim(substring(value, 1, 2)) AS country_code, trim(substring(value, 3, 63)) AS country FROM country_lines),
s AS (SELECT trim(substring(value, 1, 2)) AS state_code, trim(substring(value, 3, 63)) AS state FROM state_lines)
SELECT 'countries' AS table_name, country_code AS key_value, count(*) AS row_count,
       count(DISTINCT struct_pack(country_code, country)) AS distinct_rows
FROM c GROUP BY country_code HAVING count(*) > 1
UNION ALL
SELECT 'states', state_code, count(*), count(DISTINCT struct_pack(state_code, state)) FROM s GROUP BY state_code HAVING count(*) > 1
UNION ALL
SELECT 'stations', station_id, count(*),
       count(DISTINCT struct_pack(station_id, country_code, latitude, longitude, elevation, state_code, station_name, gsn_flag, hcn_crn_flag, wmo_id))
FROM station_rows GROUP BY station_id HAVING count(*) > 1
