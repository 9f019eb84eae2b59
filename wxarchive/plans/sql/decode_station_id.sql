-- Country, network code and name, local id and network number of each distinct station id.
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
SELECT DISTINCT station_id, substring(station_id, 1, 2) AS country_code, substring(station_id, 3, 1) AS network_code,
       CASE substring(station_id, 3, 1) WHEN '0' THEN 'unspecified' WHEN '1' THEN 'CoCoRaHS' WHEN 'C' THEN 'U.S. Cooperative Network' WHEN 'E' THEN 'ECA&D' WHEN 'M' THEN 'World Meteorological Organization' WHEN 'N' THEN 'National Meteorological or Hydrological Center' WHEN 'R' THEN 'U.S. Interagency Remote Automatic Weather Station (RAWS)' WHEN 'S' THEN 'U.S. Natural Resources Conservation Service SNOTEL' WHEN 'W' THEN 'WBAN' END AS network_name,
       substring(station_id, 4, 8) AS local_id,
       CASE substring(station_id, 3, 1) WHEN 'C' THEN right(station_id, 6) WHEN 'M' THEN right(station_id, 5)
            WHEN 'W' THEN right(station_id, 5) END AS network_number
FROM station_rows
