-- Distinct stations per country code on the station lines, with the country name.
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
country_rows AS (
  SELECT trim(substring(value, 1, 2)) AS country_code, trim(substring(value, 3, 63)) AS country, value AS line
  FROM country_lines
),
countries AS (
  SELECT country_code, country
  FROM (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY line) AS rn FROM country_rows)
  WHERE rn = 1
)
SELECT s.country_code, c.country, count(DISTINCT s.station_id) AS station_count
FROM station_rows s LEFT JOIN countries c ON s.country_code = c.country_code
GROUP BY s.country_code, c.country
