-- Distinct stations in each of the 50 U.S. states, with the state name.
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
stations AS (
  SELECT * EXCLUDE (line, rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY line) AS rn FROM station_rows)
  WHERE rn = 1
),
state_rows AS (
  SELECT trim(substring(value, 1, 2)) AS state_code, trim(substring(value, 3, 63)) AS state, value AS line
  FROM state_lines
),
states AS (
  SELECT state_code, state
  FROM (SELECT *, row_number() OVER (PARTITION BY state_code ORDER BY line) AS rn FROM state_rows)
  WHERE rn = 1 AND state_code <> ''
)
SELECT s.state_code, t.state, count(DISTINCT s.station_id) AS station_count
FROM stations s LEFT JOIN states t ON s.state_code = t.state_code
WHERE s.country_code = 'US' AND s.state_code IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY')
GROUP BY s.state_code, t.state
