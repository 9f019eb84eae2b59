-- Every declared column of the four published tables with its type, comment and OK or MISSING.
WITH declared(table_name, column_name, data_type, pos) AS (
  VALUES ('countries', 'country_code', 'string', 0),
         ('countries', 'country', 'string', 1),
         ('states', 'state_code', 'string', 2),
         ('states', 'state', 'string', 3),
         ('stations', 'station_id', 'string', 4),
         ('stations', 'country_code', 'string', 5),
         ('stations', 'latitude', 'double', 6),
         ('stations', 'longitude', 'double', 7),
         ('stations', 'elevation', 'double', 8),
         ('stations', 'state_code', 'string', 9),
         ('stations', 'station_name', 'string', 10),
         ('stations', 'gsn_flag', 'string', 11),
         ('stations', 'hcn_crn_flag', 'string', 12),
         ('stations', 'wmo_id', 'int', 13),
         ('weather', 'station_id', 'string', 14),
         ('weather', 'date', 'date', 15),
         ('weather', 'data_value', 'bigint', 16),
         ('weather', 'm_flag', 'string', 17),
         ('weather', 'q_flag', 'string', 18),
         ('weather', 's_flag', 'string', 19),
         ('weather', 'obs_time', 'string', 20),
         ('weather', 'element', 'string', 21),
         ('weather', 'source_file_path', 'string', 22),
         ('weather', 'source_file_modification_time', 'timestamp', 23),
         ('weather', 'ingested_at', 'timestamp', 24)
),
docs AS (
  SELECT DISTINCT table_name, column_name, comment FROM table_docs
  WHERE column_name IS NOT NULL AND comment IS NOT NULL
)
SELECT d.table_name, d.column_name, d.data_type, c.comment,
       CASE WHEN coalesce(c.comment, '') <> '' THEN 'OK' ELSE 'MISSING' END AS status
FROM declared d LEFT JOIN docs c ON c.table_name = d.table_name AND c.column_name = d.column_name
