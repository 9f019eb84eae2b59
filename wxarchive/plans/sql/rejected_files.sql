-- Landed files whose header lacks a required column, with the missing names.
WITH files AS (
  SELECT file_path, header, file_modification_time, landed_at,
         list_filter(['ID','DATE','ELEMENT','DATA_VALUE','M_FLAG','Q_FLAG','S_FLAG','OBS_TIME'],
                     lambda c: NOT list_contains(list_transform(string_split(header, ','), lambda h: upper(trim(h))), c)) AS missing_columns
  FROM landed_files
)
SELECT f.file_path, f.header, f.missing_columns,
       (SELECT count(*) FROM observation_rows o WHERE o.file_path = f.file_path) AS row_count
FROM files f WHERE len(f.missing_columns) > 0
