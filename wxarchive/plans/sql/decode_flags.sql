-- Each observation with readable labels for its element and flags.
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
SELECT station_id, date, element, m_flag, q_flag, s_flag, source_file_path,
       CASE WHEN element = 'PRCP' THEN 'Precipitation (tenths of mm)' WHEN element = 'SNOW' THEN 'Snowfall (mm)' WHEN element = 'SNWD' THEN 'Snow depth (mm)' WHEN element = 'TMAX' THEN 'Maximum temperature (tenths of degrees C)' WHEN element = 'TMIN' THEN 'Minimum temperature (tenths of degrees C)' END AS element_label,
       CASE WHEN coalesce(trim(m_flag), '') = '' THEN 'no measurement information applicable' ELSE CASE WHEN m_flag = 'B' THEN 'precipitation total formed from two 12-hour totals' WHEN m_flag = 'D' THEN 'precipitation total formed from four six-hour totals' WHEN m_flag = 'H' THEN 'highest or lowest hourly temperature, or average of hourly values' WHEN m_flag = 'K' THEN 'converted from knots' WHEN m_flag = 'L' THEN 'temperature appears to be lagged' WHEN m_flag = 'O' THEN 'converted from oktas' WHEN m_flag = 'P' THEN 'missing presumed zero' WHEN m_flag = 'T' THEN 'trace of precipitation, snowfall, or snow depth' WHEN m_flag = 'W' THEN 'converted from 16-point WBAN code' END END AS m_flag_label,
       CASE WHEN coalesce(trim(q_flag), '') = '' THEN 'passed all quality checks' ELSE CASE WHEN q_flag = 'D' THEN 'failed duplicate check' WHEN q_flag = 'G' THEN 'failed gap check' WHEN q_flag = 'I' THEN 'failed internal consistency check' WHEN q_flag = 'K' THEN 'failed streak/frequent-value check' WHEN q_flag = 'L' THEN 'failed check on length of multiday period' WHEN q_flag = 'M' THEN 'failed mega-consistency check' WHEN q_flag = 'N' THEN 'failed naught check' WHEN q_flag = 'O' THEN 'failed climatological outlier check' WHEN q_flag = 'R' THEN 'failed lagged range check' WHEN q_flag = 'S' THEN 'failed spatial consistency check' WHEN q_flag = 'T' THEN 'failed temporal consistency check' WHEN q_flag = 'W' THEN 'temperature too warm for snow' WHEN q_flag = 'X' THEN 'failed bounds check' WHEN q_flag = 'Z' THEN 'flagged as a result of an official Datzilla investigation' END END AS q_flag_label,
       CASE WHEN coalesce(trim(s_flag), '') = '' THEN NULL ELSE CASE WHEN s_flag = '0' THEN 'U.S. Cooperative Summary of the Day' WHEN s_flag = 'A' THEN 'U.S. Automated Surface Observing System (ASOS)' WHEN s_flag = 'B' THEN 'U.S. ASOS data for October 2000 - December 2005' WHEN s_flag = 'C' THEN 'Environment Canada' WHEN s_flag = 'E' THEN 'European Climate Assessment and Dataset (ECA&D)' WHEN s_flag = 'G' THEN 'Official Global Climate Observing System (GCOS) or other government-supplied data' WHEN s_flag = 'M' THEN 'Monthly METAR Extract' WHEN s_flag = 'N' THEN 'Community Collaborative Rain, Hail, and Snow (CoCoRaHS)' WHEN s_flag = 'R' THEN 'NCEI Reference Network Database' WHEN s_flag = 'S' THEN 'Global Summary of the Day' END END AS s_flag_label
FROM weather
