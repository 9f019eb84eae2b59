-- Country dimension: every line of the country file, sliced and trimmed.
SELECT trim(substring(value, 1, 2)) AS country_code, trim(substring(value, 3, 63)) AS country FROM country_lines
