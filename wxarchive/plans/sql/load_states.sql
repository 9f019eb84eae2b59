-- State dimension: every line of the state file, sliced and trimmed.
SELECT trim(substring(value, 1, 2)) AS state_code, trim(substring(value, 3, 63)) AS state FROM state_lines
