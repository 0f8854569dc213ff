-- Data lines of the drop's transaction files that cannot be loaded, with the first failing check.
WITH parsed AS (
    SELECT file_name, line_no, line, f,
           CASE WHEN len(f) <> 26 THEN 'field_count'
                WHEN (trim(f[2]) <> '' AND NOT regexp_matches(trim(f[2]), '^-?[0-9]+$')) OR (trim(f[9]) <> '' AND NOT regexp_matches(trim(f[9]), '^-?[0-9]+$')) OR (trim(f[10]) <> '' AND NOT regexp_matches(trim(f[10]), '^-?[0-9]+(\.[0-9]+)?$')) OR (trim(f[11]) <> '' AND NOT regexp_matches(trim(f[11]), '^-?[0-9]+(\.[0-9]+)?$')) OR (trim(f[12]) <> '' AND NOT regexp_matches(trim(f[12]), '^-?[0-9]+$')) OR (trim(f[15]) <> '' AND NOT regexp_matches(trim(f[15]), '^-?[0-9]+$')) OR (trim(f[20]) <> '' AND NOT regexp_matches(trim(f[20]), '^-?[0-9]+$')) OR (trim(f[22]) <> '' AND NOT regexp_matches(trim(f[22]), '^-?[0-9]+(\.[0-9]+)?$')) OR (trim(f[23]) <> '' AND NOT regexp_matches(trim(f[23]), '^-?[0-9]+$')) OR (trim(f[25]) <> '' AND NOT regexp_matches(trim(f[25]), '^-?[0-9]+(\.[0-9]+)?$')) OR (trim(f[26]) <> '' AND NOT regexp_matches(trim(f[26]), '^-?[0-9]+(\.[0-9]+)?$')) THEN 'number'
                WHEN f[18] IS NULL OR NOT regexp_matches(f[18], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     OR try_strptime(f[18], '%Y-%m-%d') IS NULL THEN 'date'
                WHEN f[19] IS NULL OR NOT regexp_matches(f[19], '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') THEN 'time'
           END AS reason
    FROM (
        SELECT file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), '|') AS f
        FROM landing_lines
        WHERE line_no > 1 AND suffix(string_split(file_name, '/')[-1], '.csv')
          AND string_split(file_name, '/')[-1] <> 'customers.csv'
    )
)
SELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
