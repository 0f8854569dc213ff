-- Header fields of each transaction file, raw and lower-cased with spaces turned into underscores.
WITH headers AS (
    SELECT file_name, string_split(regexp_replace(line, '\r$', ''), '|') AS names
    FROM landing_lines
    WHERE line_no = 1 AND suffix(string_split(file_name, '/')[-1], '.csv')
      AND string_split(file_name, '/')[-1] <> 'customers.csv'
),
fields AS (SELECT file_name, unnest(range(1, len(names) + 1)) AS position, names FROM headers)
SELECT file_name, CAST(position AS BIGINT) AS position, names[position] AS raw_name,
       replace(lower(names[position]), ' ', '_') AS column_name
FROM fields
