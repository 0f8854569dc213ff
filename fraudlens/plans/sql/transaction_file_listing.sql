-- Transaction files of the landing drop with their line counts.
SELECT file_name, count(*) AS n_lines, count(*) - 1 AS n_data_lines
FROM landing_lines
WHERE suffix(string_split(file_name, '/')[-1], '.csv') AND string_split(file_name, '/')[-1] <> 'customers.csv'
GROUP BY file_name
