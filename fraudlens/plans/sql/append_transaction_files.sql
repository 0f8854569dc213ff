-- Stored transactions plus every loadable line of the drop, nothing merged.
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
),
loaded AS (
    SELECT CASE WHEN f[1] = '' THEN NULL ELSE f[1] END AS "ssn",
       TRY_CAST(CASE WHEN trim(f[2]) = '' THEN NULL ELSE trim(f[2]) END AS BIGINT) AS "cc_num",
       CASE WHEN f[3] = '' THEN NULL ELSE f[3] END AS "first",
       CASE WHEN f[4] = '' THEN NULL ELSE f[4] END AS "last",
       CASE WHEN f[5] = '' THEN NULL ELSE f[5] END AS "gender",
       CASE WHEN f[6] = '' THEN NULL ELSE f[6] END AS "street",
       CASE WHEN f[7] = '' THEN NULL ELSE f[7] END AS "city",
       CASE WHEN f[8] = '' THEN NULL ELSE f[8] END AS "state",
       TRY_CAST(CASE WHEN trim(f[9]) = '' THEN NULL ELSE trim(f[9]) END AS BIGINT) AS "zip",
       TRY_CAST(CASE WHEN trim(f[10]) = '' THEN NULL ELSE trim(f[10]) END AS DOUBLE) AS "lat",
       TRY_CAST(CASE WHEN trim(f[11]) = '' THEN NULL ELSE trim(f[11]) END AS DOUBLE) AS "long",
       TRY_CAST(CASE WHEN trim(f[12]) = '' THEN NULL ELSE trim(f[12]) END AS BIGINT) AS "city_pop",
       CASE WHEN f[13] = '' THEN NULL ELSE f[13] END AS "job",
       CASE WHEN f[14] = '' THEN NULL ELSE f[14] END AS "dob",
       TRY_CAST(CASE WHEN trim(f[15]) = '' THEN NULL ELSE trim(f[15]) END AS BIGINT) AS "acct_num",
       CASE WHEN f[16] = '' THEN NULL ELSE f[16] END AS "profile",
       CASE WHEN f[17] = '' THEN NULL ELSE f[17] END AS "trans_num",
       CASE WHEN f[18] = '' THEN NULL ELSE f[18] END AS "trans_date",
       CASE WHEN f[19] = '' THEN NULL ELSE f[19] END AS "trans_time",
       TRY_CAST(CASE WHEN trim(f[20]) = '' THEN NULL ELSE trim(f[20]) END AS BIGINT) AS "unix_time",
       CASE WHEN f[21] = '' THEN NULL ELSE f[21] END AS "category",
       TRY_CAST(CASE WHEN trim(f[22]) = '' THEN NULL ELSE trim(f[22]) END AS DOUBLE) AS "amt",
       TRY_CAST(CASE WHEN trim(f[23]) = '' THEN NULL ELSE trim(f[23]) END AS BIGINT) AS "is_fraud",
       CASE WHEN f[24] = '' THEN NULL ELSE f[24] END AS "merchant",
       TRY_CAST(CASE WHEN trim(f[25]) = '' THEN NULL ELSE trim(f[25]) END AS DOUBLE) AS "merch_lat",
       TRY_CAST(CASE WHEN trim(f[26]) = '' THEN NULL ELSE trim(f[26]) END AS DOUBLE) AS "merch_long"
    FROM parsed WHERE reason IS NULL
)
SELECT "ssn", "cc_num", "first", "last", "gender", "street", "city", "state", "zip", "lat", "long", "city_pop", "job", "dob", "acct_num", "profile", "trans_num", "trans_date", "trans_time", "unix_time", "category", "amt", "is_fraud", "merchant", "merch_lat", "merch_long" FROM card_transactions
UNION ALL
SELECT "ssn", "cc_num", "first", "last", "gender", "street", "city", "state", "zip", "lat", "long", "city_pop", "job", "dob", "acct_num", "profile", "trans_num", "trans_date", "trans_time", "unix_time", "category", "amt", "is_fraud", "merchant", "merch_lat", "merch_long" FROM loaded
