-- Row count, column count and column names of the three stored tables.
SELECT 'card_transactions' AS table_name, count(*) AS n_rows, CAST(26 AS BIGINT) AS n_columns,
       'ssn,cc_num,first,last,gender,street,city,state,zip,lat,long,city_pop,job,dob,acct_num,profile,trans_num,trans_date,trans_time,unix_time,category,amt,is_fraud,merchant,merch_lat,merch_long'
           AS column_names
FROM card_transactions
UNION ALL
SELECT 'landing_lines', count(*), CAST(3 AS BIGINT), 'file_name,line_no,line' FROM landing_lines
UNION ALL
SELECT 'holdout_scores', count(*), CAST(3 AS BIGINT), 'model,trans_num,score' FROM holdout_scores
