-- Smallest integer width holding each bigint column; 64 when the column has a NULL.
WITH s AS (
    SELECT 'cc_num' AS column_name, min(cc_num) AS min_value, max(cc_num) AS max_value,
           count(*) - count(cc_num) AS null_count FROM card_transactions
    UNION ALL SELECT 'zip', min(zip), max(zip), count(*) - count(zip) FROM card_transactions
    UNION ALL SELECT 'city_pop', min(city_pop), max(city_pop), count(*) - count(city_pop) FROM card_transactions
    UNION ALL SELECT 'acct_num', min(acct_num), max(acct_num), count(*) - count(acct_num) FROM card_transactions
    UNION ALL SELECT 'unix_time', min(unix_time), max(unix_time), count(*) - count(unix_time) FROM card_transactions
    UNION ALL SELECT 'is_fraud', min(is_fraud), max(is_fraud), count(*) - count(is_fraud) FROM card_transactions
)
SELECT column_name, min_value, max_value, CAST(null_count AS BIGINT) AS null_count,
       CAST(CASE WHEN null_count > 0 OR min_value IS NULL THEN 64
                 WHEN min_value >= -128 AND max_value <= 127 THEN 8
                 WHEN min_value >= -32768 AND max_value <= 32767 THEN 16
                 WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 32
                 ELSE 64 END AS INTEGER) AS width
FROM s
