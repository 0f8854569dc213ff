-- Feature table over card_transactions, written for DuckDB: the 26 input columns plus 16 derived ones.
WITH timed AS (
    SELECT *,
           CAST(trans_date || ' ' || trans_time AS TIMESTAMP) AS trans_ts,
           row_number() OVER () AS row_tag
    FROM card_transactions
),
based AS (
    SELECT *,
           CAST(epoch(trans_ts) AS BIGINT) AS sec,
           CAST(year(trans_ts) - year(CAST(dob AS DATE))
                - CASE WHEN month(trans_ts) * 100 + day(trans_ts)
                            < month(CAST(dob AS DATE)) * 100 + day(CAST(dob AS DATE))
                       THEN 1 ELSE 0 END AS BIGINT) AS age_at_tx,
           CAST(hour(trans_ts) AS BIGINT) AS hour_of_day,
           CAST(dayofweek(trans_ts) AS BIGINT) AS day_of_week,
           cos(radians(lat)) * cos(radians(merch_lat)) * cos(radians(merch_long) - radians(long))
               + sin(radians(lat)) * sin(radians(merch_lat)) AS cos_angle
    FROM timed
),
windowed AS (
    SELECT *,
           6371 * acos(CASE WHEN cos_angle > 1 THEN 1 WHEN cos_angle < -1 THEN -1 ELSE cos_angle END)
               AS distance_from_home_km,
           sec - lag(sec) OVER (PARTITION BY cc_num ORDER BY sec, trans_num, row_tag) AS time_since_last_tx_sec,
           count(*) OVER (PARTITION BY cc_num ORDER BY sec RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
               AS tx_in_last_24h,
           count(*) OVER (PARTITION BY cc_num ORDER BY sec RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW)
               AS tx_in_last_7d,
           avg(amt) OVER (PARTITION BY cc_num ORDER BY sec RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
               AS avg_amt_in_last_24h,
           avg(amt) OVER (PARTITION BY cc_num ORDER BY sec RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW)
               AS avg_amt_in_last_7d,
           avg(amt) OVER (PARTITION BY cc_num ORDER BY sec, trans_num, row_tag
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS avg_amt_historical,
           count(*) OVER (PARTITION BY cc_num, category ORDER BY sec, trans_num, row_tag
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS category_tx_count,
           count(*) OVER (PARTITION BY cc_num, merchant ORDER BY sec
                          RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS tx_with_same_merch_in_last_1h
    FROM based
)
SELECT ssn, cc_num, "first", "last", gender, street, city, state, zip, lat, long, city_pop, job, dob,
       acct_num, profile, trans_num, trans_date, trans_time, unix_time, category, amt, is_fraud, merchant,
       merch_lat, merch_long, trans_ts, age_at_tx, hour_of_day, day_of_week, distance_from_home_km,
       time_since_last_tx_sec,
       CAST(tx_in_last_24h AS BIGINT) AS tx_in_last_24h,
       CAST(tx_in_last_7d AS BIGINT) AS tx_in_last_7d,
       avg_amt_in_last_24h, avg_amt_in_last_7d,
       amt / nullif(avg_amt_in_last_7d, 0) AS ratio_to_avg_amt_in_last_7d,
       amt / nullif(avg_amt_in_last_24h, 0) AS ratio_to_avg_amt_in_last_24h,
       avg_amt_historical,
       amt / nullif(avg_amt_historical, 0) AS amt_ratio_to_avg,
       CAST(category_tx_count AS BIGINT) AS category_tx_count,
       CAST(tx_with_same_merch_in_last_1h AS BIGINT) AS tx_with_same_merch_in_last_1h
FROM windowed
