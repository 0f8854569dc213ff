-- Quartiles, 1.5 IQR whiskers and outlier counts of amount, distance from home and age, per fraud label.
WITH timed AS (
    SELECT is_fraud, amt, dob, lat, long, merch_lat, merch_long,
           CAST(trans_date || ' ' || trans_time AS TIMESTAMP) AS trans_ts
    FROM card_transactions
    WHERE is_fraud IS NOT NULL
),
derived AS (
    SELECT is_fraud, amt,
           cos(radians(lat)) * cos(radians(merch_lat)) * cos(radians(merch_long) - radians(long))
               + sin(radians(lat)) * sin(radians(merch_lat)) AS cos_angle,
           year(trans_ts) - year(TRY_CAST(dob AS DATE))
               - CASE WHEN month(trans_ts) * 100 + day(trans_ts)
                           < month(TRY_CAST(dob AS DATE)) * 100 + day(TRY_CAST(dob AS DATE))
                      THEN 1 ELSE 0 END AS age_at_tx
    FROM timed
),
vals AS (
    SELECT 'amt' AS column_name, is_fraud, amt AS value FROM derived
    UNION ALL
    SELECT 'distance_from_home_km', is_fraud,
           6371 * acos(CASE WHEN cos_angle > 1 THEN 1 WHEN cos_angle < -1 THEN -1 ELSE cos_angle END) FROM derived
    UNION ALL
    SELECT 'age_at_tx', is_fraud, CAST(age_at_tx AS DOUBLE) FROM derived
),
present AS (SELECT * FROM vals WHERE value IS NOT NULL),
quartiles AS (
    SELECT column_name, is_fraud, count(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM present GROUP BY column_name, is_fraud
),
fenced AS (
    SELECT p.column_name, p.is_fraud, p.value,
           q.q1 - 1.5 * (q.q3 - q.q1) AS lo_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS hi_fence
    FROM present p JOIN quartiles q ON p.column_name = q.column_name AND p.is_fraud = q.is_fraud
),
whiskers AS (
    SELECT column_name, is_fraud,
           min(CASE WHEN value >= lo_fence AND value <= hi_fence THEN value END) AS lower_whisker,
           max(CASE WHEN value >= lo_fence AND value <= hi_fence THEN value END) AS upper_whisker,
           CAST(sum(CASE WHEN value < lo_fence OR value > hi_fence THEN 1 ELSE 0 END) AS BIGINT) AS n_outliers
    FROM fenced GROUP BY column_name, is_fraud
)
SELECT q.column_name, q.is_fraud, q.n, q.q1, q.median, q.q3, w.lower_whisker, w.upper_whisker, w.n_outliers
FROM quartiles q JOIN whiskers w ON q.column_name = w.column_name AND q.is_fraud = w.is_fraud
