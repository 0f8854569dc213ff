-- Gaussian kernel density per fraud label on 200 grid points, bandwidth s * n^(-1/5), for four features.
WITH timed AS (
    SELECT *, CAST(trans_date || ' ' || trans_time AS TIMESTAMP) AS trans_ts, row_number() OVER () AS row_tag
    FROM card_transactions
),
keyed AS (SELECT *, CAST(epoch(trans_ts) AS BIGINT) AS sec FROM timed),
windowed AS (
    SELECT is_fraud, amt,
           sec - lag(sec) OVER (PARTITION BY cc_num ORDER BY sec, trans_num, row_tag) AS gap,
           avg(amt) OVER (PARTITION BY cc_num ORDER BY sec, trans_num, row_tag
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hist,
           count(*) OVER (PARTITION BY cc_num ORDER BY sec RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
               AS tx_in_last_24h,
           count(*) OVER (PARTITION BY cc_num, category ORDER BY sec, trans_num, row_tag
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS category_tx_count
    FROM keyed
),
vals AS (
    SELECT 'log_amt_ratio' AS column_name, is_fraud, ln(1 + coalesce(amt / nullif(hist, 0), 0)) AS value
    FROM windowed
    UNION ALL SELECT 'log_time_since_last', is_fraud, ln(1 + coalesce(CAST(gap AS DOUBLE), 0)) FROM windowed
    UNION ALL SELECT 'tx_in_last_24h', is_fraud, CAST(tx_in_last_24h AS DOUBLE) FROM windowed
    UNION ALL SELECT 'category_tx_count', is_fraud, CAST(category_tx_count AS DOUBLE) FROM windowed
),
present AS (SELECT * FROM vals WHERE value IS NOT NULL AND is_fraud IS NOT NULL),
params AS (
    SELECT column_name, is_fraud, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h,
           min(value) AS lo, max(value) AS hi
    FROM present GROUP BY column_name, is_fraud
    HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
grid AS (
    SELECT p.*, g.i, (p.lo - 3 * p.h) + g.i * ((p.hi - p.lo + 6 * p.h) / 199.0) AS x
    FROM params p, range(200) AS g(i)
)
SELECT g.column_name, g.is_fraud, CAST(g.i AS BIGINT) AS i, any_value(g.x) AS x,
       sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h)) / sqrt(2 * pi())) / (any_value(g.n) * any_value(g.h))
           AS density
FROM grid g JOIN present v ON g.column_name = v.column_name AND g.is_fraud = v.is_fraud
GROUP BY g.column_name, g.is_fraud, g.i
