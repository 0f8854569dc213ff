-- Count, mean, sample std, min, interpolated quartiles and max of amount and coordinates.
WITH v AS (
    SELECT 'amt' AS column_name, amt AS value FROM card_transactions
    UNION ALL SELECT 'lat', lat FROM card_transactions
    UNION ALL SELECT 'long', long FROM card_transactions
    UNION ALL SELECT 'merch_lat', merch_lat FROM card_transactions
    UNION ALL SELECT 'merch_long', merch_long FROM card_transactions
)
SELECT column_name, count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) < 2 THEN NULL ELSE stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM v WHERE value IS NOT NULL GROUP BY column_name
