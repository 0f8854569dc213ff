-- Summary statistics of the amount per fraud label.
SELECT is_fraud, count(amt) AS count, avg(amt) AS mean,
       CASE WHEN count(amt) < 2 THEN NULL ELSE stddev_samp(amt) END AS std, min(amt) AS min,
       quantile_cont(amt, 0.25) AS p25, quantile_cont(amt, 0.5) AS p50, quantile_cont(amt, 0.75) AS p75,
       max(amt) AS max
FROM card_transactions WHERE is_fraud IS NOT NULL AND amt IS NOT NULL GROUP BY is_fraud
