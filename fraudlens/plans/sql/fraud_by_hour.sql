-- Fraud rate in percent and row count per hour of the transaction time.
SELECT CAST(substr(trans_time, 1, 2) AS BIGINT) AS hour, 100.0 * avg(is_fraud) AS rate_pct, count(*) AS n
FROM card_transactions WHERE is_fraud IS NOT NULL GROUP BY 1
