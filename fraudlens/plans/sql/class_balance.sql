-- Rows per fraud label and percentage shares.
SELECT is_fraud, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM card_transactions WHERE is_fraud IS NOT NULL GROUP BY is_fraud
