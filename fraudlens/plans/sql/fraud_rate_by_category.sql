-- Fraud rate in percent per spend category.
SELECT category, 100.0 * avg(is_fraud) AS rate_pct
FROM card_transactions WHERE category IS NOT NULL AND is_fraud IS NOT NULL GROUP BY category
