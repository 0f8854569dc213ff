-- Transactions per spend category.
SELECT category, count(*) AS n
FROM card_transactions WHERE category IS NOT NULL AND is_fraud IS NOT NULL GROUP BY category
