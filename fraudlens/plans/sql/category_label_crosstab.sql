-- Genuine and fraud counts per spend category.
SELECT category, CAST(sum(CASE WHEN is_fraud = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_genuine,
       CAST(sum(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_fraud
FROM card_transactions WHERE category IS NOT NULL AND is_fraud IS NOT NULL GROUP BY category
