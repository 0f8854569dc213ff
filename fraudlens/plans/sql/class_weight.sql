-- Genuine over fraud rows in the train split; 1.0 when there is no fraud row.
WITH ranked AS (
    SELECT is_fraud,
           row_number() OVER (ORDER BY CAST(trans_date || ' ' || trans_time AS TIMESTAMP), trans_num) AS row_pos,
           count(*) OVER () AS n
    FROM card_transactions
),
counts AS (
    SELECT CAST(coalesce(sum(CASE WHEN is_fraud = 0 THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_negative,
           CAST(coalesce(sum(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_positive
    FROM ranked WHERE row_pos <= floor(n * 0.8)
)
SELECT n_negative, n_positive,
       CASE WHEN n_positive = 0 THEN 1.0 ELSE n_negative / n_positive END AS weight
FROM counts
