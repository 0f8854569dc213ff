-- Smoothed fraud rate of each transaction's category, learned on the earliest 80% of rows.
WITH ranked AS (
    SELECT trans_num, category, is_fraud,
           row_number() OVER (ORDER BY CAST(trans_date || ' ' || trans_time AS TIMESTAMP), trans_num) AS row_pos,
           count(*) OVER () AS n
    FROM card_transactions
),
parts AS (SELECT *, CASE WHEN row_pos <= floor(n * 0.8) THEN 'train' ELSE 'holdout' END AS split FROM ranked),
overall AS (SELECT count(*) FILTER (is_fraud = 1) / count(*) AS p FROM parts WHERE split = 'train'),
risks AS (
    SELECT category, (count(*) FILTER (is_fraud = 1) + 100 * any_value(p)) / (count(*) + 100) AS risk
    FROM parts, overall WHERE split = 'train' AND category IS NOT NULL GROUP BY category
)
SELECT row_pos, trans_num, split, category, coalesce(risk, p) AS category_risk
FROM parts LEFT JOIN risks USING (category), overall
