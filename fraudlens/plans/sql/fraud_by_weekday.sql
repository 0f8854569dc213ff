-- Fraud rate and row count per weekday, all seven days, Monday first.
WITH days AS (
    SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5),
                          ('Saturday', 6), ('Sunday', 7)) AS d(day_name, day_index)
),
stats AS (
    SELECT isodow(CAST(trans_date AS DATE)) AS day_index, 100.0 * avg(is_fraud) AS rate_pct, count(*) AS n
    FROM card_transactions WHERE is_fraud IS NOT NULL GROUP BY 1
)
SELECT day_name, CAST(days.day_index AS INTEGER) AS day_index, rate_pct, n
FROM days LEFT JOIN stats ON days.day_index = stats.day_index
