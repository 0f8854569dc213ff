-- Fraud share among each model's top k percent (k = 1, 3, 5, 10), ties by trans_num ascending.
WITH scores AS (SELECT DISTINCT model, trans_num, score FROM holdout_scores),
labels AS (SELECT trans_num, any_value(is_fraud) AS is_fraud FROM card_transactions GROUP BY trans_num),
ranked AS (
    SELECT s.model, l.is_fraud,
           row_number() OVER (PARTITION BY s.model ORDER BY s.score DESC, s.trans_num) AS rk,
           count(*) OVER (PARTITION BY s.model) AS n
    FROM scores s JOIN labels l USING (trans_num)
),
ks AS (SELECT * FROM (VALUES (1.0), (3.0), (5.0), (10.0)) AS t(k)),
tops AS (
    SELECT model, CAST(k AS DOUBLE) AS k, CAST(floor(n * k / 100) AS BIGINT) AS n_top,
           sum(CASE WHEN rk <= floor(n * k / 100) AND is_fraud = 1 THEN 1 ELSE 0 END) AS hits
    FROM ranked, ks GROUP BY model, k, n
)
SELECT model, k, n_top, CASE WHEN n_top = 0 THEN 0.0 ELSE hits / n_top END AS precision FROM tops
