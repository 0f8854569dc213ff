-- Average precision and precision at 1, 3, 5 and 10 percent per model.
WITH scores AS (SELECT DISTINCT model, trans_num, score FROM holdout_scores),
labels AS (SELECT trans_num, any_value(is_fraud) AS is_fraud FROM card_transactions GROUP BY trans_num),
scored AS (SELECT s.model, s.trans_num, s.score, l.is_fraud FROM scores s JOIN labels l USING (trans_num)),
steps AS (SELECT model, score, count(*) AS n, sum(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS pos
          FROM scored GROUP BY model, score),
running AS (
    SELECT *, sum(n) OVER (PARTITION BY model ORDER BY score DESC) AS cn,
              sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS cp
    FROM steps
),
ap AS (SELECT model, CASE WHEN sum(pos) = 0 THEN 0.0 ELSE sum(pos * cp / cn) / sum(pos) END AS pr_auc
       FROM running GROUP BY model),
ranked AS (
    SELECT model, is_fraud, row_number() OVER (PARTITION BY model ORDER BY score DESC, trans_num) AS rk,
           count(*) OVER (PARTITION BY model) AS n
    FROM scored
),
pk AS (
    SELECT model,
           CASE WHEN floor(any_value(n) * 1 / 100) = 0 THEN 0.0 ELSE sum(CASE WHEN rk <= floor(n * 1 / 100) AND is_fraud = 1 THEN 1 ELSE 0 END) / floor(any_value(n) * 1 / 100) END AS p_at_1,
           CASE WHEN floor(any_value(n) * 3 / 100) = 0 THEN 0.0 ELSE sum(CASE WHEN rk <= floor(n * 3 / 100) AND is_fraud = 1 THEN 1 ELSE 0 END) / floor(any_value(n) * 3 / 100) END AS p_at_3,
           CASE WHEN floor(any_value(n) * 5 / 100) = 0 THEN 0.0 ELSE sum(CASE WHEN rk <= floor(n * 5 / 100) AND is_fraud = 1 THEN 1 ELSE 0 END) / floor(any_value(n) * 5 / 100) END AS p_at_5,
           CASE WHEN floor(any_value(n) * 10 / 100) = 0 THEN 0.0 ELSE sum(CASE WHEN rk <= floor(n * 10 / 100) AND is_fraud = 1 THEN 1 ELSE 0 END) / floor(any_value(n) * 10 / 100) END AS p_at_10
    FROM ranked GROUP BY model
)
SELECT ap.model, pr_auc, p_at_1, p_at_3, p_at_5, p_at_10 FROM ap JOIN pk USING (model)
