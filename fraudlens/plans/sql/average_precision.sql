-- Average precision per model over distinct scores, ties forming one step.
WITH scores AS (SELECT DISTINCT model, trans_num, score FROM holdout_scores),
labels AS (SELECT trans_num, any_value(is_fraud) AS is_fraud FROM card_transactions GROUP BY trans_num),
scored AS (SELECT s.model, s.score, l.is_fraud FROM scores s JOIN labels l USING (trans_num)),
steps AS (SELECT model, score, count(*) AS n, sum(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS pos
          FROM scored GROUP BY model, score),
running AS (
    SELECT *, sum(n) OVER (PARTITION BY model ORDER BY score DESC) AS cn,
              sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS cp
    FROM steps
)
SELECT model, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(pos) AS BIGINT) AS n_fraud,
       CASE WHEN sum(pos) = 0 THEN 0.0 ELSE sum(pos * cp / cn) / sum(pos) END AS pr_auc
FROM running GROUP BY model
