-- Precision, recall and F1 per model at a fixed threshold and at the lowest score with at most k percent of rows above it.
WITH scores AS (SELECT DISTINCT model, trans_num, score FROM holdout_scores),
labels AS (SELECT trans_num, any_value(is_fraud) AS is_fraud FROM card_transactions GROUP BY trans_num),
rows AS (SELECT s.model, s.score, l.is_fraud FROM scores s JOIN labels l USING (trans_num)),
sizes AS (SELECT model, count(*) AS n, count(*) FILTER (is_fraud = 1) AS n_fraud FROM rows GROUP BY model),
above AS (SELECT model, score, rank() OVER (PARTITION BY model ORDER BY score DESC) - 1 AS n_above FROM rows),
rules AS (
    SELECT model, 'fixed' AS rule, CASE WHEN model = 'isolation_forest' THEN 0.0 ELSE 0.5 END::DOUBLE AS threshold FROM sizes
    UNION ALL
    SELECT model, 'top_' || k, min(score) FROM above JOIN sizes USING (model), (VALUES (1), (3), (5), (10)) AS t(k)
    WHERE n_above <= floor(n * k / 100) GROUP BY model, k
),
flagged AS (
    SELECT model, rule, threshold, count(*) FILTER (score > threshold) AS n_flagged,
           count(*) FILTER (score > threshold AND is_fraud = 1) AS n_hit
    FROM rules JOIN rows USING (model) GROUP BY ALL
)
SELECT model, rule, threshold, n_flagged, n_hit,
       CASE WHEN n_flagged = 0 THEN 0.0 ELSE n_hit / n_flagged END AS precision,
       CASE WHEN n_fraud = 0 THEN 0.0 ELSE n_hit / n_fraud END AS recall,
       CASE WHEN n_flagged + n_fraud = 0 THEN 0.0 ELSE 2 * n_hit / (n_flagged + n_fraud) END AS f1
FROM flagged JOIN sizes USING (model)
