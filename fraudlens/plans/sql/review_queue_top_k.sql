-- Each model's top 1 percent of scored transactions, highest score first, ties by trans_num.
WITH scores AS (SELECT DISTINCT model, trans_num, score FROM holdout_scores),
ranked AS (
    SELECT model, trans_num, score,
           row_number() OVER (PARTITION BY model ORDER BY score DESC, trans_num) AS rank,
           count(*) OVER (PARTITION BY model) AS n
    FROM scores
)
SELECT model, rank, trans_num, score FROM ranked WHERE rank <= floor(n * 1.0 / 100)
