-- Chunks of 5,000 rows in time order within the train split and within the holdout.
WITH ranked AS (
    SELECT is_fraud,
           row_number() OVER (ORDER BY CAST(trans_date || ' ' || trans_time AS TIMESTAMP), trans_num) AS row_pos,
           count(*) OVER () AS n
    FROM card_transactions
),
split AS (
    SELECT *, CAST(floor(n * 0.8) AS BIGINT) AS n_train FROM ranked
),
chunked AS (
    SELECT *,
           CASE WHEN row_pos <= n_train THEN 'train' ELSE 'holdout' END AS split,
           CAST(floor(CASE WHEN row_pos <= n_train THEN row_pos - 1 ELSE row_pos - n_train - 1 END / 5000) AS BIGINT)
               AS chunk_id
    FROM split
)
SELECT split, chunk_id, min(row_pos) AS first_row_pos, max(row_pos) AS last_row_pos, count(*) AS n_rows,
       CAST(sum(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_fraud
FROM chunked GROUP BY split, chunk_id
