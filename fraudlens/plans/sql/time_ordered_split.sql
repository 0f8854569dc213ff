-- Position in (trans_ts, trans_num) order and split: the earliest floor(0.8 N) rows train.
WITH ranked AS (
    SELECT trans_num, CAST(trans_date || ' ' || trans_time AS TIMESTAMP) AS trans_ts,
           row_number() OVER (ORDER BY CAST(trans_date || ' ' || trans_time AS TIMESTAMP), trans_num) AS row_pos,
           count(*) OVER () AS n
    FROM card_transactions
)
SELECT trans_num, trans_ts, row_pos,
       CASE WHEN row_pos <= floor(n * 0.8) THEN 'train' ELSE 'holdout' END AS split
FROM ranked
