WITH features AS (
    SELECT *, row_number() OVER (PARTITION BY trans_num, copy_no ORDER BY batch_id DESC) AS age,
           count(*) OVER (PARTITION BY trans_num, copy_no) AS feature_rows
    FROM feature_batches
),
scores AS (
    SELECT *, row_number() OVER (PARTITION BY trans_num, copy_no ORDER BY batch_id DESC) AS age,
           count(*) OVER (PARTITION BY trans_num, copy_no) AS score_rows
    FROM score_batches
)
SELECT trans_num, copy_no, f.batch_id AS feature_batch_id,
       f.time_since_last_tx_sec, f.tx_in_last_24h, f.tx_in_last_7d, f.avg_amt_in_last_24h, f.avg_amt_in_last_7d,
       f.ratio_to_avg_amt_in_last_7d, f.ratio_to_avg_amt_in_last_24h, f.avg_amt_historical, f.amt_ratio_to_avg,
       f.category_tx_count, f.tx_with_same_merch_in_last_1h,
       s.batch_id AS score_batch_id, s.model, s.score,
       coalesce(f.feature_rows, 0) AS feature_rows, coalesce(s.score_rows, 0) AS score_rows
FROM (SELECT * FROM features WHERE age = 1) f
FULL JOIN (SELECT * FROM scores WHERE age = 1) s USING (trans_num, copy_no)
