-- The first 10,000 rows of the whole table in time order.
SELECT row_pos, trans_num, is_fraud FROM (
    SELECT trans_num, is_fraud,
           row_number() OVER (ORDER BY CAST(trans_date || ' ' || trans_time AS TIMESTAMP), trans_num) AS row_pos
    FROM card_transactions
) WHERE row_pos <= 10000
