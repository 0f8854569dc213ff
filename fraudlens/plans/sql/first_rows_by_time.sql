-- The earliest 1,000,000 rows in (trans_ts, trans_num) order, with their position.
SELECT * FROM (
    SELECT *, row_number() OVER (ORDER BY CAST(trans_date || ' ' || trans_time AS TIMESTAMP), trans_num) AS row_pos
    FROM card_transactions
) WHERE row_pos <= 1000000
