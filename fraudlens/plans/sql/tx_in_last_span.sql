-- Trailing six-hour and one-hour transaction counts per card, both ends inclusive.
WITH keyed AS (
    SELECT trans_num, cc_num, CAST(trans_date || ' ' || trans_time AS TIMESTAMP) AS trans_ts,
           CAST(epoch(CAST(trans_date || ' ' || trans_time AS TIMESTAMP)) AS BIGINT) AS sec
    FROM card_transactions
)
SELECT trans_num, cc_num, trans_ts,
       CAST(count(*) OVER (PARTITION BY cc_num ORDER BY sec RANGE BETWEEN 21600 PRECEDING AND CURRENT ROW) AS BIGINT)
           AS tx_in_last_6h,
       CAST(count(*) OVER (PARTITION BY cc_num ORDER BY sec RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS BIGINT)
           AS tx_in_last_1h
FROM keyed
