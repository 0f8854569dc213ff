-- Gap, 24-hour count and amount against the card's earlier mean, per transaction row.
WITH timed AS (
    SELECT *, CAST(trans_date || ' ' || trans_time AS TIMESTAMP) AS trans_ts, row_number() OVER () AS row_tag
    FROM card_transactions
),
keyed AS (SELECT *, CAST(epoch(trans_ts) AS BIGINT) AS sec FROM timed),
windowed AS (
    SELECT trans_num, cc_num, trans_ts, amt,
           sec - lag(sec) OVER (PARTITION BY cc_num ORDER BY sec, trans_num, row_tag) AS time_since_last_tx_sec,
           count(*) OVER (PARTITION BY cc_num ORDER BY sec RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
               AS tx_in_last_24h,
           avg(amt) OVER (PARTITION BY cc_num ORDER BY sec, trans_num, row_tag
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS avg_amt_historical
    FROM keyed
)
SELECT trans_num, cc_num, trans_ts, amt, time_since_last_tx_sec, CAST(tx_in_last_24h AS BIGINT) AS tx_in_last_24h,
       avg_amt_historical, amt / nullif(avg_amt_historical, 0) AS amt_ratio_to_avg
FROM windowed
