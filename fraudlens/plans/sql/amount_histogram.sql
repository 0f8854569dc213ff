-- Amount counts per fraud label on 50 equal-width bins over the range of both labels.
WITH v AS (SELECT is_fraud, amt FROM card_transactions WHERE amt IS NOT NULL AND is_fraud IS NOT NULL),
b AS (SELECT min(amt) AS lo, max(amt) AS hi, (max(amt) - min(amt)) / 50 AS width FROM v),
binned AS (
    SELECT is_fraud, lo, width,
           CASE WHEN width = 0 THEN 1 ELSE least(greatest(CAST(floor((amt - lo) / width) AS BIGINT) + 1, 1), 50) END
               AS bin
    FROM v, b
)
SELECT is_fraud, CAST(bin AS BIGINT) AS bin, any_value(lo) + (bin - 1) * any_value(width) AS bin_start,
       any_value(lo) + bin * any_value(width) AS bin_end, count(*) AS n
FROM binned GROUP BY is_fraud, bin
