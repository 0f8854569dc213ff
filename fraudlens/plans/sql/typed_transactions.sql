-- The transaction table typed: one timestamp from date and time, the birth date as a date.
SELECT ssn, cc_num, "first", "last", gender, street, city, state, zip, lat, long, city_pop, job,
       TRY_CAST(dob AS DATE) AS dob, acct_num, profile, trans_num, unix_time, category, amt, is_fraud, merchant,
       merch_lat, merch_long, CAST(trans_date || ' ' || trans_time AS TIMESTAMP) AS trans_ts
FROM card_transactions
