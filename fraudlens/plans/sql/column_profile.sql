-- Type and non-NULL count of each transaction column, with the row count.
    SELECT CAST(1 AS BIGINT) AS position, 'ssn' AS column_name, 'string' AS data_type, count("ssn") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(2 AS BIGINT) AS position, 'cc_num' AS column_name, 'bigint' AS data_type, count("cc_num") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(3 AS BIGINT) AS position, 'first' AS column_name, 'string' AS data_type, count("first") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(4 AS BIGINT) AS position, 'last' AS column_name, 'string' AS data_type, count("last") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(5 AS BIGINT) AS position, 'gender' AS column_name, 'string' AS data_type, count("gender") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(6 AS BIGINT) AS position, 'street' AS column_name, 'string' AS data_type, count("street") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(7 AS BIGINT) AS position, 'city' AS column_name, 'string' AS data_type, count("city") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(8 AS BIGINT) AS position, 'state' AS column_name, 'string' AS data_type, count("state") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(9 AS BIGINT) AS position, 'zip' AS column_name, 'bigint' AS data_type, count("zip") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(10 AS BIGINT) AS position, 'lat' AS column_name, 'double' AS data_type, count("lat") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(11 AS BIGINT) AS position, 'long' AS column_name, 'double' AS data_type, count("long") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(12 AS BIGINT) AS position, 'city_pop' AS column_name, 'bigint' AS data_type, count("city_pop") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(13 AS BIGINT) AS position, 'job' AS column_name, 'string' AS data_type, count("job") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(14 AS BIGINT) AS position, 'dob' AS column_name, 'string' AS data_type, count("dob") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(15 AS BIGINT) AS position, 'acct_num' AS column_name, 'bigint' AS data_type, count("acct_num") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(16 AS BIGINT) AS position, 'profile' AS column_name, 'string' AS data_type, count("profile") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(17 AS BIGINT) AS position, 'trans_num' AS column_name, 'string' AS data_type, count("trans_num") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(18 AS BIGINT) AS position, 'trans_date' AS column_name, 'string' AS data_type, count("trans_date") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(19 AS BIGINT) AS position, 'trans_time' AS column_name, 'string' AS data_type, count("trans_time") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(20 AS BIGINT) AS position, 'unix_time' AS column_name, 'bigint' AS data_type, count("unix_time") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(21 AS BIGINT) AS position, 'category' AS column_name, 'string' AS data_type, count("category") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(22 AS BIGINT) AS position, 'amt' AS column_name, 'double' AS data_type, count("amt") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(23 AS BIGINT) AS position, 'is_fraud' AS column_name, 'bigint' AS data_type, count("is_fraud") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(24 AS BIGINT) AS position, 'merchant' AS column_name, 'string' AS data_type, count("merchant") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(25 AS BIGINT) AS position, 'merch_lat' AS column_name, 'double' AS data_type, count("merch_lat") AS non_null, count(*) AS n_rows FROM card_transactions
    UNION ALL
    SELECT CAST(26 AS BIGINT) AS position, 'merch_long' AS column_name, 'double' AS data_type, count("merch_long") AS non_null, count(*) AS n_rows FROM card_transactions
