-- Isolation-forest scores flagged 1 when strictly positive.
SELECT trans_num, score, CAST(CASE WHEN score > 0 THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM (SELECT DISTINCT model, trans_num, score FROM holdout_scores WHERE model = 'isolation_forest')
