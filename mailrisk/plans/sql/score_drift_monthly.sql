-- Score level and verdict mix per model and UTC month of the current scores.
WITH latest AS (
  SELECT msg_id, model, scored_at, score FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM verdict_log) WHERE rn = 1
)
SELECT model, strftime(timezone('UTC', scored_at), '%Y-%m') AS month, count(*) AS n, avg(score) AS mean_score,
  avg(CASE WHEN score > 0.60 THEN 1.0 ELSE 0.0 END) AS phishing_share,
  avg(CASE WHEN score > 0.35 AND score <= 0.60 THEN 1.0 ELSE 0.0 END) AS suspect_share
FROM latest WHERE score IS NOT NULL
GROUP BY 1, 2
