-- Verdict band and risk score of each current, non-null score.
WITH latest AS (
  SELECT msg_id, model, score FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM verdict_log) WHERE rn = 1
)
SELECT msg_id, model,
  CASE WHEN score > 0.60 THEN 'phishing' WHEN score > 0.35 THEN 'suspect' ELSE 'legitimate' END AS verdict,
  round(100 * score, 1) AS risk_score
FROM latest WHERE score IS NOT NULL
