-- Brier score and recall at 0.35 per model over current scores of labelled mail.
WITH latest AS (
  SELECT msg_id, model, score FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM verdict_log) WHERE rn = 1
),
mail AS (SELECT DISTINCT msg_id, CASE WHEN label IS NULL THEN NULL WHEN label > 0 THEN 1 ELSE 0 END AS label FROM mail_raw),
pairs AS (
  SELECT l.model, m.label, l.score FROM latest l JOIN mail m USING (msg_id)
  WHERE l.score IS NOT NULL AND m.label IS NOT NULL
)
SELECT model, count(*) AS n, avg((score - label) * (score - label)) AS brier,
  CASE WHEN sum(label) > 0 THEN sum(CASE WHEN label = 1 AND score >= 0.35 THEN 1 ELSE 0 END) / sum(label) ELSE 0 END AS recall_at_035
FROM pairs GROUP BY model
