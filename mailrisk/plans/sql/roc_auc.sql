-- Exact ROC AUC per model by brute force over (positive, negative) pairs; ties count one half.
WITH latest AS (
  SELECT msg_id, model, score FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM verdict_log) WHERE rn = 1
),
mail AS (SELECT DISTINCT msg_id, CASE WHEN label IS NULL THEN NULL WHEN label > 0 THEN 1 ELSE 0 END AS label FROM mail_raw),
pairs AS (
  SELECT l.model, m.label, l.score FROM latest l JOIN mail m USING (msg_id)
  WHERE l.score IS NOT NULL AND m.label IS NOT NULL
),
counts AS (
  SELECT model, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n_pos, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n_neg
  FROM pairs GROUP BY model
),
wins AS (
  SELECT p.model, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w
  FROM pairs p JOIN pairs n ON p.model = n.model AND p.label = 1 AND n.label = 0
  GROUP BY p.model
)
SELECT c.model, c.n_pos, c.n_neg,
  CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN w.w / (c.n_pos * c.n_neg) END AS auc
FROM counts c LEFT JOIN wins w USING (model)
