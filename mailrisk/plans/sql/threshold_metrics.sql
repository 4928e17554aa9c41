-- Accuracy, precision, recall and F1 per model at 0.35, 0.50 and 0.60 (zero denominators give 0).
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
c AS (
  SELECT model, t.threshold,
    sum(CASE WHEN score >= t.threshold AND label = 1 THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN score >= t.threshold AND label = 0 THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN score < t.threshold AND label = 1 THEN 1 ELSE 0 END) AS fn,
    sum(CASE WHEN score < t.threshold AND label = 0 THEN 1 ELSE 0 END) AS tn
  FROM pairs, (VALUES (0.35::DOUBLE), (0.50::DOUBLE), (0.60::DOUBLE)) t(threshold)
  GROUP BY model, t.threshold
),
m AS (
  SELECT model, threshold, tp + fp + fn + tn AS n,
    CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0 END AS accuracy,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
  FROM c
)
SELECT model, threshold, n, accuracy, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM m
