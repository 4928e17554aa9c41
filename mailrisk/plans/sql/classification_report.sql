-- Per-class precision, recall, F1 and support per model, with macro and support-weighted averages.
WITH latest AS (
  SELECT msg_id, model, score FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM verdict_log) WHERE rn = 1
),
mail AS (SELECT DISTINCT msg_id, CASE WHEN label IS NULL THEN NULL WHEN label > 0 THEN 1 ELSE 0 END AS label FROM mail_raw),
pairs AS (
  SELECT l.model, m.label AS y,
    CASE WHEN l.score >= CASE WHEN l.model = 'stage1_v3' THEN 0.35 ELSE 0.50 END THEN 1 ELSE 0 END AS p
  FROM latest l JOIN mail m USING (msg_id)
  WHERE l.score IS NOT NULL AND m.label IS NOT NULL
),
c AS (
  SELECT model,
    sum(CASE WHEN p = 1 AND y = 1 THEN 1 ELSE 0 END)::DOUBLE AS tp, sum(CASE WHEN p = 1 AND y = 0 THEN 1 ELSE 0 END)::DOUBLE AS fp,
    sum(CASE WHEN p = 0 AND y = 1 THEN 1 ELSE 0 END)::DOUBLE AS fn, sum(CASE WHEN p = 0 AND y = 0 THEN 1 ELSE 0 END)::DOUBLE AS tn
  FROM pairs GROUP BY model
),
k AS (
  SELECT model, '1' AS row_name, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall, tp + fn AS support FROM c
  UNION ALL
  SELECT model, '0', CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END, tn + fp FROM c
),
kf AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM k
)
SELECT model, row_name, precision, recall, f1, support::BIGINT AS support FROM kf
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM kf GROUP BY model
UNION ALL
SELECT model, 'weighted avg',
  CASE WHEN sum(support) > 0 THEN sum(precision * support) / sum(support) ELSE 0 END,
  CASE WHEN sum(support) > 0 THEN sum(recall * support) / sum(support) ELSE 0 END,
  CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0 END,
  sum(support)::BIGINT
FROM kf GROUP BY model
