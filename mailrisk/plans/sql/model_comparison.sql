-- Agreement, mean score gap and each model's AUC on mail both deployed models scored.
WITH latest AS (
  SELECT msg_id, model, score FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
    FROM verdict_log) WHERE rn = 1
),
mail AS (SELECT DISTINCT msg_id, CASE WHEN label IS NULL THEN NULL WHEN label > 0 THEN 1 ELSE 0 END AS label FROM mail_raw),
both_ AS (
  SELECT a.msg_id, a.score AS s1, b.score AS s2, m.label
  FROM latest a JOIN latest b ON a.msg_id = b.msg_id AND a.model = 'stage1_v3' AND b.model = 'cascade_v2'
  LEFT JOIN mail m ON m.msg_id = a.msg_id
  WHERE a.score IS NOT NULL AND b.score IS NOT NULL
),
auc AS (
  SELECT
    sum(CASE WHEN p.s1 > n.s1 THEN 1.0 WHEN p.s1 = n.s1 THEN 0.5 ELSE 0 END) AS w1,
    sum(CASE WHEN p.s2 > n.s2 THEN 1.0 WHEN p.s2 = n.s2 THEN 0.5 ELSE 0 END) AS w2,
    count(*) AS pairs
  FROM both_ p JOIN both_ n ON p.label = 1 AND n.label = 0
)
SELECT count(*) AS n_both,
  coalesce(avg(CASE WHEN (s1 >= 0.35) = (s2 >= 0.50) THEN 1.0 ELSE 0.0 END), 0.0) AS agreement,
  avg(abs(s1 - s2)) AS mean_abs_diff,
  (SELECT CASE WHEN pairs > 0 THEN w1 / pairs END FROM auc) AS auc_stage1,
  (SELECT CASE WHEN pairs > 0 THEN w2 / pairs END FROM auc) AS auc_cascade
FROM both_
