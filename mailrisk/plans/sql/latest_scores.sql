-- Current score per (msg_id, model): latest scored_at, then highest score, nulls last.
SELECT msg_id, model, scored_at, score
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY msg_id, model ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
  FROM verdict_log
) WHERE rn = 1
