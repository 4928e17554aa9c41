-- Raw length, characters inside tags and their share, per mail.
WITH mail AS (
  SELECT DISTINCT msg_id, coalesce(subject, '') || ' ' || coalesce(body, '') AS raw FROM mail_raw
)
SELECT msg_id, length(raw) AS text_length,
  length(raw) - length(regexp_replace(raw, '<[^>]+>', '', 'g')) AS tag_chars,
  CASE WHEN length(raw) > 0 THEN round((length(raw) - length(regexp_replace(raw, '<[^>]+>', '', 'g'))) / length(raw), 3) ELSE 0.0 END AS html_ratio
FROM mail
