-- Urgency phrase hits in the raw lower-cased text of each mail (each list entry counts, 'expire' twice).
WITH mail AS (
  SELECT DISTINCT msg_id, lower(coalesce(subject, '') || ' ' || coalesce(body, '')) AS low FROM mail_raw
),
hits AS (
  SELECT msg_id, (
    (contains(low, 'urgent'))::INT + (contains(low, 'immediately'))::INT + (contains(low, 'as soon as possible'))::INT
    + (contains(low, 'asap'))::INT + (contains(low, 'act now'))::INT + (contains(low, 'right away'))::INT
    + (contains(low, 'expire'))::INT + (contains(low, 'expires'))::INT + (contains(low, 'expiring'))::INT
    + (contains(low, 'last chance'))::INT + (contains(low, 'within 24 hours'))::INT + (contains(low, 'within 24h'))::INT
    + (contains(low, '24 hours'))::INT + (contains(low, 'limited time'))::INT + (contains(low, 'final notice'))::INT
    + (contains(low, 'immédiat'))::INT + (contains(low, 'dès que possible'))::INT + (contains(low, 'expire'))::INT
    + (contains(low, 'dernier avertissement'))::INT + (contains(low, 'sous 24h'))::INT + (contains(low, 'dès maintenant'))::INT
  ) AS hits FROM mail
)
SELECT msg_id, hits, round(least(1.0, hits / 3.0), 3) AS urgency FROM hits
