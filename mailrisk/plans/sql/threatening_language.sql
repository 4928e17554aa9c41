-- Mail threatening suspension, closure, deletion or legal action.
WITH mail AS (
  SELECT DISTINCT msg_id, lower(coalesce(subject, '') || ' ' || coalesce(body, '')) AS low FROM mail_raw
)
SELECT msg_id, (contains(low, 'will be suspended') OR contains(low, 'will be closed') OR contains(low, 'will be terminated') OR contains(low, 'will be deleted') OR contains(low, 'permanently suspended') OR contains(low, 'legal action') OR contains(low, 'permanently closed') OR contains(low, 'lose access') OR contains(low, 'account closure') OR contains(low, 'sera suspendu') OR contains(low, 'sera fermé') OR contains(low, 'sera supprimé') OR contains(low, 'poursuites')) AS threatening FROM mail
