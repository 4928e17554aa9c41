-- Mail with an impersonal greeting anywhere in the raw lower-cased text.
WITH mail AS (
  SELECT DISTINCT msg_id, lower(coalesce(subject, '') || ' ' || coalesce(body, '')) AS low FROM mail_raw
)
SELECT msg_id, (contains(low, 'dear customer') OR contains(low, 'dear user') OR contains(low, 'dear member') OR contains(low, 'dear client') OR contains(low, 'valued customer') OR contains(low, 'dear account holder') OR contains(low, 'dear sir/madam') OR contains(low, 'cher client') OR contains(low, 'cher utilisateur') OR contains(low, 'madame, monsieur')) AS generic_greeting FROM mail
