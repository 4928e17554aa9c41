-- Mail asking for credentials: any listed phrase as a plain substring of the raw lower-cased text.
WITH mail AS (
  SELECT DISTINCT msg_id, lower(coalesce(subject, '') || ' ' || coalesce(body, '')) AS low FROM mail_raw
)
SELECT msg_id, (contains(low, 'your password') OR contains(low, 'enter your password') OR contains(low, 'confirm your password') OR contains(low, 'verify your account') OR contains(low, 'verify your identity') OR contains(low, 'confirm your identity') OR contains(low, 'update your account') OR contains(low, 'log in to verify') OR contains(low, 'sign in to verify') OR contains(low, 'enter your credentials') OR contains(low, 'your username and password') OR contains(low, 'your pin') OR contains(low, 'social security') OR contains(low, 'ssn') OR contains(low, 'mot de passe') OR contains(low, 'vérifiez votre compte') OR contains(low, 'confirmez votre identité') OR contains(low, 'vos identifiants') OR contains(low, 'code confidentiel')) AS credential_request FROM mail
