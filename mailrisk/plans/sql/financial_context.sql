-- Financial bucket, highest risk first: bank alert, payment request, invoice, else none.
WITH mail AS (
  SELECT DISTINCT msg_id, lower(coalesce(subject, '') || ' ' || coalesce(body, '')) AS low FROM mail_raw
)
SELECT msg_id, CASE WHEN contains(low, 'account suspended') OR contains(low, 'account blocked') OR contains(low, 'account locked') OR contains(low, 'account will be suspended') OR contains(low, 'account has been blocked') OR contains(low, 'unusual activity') OR contains(low, 'suspicious activity') OR contains(low, 'unauthorized access') OR contains(low, 'account has been limited') OR contains(low, 'restore your account') OR contains(low, 'compte suspendu') OR contains(low, 'compte bloqué') OR contains(low, 'activité inhabituelle') OR contains(low, 'compte limité') THEN 'bank_alert'
  WHEN contains(low, 'pay now') OR contains(low, 'payment required') OR contains(low, 'customs fee') OR contains(low, 'outstanding payment') OR contains(low, 'wire transfer') OR contains(low, 'transfer funds') OR contains(low, 'release your') OR contains(low, 'to release') OR contains(low, 'settle your') OR contains(low, 'overdue payment') OR contains(low, 'payez maintenant') OR contains(low, 'frais de douane') OR contains(low, 'paiement requis') OR contains(low, 'virement') THEN 'payment_request'
  WHEN contains(low, 'invoice') OR contains(low, 'receipt') OR contains(low, 'your statement') OR contains(low, 'statement is ready') OR contains(low, 'billing statement') OR contains(low, 'order confirmation') OR contains(low, 'payment confirmation') OR contains(low, 'facture') OR contains(low, 'reçu') OR contains(low, 'relevé') OR contains(low, 'confirmation de commande') THEN 'invoice' ELSE 'none' END AS financial_context FROM mail
