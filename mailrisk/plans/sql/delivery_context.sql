-- Mail about parcels, deliveries, tracking or customs.
WITH mail AS (
  SELECT DISTINCT msg_id, lower(coalesce(subject, '') || ' ' || coalesce(body, '')) AS low FROM mail_raw
)
SELECT msg_id, (contains(low, 'package') OR contains(low, 'parcel') OR contains(low, 'delivery') OR contains(low, 'shipment') OR contains(low, 'tracking') OR contains(low, 'customs') OR contains(low, 'could not be delivered') OR contains(low, 'delivery attempt') OR contains(low, 'colis') OR contains(low, 'livraison') OR contains(low, 'suivi') OR contains(low, 'douane') OR contains(low, 'n''a pas pu être livré')) AS delivery FROM mail
