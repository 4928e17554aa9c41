"""Word lists for the wording signals, in English and French.

They match as plain substrings of the lower-cased text, with no word boundaries,
so 'ssn' also matches 'classname'. Lists, not sets: 'expire' appears twice in the
urgency list and overlapping entries add up, which the urgency score relies on.
"""

# Urgency and time-pressure phrases (21 entries, 'expire' twice).
URGENCY = (
    "urgent", "immediately", "as soon as possible", "asap", "act now",
    "right away", "expire", "expires", "expiring", "last chance",
    "within 24 hours", "within 24h", "24 hours", "limited time", "final notice",
    "immédiat", "dès que possible", "expire", "dernier avertissement",
    "sous 24h", "dès maintenant",
)

# Requests for passwords, identity checks or other credentials.
CREDENTIAL = (
    "your password", "enter your password", "confirm your password",
    "verify your account", "verify your identity", "confirm your identity",
    "update your account", "log in to verify", "sign in to verify",
    "enter your credentials", "your username and password", "your pin",
    "social security", "ssn",
    "mot de passe", "vérifiez votre compte", "confirmez votre identité",
    "vos identifiants", "code confidentiel",
)

# Financial buckets, highest risk first: bank alerts.
BANK_ALERT = (
    "account suspended", "account blocked", "account locked",
    "account will be suspended", "account has been blocked",
    "unusual activity", "suspicious activity", "unauthorized access",
    "account has been limited", "restore your account",
    "compte suspendu", "compte bloqué", "activité inhabituelle",
    "compte limité",
)

# Financial buckets: payment requests.
PAYMENT_REQUEST = (
    "pay now", "payment required", "customs fee", "outstanding payment",
    "wire transfer", "transfer funds", "release your", "to release",
    "settle your", "overdue payment",
    "payez maintenant", "frais de douane", "paiement requis", "virement",
)

# Financial buckets: invoices and statements.
INVOICE = (
    "invoice", "receipt", "your statement", "statement is ready",
    "billing statement", "order confirmation", "payment confirmation",
    "facture", "reçu", "relevé", "confirmation de commande",
)

# Impersonal greetings.
GENERIC_GREETING = (
    "dear customer", "dear user", "dear member", "dear client",
    "valued customer", "dear account holder", "dear sir/madam",
    "cher client", "cher utilisateur", "madame, monsieur",
)

# Threats of suspension, closure, deletion or legal action.
THREAT = (
    "will be suspended", "will be closed", "will be terminated",
    "will be deleted", "permanently suspended", "legal action",
    "permanently closed", "lose access", "account closure",
    "sera suspendu", "sera fermé", "sera supprimé", "poursuites",
)

# Parcels, deliveries, tracking and customs.
DELIVERY = (
    "package", "parcel", "delivery", "shipment", "tracking", "customs",
    "could not be delivered", "delivery attempt",
    "colis", "livraison", "suivi", "douane", "n'a pas pu être livré",
)

# Financial buckets in priority order.
FINANCIAL_BUCKETS = (
    ("bank_alert", BANK_ALERT),
    ("payment_request", PAYMENT_REQUEST),
    ("invoice", INVOICE),
)

# The eight lexicons by name, as audited for class bias.
LEXICONS = (
    ("urgency", URGENCY),
    ("credential", CREDENTIAL),
    ("bank_alert", BANK_ALERT),
    ("payment_request", PAYMENT_REQUEST),
    ("invoice", INVOICE),
    ("generic_greeting", GENERIC_GREETING),
    ("threat", THREAT),
    ("delivery", DELIVERY),
)
