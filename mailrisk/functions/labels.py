"""Label mapping: raw class values of any type to 1 (phishing), 0 (legitimate) or null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailrisk.functions.text import WHITESPACE_CLASS

# Words that mean phishing, after trimming and lower-casing.
PHISHING_WORDS = ("phishing", "phish", "spam", "fraud", "malicious", "phishing email", "1", "true", "yes")

# Words that mean legitimate, after trimming and lower-casing.
LEGIT_WORDS = ("legitimate", "legit", "ham", "safe", "normal", "benign", "safe email", "0", "false", "no")

# Candidate text and label column names, highest priority first, matched ignoring case.
TEXT_CANDIDATES = ("text", "body", "email", "content", "message", "Email Text", "email_text")
LABEL_CANDIDATES = ("label", "labels", "class", "type", "Email Type", "target", "is_phishing")


def label_from_number(c: Column) -> Column:
    """Numbers: above 0 gives 1, else 0; null stays null."""
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c > 0, F.lit(1)).otherwise(F.lit(0))


def label_from_word(c: Column) -> Column:
    """Strings: trimmed and lower-cased, then the word table; unknown words give null."""
    w = F.lower(F.regexp_replace(c, f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", ""))
    return (
        F.when(w.isin(*PHISHING_WORDS), F.lit(1))
        .when(w.isin(*LEGIT_WORDS), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def label_from_bool(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c, F.lit(1)).otherwise(F.lit(0))


def pick_column(columns, candidates) -> str | None:
    """First candidate that names one of ``columns`` ignoring case; the table's own name."""
    by_lower = {}
    for name in columns:
        by_lower.setdefault(name.lower(), name)
    for cand in candidates:
        if cand.lower() in by_lower:
            return by_lower[cand.lower()]
    return None
