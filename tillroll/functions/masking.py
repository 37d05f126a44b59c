"""Pseudonymisation of customer contact columns.

The email digest is unsalted, so it links a customer across tables without
showing the address; it is pseudonymisation, not anonymisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip

# Text hashed in place of a missing email, so every missing email shares one digest.
NULL_EMAIL_TOKEN = "<null>"
PHONE_MASK = "XXXXXX"


def hash_email(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the stripped, lower-cased email."""
    normalized = F.lower(strip(F.col(c) if isinstance(c, str) else c))
    return F.sha2(F.coalesce(normalized, F.lit(NULL_EMAIL_TOKEN)), 256)


def mask_phone(c: Column | str) -> Column:
    """``XXXXXX`` plus the last four digits when more than four digits remain, else ``XXXXXX``."""
    digits = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^0-9]", "")
    return F.when(F.length(digits) > 4, F.concat(F.lit(PHONE_MASK), F.right(digits, F.lit(4)))).otherwise(
        F.lit(PHONE_MASK)
    )
