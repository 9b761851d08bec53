"""Email address helpers. Merges match exactly; only audits, repairs and erasure normalize."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)

# Maps each lowercase accented letter in the Latin, Greek and Cyrillic blocks to its base letter.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x2000)])
    if len(parts := unicodedata.normalize("NFD", letter)) > 1 and letter.islower()
}


def normalize_email(email: Column) -> Column:
    """Lowercase the email and trim leading and trailing spaces (U+0020 only)."""
    return lower(trim(email))


def address_key(email: Column) -> Column:
    """Return the normalized email, or null if it is blank and cannot identify a person."""
    return nullif(normalize_email(email), lit(""))


def email_match_key(email: Column) -> Column:
    """Build a fuzzy match key: lowercase, strip whitespace and accents, replace commas with dots.

    Returns null if the key is empty. Different people can share a key, so it only suggests a match.
    """
    stripped = regexp_replace(lower(email), r"[\s\p{Z}\p{M}]", "")
    key = translate(
        stripped, "," + "".join(_BASE_LETTERS), "." + "".join(_BASE_LETTERS.values())
    )
    # Fast path: most emails already equal their key, and one regex check is cheaper than cleaning.
    return nullif(
        when(email.rlike(r"\A[a-z0-9@._-]*+\z"), email).otherwise(key), lit("")
    )


def is_well_formed(email: Column) -> Column:
    """Check whether the trimmed email has exactly one ``@``, with text on both sides."""
    return trim(email).rlike(r"\A[^@]+@[^@]+\z")
