"""Trimming and normalising free text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; null becomes ''."""
    return F.coalesce(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def remove_commas(text: Column | str) -> Column:
    """Remove all commas."""
    return F.replace(text, F.lit(","), F.lit(""))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def role_name(relationship: Column | str) -> Column:
    """Lowercase a role, then collapse and trim ASCII spaces."""
    return F.trim(F.regexp_replace(F.lower(relationship), " +", " "))


def normalize_name(owner: Column | str) -> Column:
    """Lowercase a name, remove periods and commas, then collapse and trim whitespace."""
    unpunctuated = F.translate(F.lower(owner), ".,", "")
    return F.trim(F.regexp_replace(unpunctuated, f"[{WHITE_SPACE}]+", " "))
