"""Column predicates and normalisation functions for raw strings."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# An opening brace followed by a closing one on the same line.
PLACEHOLDER_PATTERN = r"\{[^{}\n]*+\}"
# Unicode whitespace plus the four ASCII separator control characters.
BLANK_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
NULL_KEY_PART = "_null_"


def named(name: str) -> Column:
    """Return the column with this exact name, which may contain dots or backticks."""
    return F.col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Return ``name`` as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match; unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def has_placeholder(text: Column) -> Column:
    """Check for an unfilled template placeholder such as ``{MISSING}``; false for null."""
    return text.isNotNull() & text.contains("{") & text.rlike(PLACEHOLDER_PATTERN)


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only whitespace."""
    # Skip the regex in the common case where the string starts with a visible ASCII character.
    return text.isNull() | (~text.between("!", "~") & matches(text, BLANK_PATTERN))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters."""
    return ascii_lower(F.trim(text))


def format_mask(text: Column) -> Column:
    """Replace each run of digits with ``9`` and each run of letters with ``a``."""
    return F.regexp_replace(
        F.regexp_replace(text, r"[\p{L}\p{M}]+", "a"), "[0-9]+", "9"
    )


def customer_key(email: Column) -> Column:
    """Return the normalised email as the customer key, or null if it has no ``@``."""
    return F.when(email.contains("@"), normalise(email))


def surrogate_key(*parts: Column) -> Column:
    """Return the MD5 hash of the parts joined by ``-``, replacing nulls with a sentinel."""
    coalesced_parts = [
        F.coalesce(part.cast("string"), F.lit(NULL_KEY_PART)) for part in parts
    ]
    return F.md5(F.concat_ws("-", *coalesced_parts))


def differs(left: Column, right: Column) -> Column:
    """Compare two columns for null-safe inequality."""
    return ~left.eqNullSafe(right)


def concat_matching_labels(conditions: Mapping[str, Column], separator: str) -> Column:
    """Concatenate, in order, the labels whose condition is true; return null if none is."""
    matching_labels = [
        F.when(condition, label) for label, condition in conditions.items()
    ]
    return empty_to_null(F.concat_ws(separator, *matching_labels))
