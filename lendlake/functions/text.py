"""Text normalization and matching. Case and trailing spaces are ignored; accents and other whitespace are not."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, rtrim


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces for comparison, grouping and sorting."""
    return lower(rtrim(text))


def normalize_text_or_null(text: Column | str) -> Column:
    """Normalize text, mapping blank strings to null since they are not valid keys."""
    return nullif(normalize_text(text), lit(""))


def text_matches(text: Column | str, value: str) -> Column:
    """Return whether ``text`` equals ``value`` after normalization. Null never matches."""
    return normalize_text(text) == normalize_text(lit(value))
