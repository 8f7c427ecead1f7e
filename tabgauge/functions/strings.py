"""Column expressions for classifying and normalising strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    lower,
    regexp_replace,
    replace,
    trim,
    when,
)

ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"

# Common placeholders for missing values.
NULL_LIKE_STRINGS = ("none", "null", "nan", "na")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def base_form(text: Column) -> Column:
    """Return the text's alphanumeric characters in lowercase, or the original if it has none."""
    stripped = regexp_replace(text, f"{NON_ALPHANUMERIC_PATTERN}++", "")
    # The dotted capital I is the only letter that reintroduces a combining mark when lowercased.
    lowercased = lower(replace(stripped, lit("İ"), lit("i")))
    return when(_has_alphanumeric(text), lowercased).otherwise(text)


def only_symbols(text: Column) -> Column:
    """Check whether the text is non-empty and has no alphanumeric characters."""
    return (text != "") & ~_has_alphanumeric(text)


def looks_numeric(text: Column) -> Column:
    """Check whether the trimmed text is a plain decimal number.

    A cast would be too permissive: it also accepts ``7d``, ``nan`` and ``Infinity``.
    """
    return is_full_match(trim(text), DECIMAL_PATTERN)


def spells_missing(text: Column) -> Column:
    """Check whether the text is empty or normalises to one of ``NULL_LIKE_STRINGS``."""
    separator = f"{NON_ALPHANUMERIC_PATTERN}*+"
    null_pattern = "|".join(separator.join(word) for word in NULL_LIKE_STRINGS)
    return is_full_match(text, f"|{separator}(?i:{null_pattern}){separator}")


def format_decimal(number: Column) -> Column:
    """Format a number with four decimal places, preserving nulls."""
    return when(number.isNotNull(), format_string("%.4f", number))


def format_percent(percent: Column) -> Column:
    """Format a percentage with two decimal places and a percent sign, preserving nulls."""
    return when(percent.isNotNull(), format_string("%.2f%%", percent))


def _has_alphanumeric(text: Column) -> Column:
    # Fast path: most strings start with a lowercase letter or digit; range checks avoid decoding.
    return (
        text.between("a", "z")
        | text.between("0", "9")
        | text.rlike(ALPHANUMERIC_PATTERN)
    )
