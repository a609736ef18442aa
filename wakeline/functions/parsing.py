"""Lenient parsers for AIS report text fields. Malformed input returns null instead of raising.

Spark's casts accept formats that are invalid in a report (``7.1d``, hexadecimal floats, dates
without a time), so each parser validates the format before casting. Parsing is the largest cost
of most jobs, so the common format of a field is tried first, using a cheap regex as a fast path.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    replace,
    substring,
    substring_index,
    timestamp_seconds,
    translate,
    trim,
    when,
)

INTEGER_PATTERN = r"\+?[0-9]+(?:\.0*)?"
_SHORT_DIGITS_PATTERN = r"\A[0-9]{1,9}+\z"
_NON_DECIMAL_CHAR_PATTERN = "[^--9]"
_NUMBER_PATTERN = (
    r"[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))"
)
_NAN_PATTERN = "[+-]?(?i:nan)"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
)
_UNDERSCORED_DATE_PATTERN = "[0-9]{4}_[0-9]{2}_[0-9]{2}"
_HYPHENATED_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The publisher's two file name formats. In both, the date starts at the fifth character.
_STANDARD_FILE_NAME_PATTERN = (
    rf"\A(?:AIS_{_UNDERSCORED_DATE_PATTERN}|ais-{_HYPHENATED_DATE_PATTERN}\.csv\.zst\z)"
)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the text fully matches a regex, ignoring surrounding spaces."""
    return text.rlike(rf"\A *+{pattern} *+\z")


def parse_id(text: Column) -> Column:
    """Parse a vessel id as an integer from 0 to 2147483647. Also accepts ``+007`` and ``7.0``."""
    digits = when(text.rlike(_SHORT_DIGITS_PATTERN), text).when(
        matches_pattern(text, INTEGER_PATTERN), substring_index(text, ".", 1)
    )
    return digits.try_cast("int")


def parse_measure(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or infinity as a double."""
    is_castable = ~text.rlike(_NON_DECIMAL_CHAR_PATTERN) | matches_pattern(
        text, _NUMBER_PATTERN
    )
    return (
        when(is_castable, text)
        .when(matches_pattern(text, _NAN_PATTERN), "NaN")
        .try_cast("double")
    )


def parse_code(text: Column) -> Column:
    """Parse a number as an int, rounding half away from zero; null if it is out of range."""
    rounded = F.round(parse_measure(text)).try_cast("int")
    return when(text.rlike(_SHORT_DIGITS_PATTERN), text.try_cast("int")).otherwise(
        rounded
    )


def parse_time(text: Column) -> Column:
    """Parse ``year-month-day hour:minute:second``, with ``T`` or a space, as a UTC timestamp."""
    timestamp_ntz = when(
        matches_pattern(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
    # Subtracting two timestamp_ntz values makes the result independent of the session time zone.
    since_epoch = timestamp_ntz - lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("long"))


def file_date(name: Column) -> Column:
    """Extract the date from a file name: the first ``YYYY_MM_DD``, else the first ``YYYY-MM-DD``."""
    date_text = (
        when(name.rlike(_STANDARD_FILE_NAME_PATTERN), substring(name, 5, 10))
        .when(
            name.rlike(_UNDERSCORED_DATE_PATTERN),
            regexp_extract(name, _UNDERSCORED_DATE_PATTERN, 0),
        )
        .otherwise(regexp_extract(name, _HYPHENATED_DATE_PATTERN, 0))
    )
    # Spark accepts the nonexistent year 0000, so replace it to make the cast return null.
    sanitized_text = replace(date_text, lit("0000"), lit("none"))
    return replace(sanitized_text, lit("_"), lit("-")).try_cast("date")


def fold_text(text: Column) -> Column:
    """Normalise identity text for comparison: trim, uppercase ASCII letters, map blanks to null."""
    normalised = translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)
    return when(trim(text) != "", normalised)
