"""Strict parsers for dirty values. Each returns null for invalid input and never raises.

Spark's built-in casts are too lenient: they accept `2024` as a date and `1d` as a number.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_ID = "UNKNOWN"

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"
_US_DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from `text`."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether `text` is null, empty or only whitespace."""
    return text.isNull() | (
        ~_has_graphic_ascii_ends(text) & (trim_whitespace(text) == "")
    )


def series_id(text: Column) -> Column:
    """Normalize a store or item id: trim it, or return `UNKNOWN` if blank. Case and inner spaces are preserved."""
    return (
        F.when(_has_graphic_ascii_ends(text), text)
        .when(trim_whitespace(text) != "", trim_whitespace(text))
        .otherwise(UNKNOWN_ID)
    )


def finite_or_null(number: Column) -> Column:
    """Return `number`, or null if it is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def parse_plain_decimal(text: Column) -> Column:
    """Parse `text` as a finite number with optional sign, fraction and exponent."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def decimal_number(text: Column) -> Column:
    """Parse `text` like `parse_plain_decimal`, but allow surrounding whitespace."""
    # Fast path: most quantities are a single digit, which needs no trimming or regex match.
    single_digit = F.when(
        (F.octet_length(text) == 1) & text.between("0", "9"),
        text.try_cast("int").cast("double"),
    )
    return F.coalesce(
        single_digit,
        parse_plain_decimal(text),
        parse_plain_decimal(trim_whitespace(text)),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse `text` as a valid calendar date in the form `2024-03-05` or `2024-3-5`."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def sale_date(text: Column) -> Column:
    """Parse `text` as a valid calendar date in year-month-day or month/day/year format."""
    year = F.substring_index(text, "/", -1)
    month_and_day = F.substring_index(text, "/", 2)
    iso_text = F.concat_ws("-", year, F.replace(month_and_day, F.lit("/"), F.lit("-")))
    return F.when(~text.contains("/"), parse_iso_date(text)).when(
        text.rlike(_US_DATE_PATTERN), iso_text.try_cast("date")
    )


def _has_graphic_ascii_ends(text: Column) -> Column:
    """Check whether `text` starts and ends with visible ASCII. Most ids do, and this is far cheaper than trimming."""
    last_byte = F.substring(text.cast("binary"), -1, 1)
    return text.between("!", "~") & last_byte.between(b"!", b"~")
