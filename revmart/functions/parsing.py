"""Strict text parsers for billing exports, as Spark Column expressions.

Billing exports arrive as text with blanks, stray spaces, currency signs and
thousands separators.  Each parser accepts exactly one well-formed shape and
turns anything else into NULL, so bad values never fail a job and never pass
as numbers.  Everything here compiles to built-in expressions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# The patterns end with \z, as $ would also match before a final line terminator.
# A plain decimal number: optional minus sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# A plain integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# Calendar date and date-time shapes used by the exports.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


# Characters stripped by trim_ws: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def col_of(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strips ASCII white space from both ends."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """'' becomes NULL; every other value, white space included, is kept."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def is_blank(c: Column | str) -> Column:
    """True for NULL, '' and white-space-only text."""
    c = col_of(c)
    return c.isNull() | (trim_ws(c) == F.lit(""))


def is_plain_decimal(c: Column | str) -> Column:
    """True for trimmed text that is a plain decimal number."""
    return trim_ws(c).rlike(PLAIN_DECIMAL)


def parse_money(c: Column | str) -> Column:
    """Trimmed plain decimal text rounded half up to cents; other text is NULL.

    Rounding looks only at the digits, so it is exact however many decimals
    the text carries: cents are the integer part and the first two decimals,
    plus one when the third decimal is 5 or more (away from zero).  Amounts
    too large for the money type are NULL.
    """
    t = trim_ws(c)
    negative = F.substring(t, 1, 1) == F.lit("-")
    whole = F.regexp_extract(t, r"^-?([0-9]+)", 1)
    fraction = F.rpad(F.regexp_extract(t, r"\.([0-9]+)$", 1), 3, "0")
    cents = (
        whole.try_cast("decimal(17,0)") * F.lit(100)
        + F.substring(fraction, 1, 2).cast("int")
        + F.when(F.substring(fraction, 3, 1) >= F.lit("5"), F.lit(1)).otherwise(F.lit(0))
    )
    amount = (F.when(negative, -cents).otherwise(cents) / F.lit(100)).try_cast(MONEY)
    return F.when(t.rlike(PLAIN_DECIMAL), amount)


def parse_int(c: Column | str) -> Column:
    """Trimmed integer text within the int range; other text is NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("int"))


def parse_date(c: Column | str) -> Column:
    """Trimmed YYYY-MM-DD text that names a real date; other text is NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def parse_timestamp(c: Column | str) -> Column:
    """Trimmed YYYY-MM-DD HH:MM:SS text that names a real time, as timestamp_ntz.

    The shape is checked first, so the cast cannot accept other layouts; it
    rejects impossible dates and times such as 24:00:00 or February 30.
    """
    t = trim_ws(c)
    return F.when(t.rlike(ISO_DATETIME), t.try_cast("timestamp_ntz"))


def money(c: Column | str) -> Column:
    """Rounds any numeric column half up to cents as decimal(18,2); amounts out of range are NULL."""
    return F.round(col_of(c).try_cast("decimal(38,10)"), 2).try_cast(MONEY)


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a timestamp_ntz, independent of time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col_of(c))
