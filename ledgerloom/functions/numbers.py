"""Number expressions: messy money text, the plain-number test, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import ASCII_SPACE_CLASS, WHITESPACE_CLASS, strip_whitespace

# Currency symbols removed before reading money text: dollar, euro, pound,
# rupee, yen, won, rouble, cent.
CURRENCY_SYMBOLS = "$€£₹¥₩₽¢"

PLAIN_NUMBER = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c, decimal_separator: str = ".", parentheses_are_negative: bool = True) -> Column:
    """Read money text such as ``$1,200.50``, ``(300)``, ``300-`` or ``1 200`` as a double.

    Currency symbols and all white space are removed, then thousands
    separators. ``(x)`` (when enabled) and a trailing minus mean ``-x``. What is
    left must be an optional sign, digits and at most one decimal point;
    anything else gives NULL. Numeric columns are returned as doubles.
    """
    c = _col(c)
    text = c.cast("string")
    symbols = "[" + "".join("\\" + s if s in "$\\^]-" else s for s in CURRENCY_SYMBOLS) + "]"
    s = F.regexp_replace(text, symbols + "|" + WHITESPACE_CLASS, "")
    thousands = "," if decimal_separator == "." else "."
    s = F.regexp_replace(s, "\\" + thousands, "")
    if decimal_separator != ".":
        s = F.regexp_replace(s, "\\" + decimal_separator, ".")
    negative = F.lit(False)
    if parentheses_are_negative:
        bracketed = s.rlike("^\\(.*\\)$")
        negative = bracketed
        s = F.when(bracketed, F.regexp_replace(s, "^\\(|\\)$", "")).otherwise(s)
    trailing = s.rlike("^[^-].*-$")
    negative = negative | trailing
    s = F.when(trailing, F.regexp_replace(s, "-$", "")).otherwise(s)
    value = F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))
    return F.when(negative & value.isNotNull(), -value).otherwise(value)


def is_numeric_column(c) -> Column:
    """Whether the column's type is a number; Spark settles this when it plans the query."""
    return F.typeof(_col(c)).rlike("^(tinyint|smallint|int|bigint|float|double|decimal)")


def is_plain_number(c) -> Column:
    """A value that, trimmed, is an optional sign, digits and an optional point.

    Thousands separators and currency are *not* plain. Numeric columns are
    plain whenever they are not NULL.
    """
    c = _col(c)
    plain_text = strip_whitespace(c.cast("string"), ASCII_SPACE_CLASS).rlike(PLAIN_NUMBER)
    return c.isNotNull() & (is_numeric_column(c) | plain_text)


def plain_number_or_zero(c, dtype: str = "decimal(38,6)") -> Column:
    """The value as an exact decimal when it is a plain number, else 0.

    Sums of money are taken in decimal so that totals do not depend on the
    order in which partitions are combined.
    """
    c = _col(c)
    trimmed = strip_whitespace(c.cast("string"), ASCII_SPACE_CLASS)
    # A double may print as 1.23E7, so numbers are converted as numbers and only text is read as text.
    value = F.when(is_numeric_column(c), c.try_cast("double").try_cast(dtype)).when(
        is_plain_number(c), trimmed.try_cast(dtype))
    return F.coalesce(value, F.lit(0).cast(dtype))


def round_number(c, decimals: int = 0, direction: str = "nearest") -> Column:
    """Round to ``decimals`` places: ``nearest`` (half away from zero), ``up`` or ``down``.

    The scaled value is first rounded to 9 places so that binary noise such as
    ``1.235 * 100 = 123.49999999`` does not decide the result. Numbers too large to have such places
    stay as they are.
    """
    if not 0 <= decimals <= 10:
        raise ValueError("decimals must be between 0 and 10")
    c = _col(c).cast("double")
    scale = float(10 ** decimals)
    scaled = F.round(c * F.lit(scale), 9)
    if direction == "up":
        rounded = F.ceil(scaled)
    elif direction == "down":
        rounded = F.floor(scaled)
    elif direction == "nearest":
        rounded = F.signum(scaled) * F.floor(F.abs(scaled) + F.lit(0.5))
    else:
        raise ValueError(f"unknown rounding direction {direction!r}")
    return F.when(F.abs(scaled) >= float(2**53), c).otherwise(rounded.cast("double") / F.lit(scale))
