"""Date expressions: strict parsing with strftime-style formats."""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The preset date formats offered to users, in the order they are tried and
# ranked (strftime codes).
DATE_FORMAT_CATALOGUE = [
    "%d-%m-%Y",
    "%d/%m/%Y",
    "%d-%m-%y",
    "%d-%b-%Y",
    "%d-%b-%y",
    "%d %B %Y",
    "%m-%d-%Y",
    "%m/%d/%Y",
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%m-%Y",
    "%b-%Y",
    "%d-%m-%Y %H:%M",
    "%Y-%m-%d %H:%M:%S",
]

# strftime code -> (Spark datetime pattern, shape regex of the text).
_CODES = {
    "d": ("dd", "[0-9]{2}"),
    "m": ("MM", "[0-9]{2}"),
    "Y": ("yyyy", "[0-9]{4}"),
    "y": ("yy", "[0-9]{2}"),
    "b": ("MMM", "[A-Za-z]{3}"),
    "B": ("MMMM", "[A-Za-z]{3,9}"),
    "H": ("HH", "[0-9]{2}"),
    "M": ("mm", "[0-9]{2}"),
    "S": ("ss", "[0-9]{2}"),
}


def translate_format(fmt: str) -> tuple[str, str, bool]:
    """Translate a strftime format into (Spark pattern, shape regex, has two-digit year)."""
    pattern, shape, two_digit_year = [], [], False
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt):
            code = fmt[i + 1]
            if code not in _CODES:
                raise ValueError(f"unsupported date code %{code} in {fmt!r}")
            spark_code, regex = _CODES[code]
            pattern.append(spark_code)
            shape.append(regex)
            two_digit_year |= code == "y"
            i += 2
            continue
        if ch.isalpha():
            pattern.append("'" + ch + "'")
        elif ch == "'":
            pattern.append("''")
        else:
            pattern.append(ch)
        shape.append(re.escape(ch))
        i += 1
    return "".join(pattern), "^" + "".join(shape) + "$", two_digit_year


def parse_date(c, date_format: str) -> Column:
    """Parse text strictly with a strftime format into a timestamp.

    The whole value must have the format's shape (two-digit day and month,
    four-digit year) and name a valid calendar date; month names match in any
    case. Two-digit years 69-99 are read as 19xx, others as 20xx. Failures are
    NULL, never errors.
    """
    c = F.col(c) if isinstance(c, str) else c
    pattern, shape, two_digit_year = translate_format(date_format)
    text = c.cast("string")
    parsed = F.try_to_timestamp(text, F.lit(pattern))
    if two_digit_year:
        parsed = F.when(F.year(parsed) >= 2069, parsed - F.expr("INTERVAL 100 YEARS")).otherwise(parsed)
    return F.when(text.rlike(shape), parsed)


def _shapes(date_format: str) -> list[str]:
    """What values of a format look like: ``9`` for a digit, ``b`` for three letters and ``B`` for more."""
    parts = re.findall("%.|[^%]", date_format)
    looks = {"%Y": ["9999"], "%b": ["b"], "%B": ["b", "B"]}
    return ["".join(p) for p in itertools.product(*[looks.get(p, ["99"] if len(p) == 2 else [p]) for p in parts])]


def date_readings(c, formats: Sequence[str] = DATE_FORMAT_CATALOGUE) -> Column:
    """``format`` (its place in ``formats``) and ``date`` for every format that reads a text strictly.

    As :func:`parse_date` for each format, but only those are tried whose values look like the text.
    Formats must not hold words. A text that none reads, or NULL, gives an empty array.
    """
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    by_shape: dict[str, list[Column]] = {}
    for number, date_format in enumerate(formats):
        pattern, _, short_year = translate_format(date_format)
        entry = F.struct(F.lit(number).alias("format"), F.lit(pattern).alias("pattern"), F.lit(short_year).alias("short_year"))
        for shape in _shapes(date_format):
            by_shape.setdefault(shape, []).append(entry)
    known = F.create_map(*[part for shape, entries in by_shape.items() for part in (F.lit(shape), F.array(*entries))])
    shape = F.regexp_replace(F.regexp_replace(text, "[A-Za-z]{4,}", "B"), "[A-Za-z]{3}", "b")
    shape = F.regexp_replace(shape, "[0-9]", "9")

    def read(f: Column) -> Column:
        date = F.try_to_timestamp(text, f["pattern"])
        date = F.when(f["short_year"] & (F.year(date) >= 2069), date - F.expr("INTERVAL 100 YEARS")).otherwise(date)
        return F.struct(f["format"].alias("format"), date.alias("date"))

    found = F.filter(F.transform(F.element_at(known, shape), read), lambda r: r["date"].isNotNull())
    return F.coalesce(found, F.array().cast("array<struct<format:int,date:timestamp>>"))
