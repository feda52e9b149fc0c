"""Text expressions: blank tests, white-space handling, key cleaning and case."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as users see it: the Unicode white-space characters plus the
# invisible ones that spreadsheets and PDFs leave behind (no-break space,
# zero-width space / non-joiner / joiner, word joiner, byte-order mark).
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200D}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{2060}\\x{3000}\\x{FEFF}]"
)

# Characters trimmed from amount text before the plain-number test.
ASCII_SPACE_CLASS = "[ \\t\\n\\r\\f\\x{0B}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_name(name: str) -> str:
    """Back-tick quote a column name so dots, spaces and slashes are safe."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(c, *, text: bool = True) -> Column:
    """NULL, or (for text) only white space including invisible characters."""
    c = _col(c)
    if not text:
        return c.isNull()
    return c.isNull() | c.rlike("^" + WHITESPACE_CLASS + "*$")


def strip_whitespace(c, chars: str = WHITESPACE_CLASS) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), "^" + chars + "+|" + chars + "+$", "")


def collapse_whitespace(c) -> Column:
    """Trim and turn every inner white-space run into one ASCII space."""
    trimmed = strip_whitespace(c)
    return F.regexp_replace(trimmed, WHITESPACE_CLASS + "+", " ")


def clean_key(c) -> Column:
    """Keep ASCII letters and digits, upper-cased; NULL becomes ''."""
    return F.upper(F.regexp_replace(F.coalesce(_col(c).cast("string"), F.lit("")), "[^A-Za-z0-9]", ""))


def _java_literal_pattern(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _java_literal_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def literal_replace(c, find: str, replacement: str, *, case_sensitive: bool = True) -> Column:
    """Replace every occurrence of ``find`` literally with ``replacement`` taken literally."""
    flags = "" if case_sensitive else "(?iu)"
    return F.regexp_replace(_col(c), flags + _java_literal_pattern(find),
                            _java_literal_replacement(replacement))


def regex_replace(c, pattern: str, replacement: str, *, case_sensitive: bool = True) -> Column:
    """Regular-expression replacement; Python-style groups are translated to Java's."""
    pattern = re.sub(r"\(\?P<(\w+)>", r"(?<\1>", pattern)
    replacement = re.sub(r"\\(\d)", r"$\1", replacement)
    flags = "" if case_sensitive else "(?iu)"
    return F.regexp_replace(_col(c), flags + pattern, replacement)


def keep_characters(c, keep_class: str = "A-Za-z0-9 .,_@&()\\-/", replacement: str = "") -> Column:
    """Replace every character outside ``keep_class`` (a regex class body)."""
    return F.regexp_replace(_col(c), "[^" + keep_class + "]", _java_literal_replacement(replacement))


def change_case_title(c) -> Column:
    """Title case that restarts after every non-letter: ``o'neil 3rd`` -> ``O'Neil 3Rd``.

    The text is split into maximal runs of letters and of non-letters; each
    letter run gets an upper-case first letter and lower-case rest.
    """
    runs = F.regexp_extract_all(_col(c), F.lit("(\\p{L}+|\\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike("^\\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substr(r, F.lit(2)))))
        .otherwise(r),
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
