"""Shared DuckDB SQL fragments for the reference queries kept beside each job.

The reference SQL states, independently of the Spark code, what a job returns;
tests run it in DuckDB over the same tables and compare.
"""

# Characters trimmed before the plain-number test: space, tab, LF, CR, FF, VT.
TRIM_CHARS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

PLAIN_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def clean(expr: str) -> str:
    return f"upper(regexp_replace(coalesce(CAST({expr} AS VARCHAR), ''), '[^A-Za-z0-9]', '', 'g'))"


def plain_or_zero(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim(CAST({expr} AS VARCHAR), {TRIM_CHARS}), {PLAIN_RE}) "
            f"THEN CAST(trim(CAST({expr} AS VARCHAR), {TRIM_CHARS}) AS DECIMAL(38,6)) "
            f"ELSE CAST(0 AS DECIMAL(38,6)) END")


def num_or_zero(expr: str) -> str:
    return f"CAST(coalesce({expr}, 0) AS DECIMAL(38,6))"


# Invisible and Unicode white space, as a regular-expression class body.
WS = (r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200D}\x{2028}\x{2029}\x{202F}\x{205F}"
      r"\x{2060}\x{3000}\x{FEFF}")


def blank(expr: str) -> str:
    return f"({expr} IS NULL OR regexp_full_match({expr}, '[{WS}]*'))"


def parse_number(expr: str) -> str:
    """Money text to double, mirroring ``ledgerloom.functions.parse_number``."""
    s0 = f"regexp_replace(regexp_replace({expr}, '[$€£₹¥₩₽¢{WS}]', '', 'g'), ',', '', 'g')"
    return f"""(CASE
      WHEN regexp_full_match({s0}, '\\(.*\\)') AND regexp_full_match(substr({s0}, 2, length({s0}) - 2), {PLAIN_RE})
        THEN -CAST(substr({s0}, 2, length({s0}) - 2) AS DOUBLE)
      WHEN regexp_full_match({s0}, '[^-].*-') AND regexp_full_match(substr({s0}, 1, length({s0}) - 1), {PLAIN_RE})
        THEN -CAST(substr({s0}, 1, length({s0}) - 1) AS DOUBLE)
      WHEN regexp_full_match({s0}, '\\(.*\\)') OR regexp_full_match({s0}, '[^-].*-') THEN NULL
      WHEN regexp_full_match({s0}, {PLAIN_RE}) THEN CAST({s0} AS DOUBLE)
      END)"""


def strict_ddmmyyyy(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({expr}, '%d-%m-%Y') AS TIMESTAMP) END)")


def title_case(expr: str) -> str:
    """Title case per run of letters, as ``change_case_title``."""
    return (r"array_to_string(list_transform(regexp_extract_all(" + expr + r", '(\p{L}+|\P{L}+)', 1), "
            r"lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(left(x, 1)) || lower(substr(x, 2)) ELSE x END), '')")
