"""Column expressions used throughout the operators.

Every function takes and returns ``pyspark.sql.Column`` objects so that the work
stays inside whole-stage code generation; none of them is a Python UDF.
"""

from ledgerloom.functions.text import (
    WHITESPACE_CLASS,
    change_case_title,
    clean_key,
    collapse_whitespace,
    is_blank,
    keep_characters,
    literal_replace,
    quote_name,
    regex_replace,
    strip_whitespace,
)
from ledgerloom.functions.numbers import (
    is_plain_number,
    parse_number,
    plain_number_or_zero,
    round_number,
)
from ledgerloom.functions.dates import (
    DATE_FORMAT_CATALOGUE,
    parse_date,
)
