"""Payroll cleaning steps, recipes and their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from ledgerloom.functions.text import change_case_title
from ledgerloom.operators import cleaning as C
from ledgerloom.plans import payroll as P

ORACLE_CASES = [
    (P.skip_rows, P.SKIP_ROWS_SQL, None),
    (P.remove_empty_rows, P.REMOVE_EMPTY_ROWS_SQL, None),
    (P.drop_missing_rows, P.DROP_MISSING_ROWS_SQL, None),
    (P.trim_whitespace, P.TRIM_WHITESPACE_SQL, None),
    (P.remove_special_characters, P.REMOVE_SPECIAL_CHARACTERS_SQL, None),
    (P.change_case, P.CHANGE_CASE_SQL, None),
    (P.find_replace, P.FIND_REPLACE_SQL, None),
    (P.fill_constant, P.FILL_CONSTANT_SQL, None),
    (P.fill_statistic, P.FILL_STATISTIC_SQL, None),
    (P.drop_duplicates, P.DROP_DUPLICATES_SQL, ["emp_id"]),
    (P.fill_directional, P.FILL_DIRECTIONAL_SQL, None),
    (P.parse_numbers, P.PARSE_NUMBER_SQL, None),
    (P.round_numbers, P.ROUND_NUMBERS_SQL, None),
    (P.set_column_types, P.SET_COLUMN_TYPES_SQL, None),
    (P.rename_and_delete_columns, P.RENAME_AND_DELETE_SQL, None),
    (P.clean_payroll_upload, P.CLEAN_PAYROLL_SQL, None),
    (P.department_pay, P.DEPARTMENT_PAY_SQL, ["department", "component"]),
]


@pytest.mark.parametrize("job,sql,keys", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, keys):
    assert_same_rows(job(spark, sf_dir).toPandas(), duck.execute(sql).df(), keys)
