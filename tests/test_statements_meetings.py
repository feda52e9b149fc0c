"""Statement fields and meeting responses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from ledgerloom.operators import forms as FM
from ledgerloom.plans import statements as ST

ORACLE_CASES = [
    (ST.extract_label_values, ST.EXTRACT_LABEL_VALUES_SQL, ["doc", "label"]),
]


@pytest.mark.parametrize("job,sql,keys", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, keys):
    assert_same_rows(job(spark, sf_dir).toPandas(), duck.execute(sql).df(), keys)


def test_wrapped_number_cell(spark):
    df = spark.createDataFrame([("D\n1,250.\n00",), ("-",), (None,), ("Cable\npump",)], "c string")
    cleaned = FM.clean_cell(F.col("c"))
    num, text = FM.typed_value(cleaned)
    rows = df.select(cleaned.alias("k"), num.alias("n"), text.alias("t")).collect()
    assert (rows[0].k, rows[0].n, rows[0].t) == ("1,250.00", 1250.0, None)
    assert (rows[1].n, rows[1].t) == (None, None)
    assert rows[2].k is None
    assert rows[3].t == "Cable pump"


def test_sections_in_wide_tables(spark):
    # made-up statement table for the test
    cells = spark.createDataFrame([
        ("d", 1, 0, 0, ["Item", "Tax", "Cess"]),
        ("d", 1, 0, 1, ["(A) Sales", "", ""]),
        ("d", 1, 0, 2, ["Goods", "5", "-"]),
    ], "doc string, page int, table_idx int, row_idx int, cells array<string>")
    out = {r.key: (r.value_num, r.value_text) for r in FM.flatten_table_fields(FM.stitch_tables(cells)).collect()}
    assert out["T1 | (A) Sales"] == (None, None)
    assert out["T1 | (A) Sales | Goods - Tax"] == (5.0, None)
    assert out["T1 | (A) Sales | Goods - Cess"] == (None, None)
