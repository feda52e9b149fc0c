"""Statement tables across pages, wrapped headings and number text, on small made-up fragments."""

from __future__ import annotations

import pytest

from ledgerloom.operators import forms

CELLS = "doc string, page int, table_idx int, row_idx int, cells array<string>"


@pytest.mark.parametrize("number, text", [
    (12345678.5, "12345678.5"), (1250.0, "1250"), (12.5, "12.5"), (-2.5e10, "-25000000000"), (0.00012, "0.00012"),
    (1e16, "10000000000000000"), (0.0, "0"), (None, None),
])
def test_numbers_print_without_exponent(spark, number, text):
    df = spark.createDataFrame([(number,)], "n double")
    assert df.select(forms.number_text(df.n)).first()[0] == text


def test_fragments_continue_only_the_previous_table(spark):
    rows = [("d", 1, 0, 0, ["Item", "Qty", "Tax"]), ("d", 1, 0, 1, ["pen", "1", "2"]),
            ("d", 2, 0, 0, ["ITEM", " qty", "Tax"]), ("d", 2, 0, 1, ["ink", "3", "4"]),
            ("d", 2, 1, 0, ["Code", "Rate", "Sum"]), ("d", 2, 1, 1, ["x", "5", "6"]),
            ("d", 3, 0, 0, ["Item", "Qty", "Tax"]), ("d", 3, 0, 1, ["cap", "7", "8"])]
    found = forms.stitch_tables(spark.createDataFrame(rows, CELLS)).where("row_idx = 1").orderBy("page", "table_idx")
    assert [r.table_no for r in found.collect()] == [1, 1, 2, 3]


def test_wrapped_headings_are_one_heading(spark):
    rows = [("d", 1, 0, 0, ["Item", "Taxable", "Tax"]), ("d", 1, 0, 1, ["", "value", "due"]),
            ("d", 1, 0, 2, ["pen", "1", "2"])]
    fields = forms.flatten_table_fields(forms.stitch_tables(spark.createDataFrame(rows, CELLS))).collect()
    assert {r.key: r.value_num for r in fields} == {"T1 | pen - Taxable value": 1.0, "T1 | pen - Tax due": 2.0}


def test_data_rows_are_not_taken_for_headings(spark):
    rows = [("d", 1, 0, 0, ["No", "Item", "Colour"]), ("d", 1, 0, 1, ["1", "pen", "blue"]),
            ("e", 1, 0, 0, ["Item", "Value", "Tax"]), ("e", 1, 0, 1, ["ink", "5", "1"]),
            ("e", 2, 0, 0, ["pen", "1,250.\n00", "12.\n50"]), ("e", 2, 0, 1, ["cap", "1", "2"])]
    stitched = forms.stitch_tables(spark.createDataFrame(rows, CELLS))
    assert {(r.doc, r.page, r.row_idx) for r in stitched.where("is_header").collect()} == {("d", 1, 0), ("e", 1, 0)}
    assert stitched.where("table_no > 1").isEmpty()
    fields = {(r.doc, r.key): r.value_text or r.value_num for r in forms.flatten_table_fields(stitched).collect()}
    assert fields["d", "T1 | 1 - Item"] == "pen" and fields["e", "T1 | pen - Value"] == 1250.0
