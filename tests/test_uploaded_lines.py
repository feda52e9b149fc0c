"""Uploaded files line by line: cells, headings, slugs and files that arrive in parts."""

from __future__ import annotations

import os

import pytest

from ledgerloom.plans.uploads import append_lines, read_lines_as_cells
from ledgerloom.sources import delimited as D
from ledgerloom.streaming import jobs

LINES = "file_id bigint, file_name string, line_no int, line string"


@pytest.mark.parametrize("line, delimiter, cells", [
    ('a,"b,c', ",", ["a", '"b,c']),
    ('a,"b,c",d', ",", ["a", "b,c", "d"]),
    (',a,,"x ""y"" z",', ",", [None, "a", None, 'x "y" z', None]),
    ("a|b;c|", "|", ["a", "b;c", None]),
    ("", ",", [None]),
    ('1"2,3', ",", ['1"2,3']),
])
def test_cells_split_outside_quotes(spark, line, delimiter, cells):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(D.split_cells(df.line, delimiter)).first()[0] == cells


def test_headings_are_distinct(spark):
    df = spark.createDataFrame([(["Amount", "Amount", "Amount.1", None, "Amount"],)], "cells array<string>")
    names = df.select(D.header_names(df.cells)).first()[0]
    assert names == ["Amount", "Amount.1", "Amount.1.1", "column_4", "Amount.2"]


def test_slugs_are_unique_across_numbered_names(spark):
    files = spark.createDataFrame([(1, "x/a.csv"), (2, "A.csv"), (3, "a_2.csv"), (4, "a.txt")],
                                  "file_id bigint, file_name string")
    found = {r.file_id: r.slug for r in D.unique_slugs(files).collect()}
    assert found == {1: "a", 2: "a_2", 3: "a_2_2", 4: "a_3"}


def test_appended_files_share_all_headings(spark):
    rows = [(1, "a.csv", 1, "x,y"), (1, "a.csv", 2, "1,2"), (1, "a.csv", 3, "Total,2"),
            (2, "b.csv", 1, "y,z"), (2, "b.csv", 2, "3,4"), (2, "b.csv", 3, "Total,4")]
    found = {(r.source_file, r.line_no, r.column_name): r.value
             for r in append_lines(spark.createDataFrame(rows, LINES)).collect()}
    assert found == {("a.csv", 2, "x"): "1", ("a.csv", 2, "y"): "2", ("a.csv", 2, "z"): None,
                     ("b.csv", 2, "x"): None, ("b.csv", 2, "y"): "3", ("b.csv", 2, "z"): "4"}


def test_lines_that_arrive_later_are_added(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(source)
    first = [(1, "a.csv", 1, "x,y"), (1, "a.csv", 2, "1,2"), (2, "b.csv", 1, "z")]
    later = [(1, "a.csv", 3, "3,4"), (1, "a.csv", 4, "5,6"), (3, "c.csv", 1, "w"), (3, "c.csv", 2, "7")]
    for n, rows in enumerate([first, later]):
        spark.createDataFrame(rows, LINES).coalesce(1).toPandas().astype({"line_no": "int32"}).to_parquet(
            f"{source}/upload_lines_{n}.parquet")
        jobs.ingest_uploads(spark, source, target).awaitTermination()
    expected = read_lines_as_cells(spark.createDataFrame(first + later, LINES))
    found = jobs.ingested_cells(spark, target).select(expected.columns)
    assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
    assert found.count() == 7
