"""Delimited uploads: dialects, splitting and headers, checked against a plain-Python reading."""

from __future__ import annotations

import csv
import re
from collections import Counter

import pandas as pd
import pytest

from conftest import assert_same_rows
from ledgerloom.plans import uploads as U
from ledgerloom.sources import delimited as D

WS = re.compile(r"^[\s ​‌‍⁠﻿]*$")


def py_count(line: str, d: str) -> int:
    bare = re.sub(r'"[^"]*("|$)', "", line)
    return bare.count(d)


def py_delimiter(lines: list[str]) -> str:
    best, best_score = ",", 0
    for d in D.DELIMITERS:
        counts = [py_count(x, d) for x in lines if not WS.match(x)]
        nz = Counter(c for c in counts if c > 0)
        score = max(nz.values()) if nz else 0
        if score > best_score:
            best, best_score = d, score
    return best


def py_split(line: str, d: str) -> list:
    row = next(csv.reader([line], delimiter=d, quotechar='"'), [""]) if line != "" else [""]
    return [c if c != "" else None for c in row]


def py_names(cells: list) -> list[str]:
    out, seen = [], Counter()
    for i, c in enumerate(cells):
        name = c if c is not None else f"column_{i + 1}"
        out.append(name if seen[name] == 0 else f"{name}.{seen[name]}")
        seen[name] += 1
    return out


@pytest.fixture(scope="module")
def raw(sf_dir):
    return pd.read_parquet(f"{sf_dir}/upload_lines.parquet").sort_values(["file_id", "line_no"])


def test_dialects_match_plain_python(spark, sf_dir, raw):
    got = U.detect_file_dialects(spark, sf_dir).toPandas().set_index("file_id")
    for fid, g in raw.groupby("file_id"):
        lines = g.line.tolist()
        d = py_delimiter(lines)
        assert got.loc[fid, "delimiter"] == d, fid
        assert bool(got.loc[fid, "has_bom"]) == lines[0].startswith("﻿")
        assert got.loc[fid, "lines"] == len(lines)
        assert got.loc[fid, "blank_lines"] == sum(bool(WS.match(x)) for x in lines)


def test_cells_match_plain_python(spark, sf_dir, raw):
    got = U.read_uploaded_files(spark, sf_dir).toPandas()
    rows = []
    for fid, g in raw.groupby("file_id"):
        lines = g.line.tolist()
        d = py_delimiter(lines)
        names = py_names(py_split(lines[0].lstrip("﻿"), d))
        for line_no, line in zip(g.line_no.tolist()[1:], lines[1:]):
            cells = py_split(line, d)
            for i, n in enumerate(names):
                rows.append((fid, line_no, i + 1, n, cells[i] if i < len(cells) else None))
    expected = pd.DataFrame(rows, columns=["file_id", "line_no", "column_no", "column_name", "value"])
    assert_same_rows(got, expected, ["file_id", "line_no", "column_no"])


def test_split_and_headers_on_odd_lines(spark):
    # made-up lines for the test: quoted delimiters, doubled quotes, empty and repeated headings
    df = spark.createDataFrame([('a,"b,c",,"say ""hi"""',), ("Amount,,Amount,Amount",)], "line string")
    cells = [r.c for r in df.select(D.split_cells("line", ",").alias("c")).collect()]
    assert cells[0] == ["a", "b,c", None, 'say "hi"']
    names = df.select(D.header_names(D.split_cells("line", ",")).alias("n")).collect()[1].n
    assert names == ["Amount", "column_2", "Amount.1", "Amount.2"]


def test_slugs_are_unique(spark):
    df = spark.createDataFrame([(1, "a/Sales Report.csv"), (2, "b/sales-report.txt"), (3, "x/__Q1__.tsv")],
                               "file_id bigint, file_name string")
    got = {r.file_id: r.slug for r in D.unique_slugs(df).collect()}
    assert got == {1: "sales_report", 2: "sales_report_2", 3: "q1"}
