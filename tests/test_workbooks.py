"""Workbooks are listed and read cell by cell, and the salary recipe equals a plain loop over them."""

from __future__ import annotations

import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerloom.functions.dates import DATE_FORMAT_CATALOGUE
from ledgerloom.plans import workbooks as jobs
from ledgerloom.session import read_table
from ledgerloom.sources import workbooks as W

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
FILES = "file_id long, file_name string, content binary"


def build(sheets: dict[str, str], shared: str = "", styles: str = "", dates: str = "") -> bytes:
    """A small workbook; its sheet parts are numbered against the order of the sheets."""
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as z:
        links, listed = "", ""
        for i, (name, rows) in enumerate(sheets.items()):
            part = f"worksheets/sheet{len(sheets) - i}.xml"
            z.writestr("xl/" + part, f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
            links += f'<Relationship Id="r{i}" Type="{DOCS}/worksheet" Target="/xl/{part}"/>'
            listed += f'<sheet name="{name}" sheetId="{i + 7}" r:id="r{i}"/>'
        for kind, tag, text in (("sharedStrings", "sst", shared), ("styles", "styleSheet", styles)):
            if text:
                z.writestr(f"xl/{kind}.xml", f'<{tag} xmlns="{MAIN}">{text}</{tag}>')
                links += f'<Relationship Id="{kind}" Type="{DOCS}/{kind}" Target="{kind}.xml"/>'
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{DOCS}">{dates}<sheets>{listed}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{links}</Relationships>")
        z.writestr("_rels/.rels", f'<Relationships><Relationship Id="a" Type="{DOCS}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
    return held.getvalue()


CELLS = ('<row r="2"><c r="A2"><v>1200</v></c><c r="B2"><v>45.90</v></c><c r="C2"><v>12345678901234567890</v></c><c r="AB2" t="b"><v>1</v></c></row>'
         '<row r="3"><c r="A3" s="1"/></row>'
         '<row r="5"><c t="s"><v>0</v></c><c t="inlineStr"><is><r><t> in</t></r><r><t>line </t></r></is></c><c t="e"><v>#N/A</v></c>'
         '<c t="str"><f>A1</f><v>text</v></c><c s="1"><v>45777</v></c><c s="2"><v>45777.5</v></c><c s="3"><v>7</v></c><c s="1"><v>0.25</v></c></row>')
SHARED = '<si><r><t>two </t></r><r><rPr><b/></rPr><t>formats</t></r><rPh><t>aid</t></rPh></si>'
STYLES = ('<numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm"/><numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/></numFmts>'
          '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>')


def test_every_kind_of_cell_is_read_as_text(spark):
    book = build({"Cover": "", " sheet1 ": CELLS}, SHARED, STYLES)
    rows = W.read_rows(spark.createDataFrame([(2**60, "a.xlsx", book)], FILES)).orderBy("row_no").collect()
    assert [(r["file_id"], r["sheet_name"], r["row_no"]) for r in rows] == [(2**60, " sheet1 ", 2), (2**60, " sheet1 ", 5)]
    assert rows[0]["cells"] == ["1200", "45.9", "12345678901234567890"] + [None] * 24 + ["True"]
    assert rows[1]["cells"] == ["two formats", " inline ", None, "text", "2025-04-30 00:00:00", "2025-04-30 12:00:00", "7", "06:00:00"]


def test_sheets_are_listed_in_order_and_damaged_files_reported(spark, monkeypatch):
    monkeypatch.setattr(W, "BATCH_ROWS", 1)
    book = build({"B": CELLS, "A": "", "SHEET1": ""}, SHARED, STYLES)
    damaged = bytearray(book)
    damaged[60] ^= 255
    files = [(1, "x/one.xlsx", book), (2, "x/two.XLS", book), (3, "cut.xlsx", book[:-40]), (4, "null.xlsx", None),
             (5, "hurt.xlsx", bytes(damaged)), (6, "old.xlsx", build({"Only": CELLS}, SHARED, dates='<workbookPr date1904="1"/>'))]
    df = spark.createDataFrame(files, FILES)
    found = sorted((tuple(r) for r in W.list_sheets(df).collect()), key=str)
    assert found == [(1, "x/one.xlsx", 1, "B", False, True), (1, "x/one.xlsx", 2, "A", False, True), (1, "x/one.xlsx", 3, "SHEET1", True, True),
                     (2, "x/two.XLS", None, None, None, False), (3, "cut.xlsx", None, None, None, False),
                     (4, "null.xlsx", None, None, None, False), (5, "hurt.xlsx", None, None, None, False), (6, "old.xlsx", 1, "Only", True, True)]
    assert [r["row_no"] for r in W.read_rows(df).where("file_id = 6").collect()] == [2, 5]
    assert W.list_sheets(df.limit(0)).count() == 0 == W.read_rows(df.limit(0)).count()


SPACE = re.compile(r"[\s​-‍⁠﻿]+")
blank = lambda v: v is None or not SPACE.sub("", v)


def plain_number(text):
    text = SPACE.sub("", re.sub("[$€£₹¥₩₽¢,]", "", text or ""))
    sign = -1 if re.fullmatch(r"\(.*\)|.*-", text) else 1
    text = re.sub(r"^\((.*)\)$|^(.*)-$", lambda m: m[1] or m[2] or "", text)
    return sign * Decimal(text) if re.fullmatch(r"[+-]?\d+(\.\d+)?|[+-]?\.\d+", text) else None


def plain_date(text, date_format):
    shape = {"%d": r"\d\d", "%m": r"\d\d", "%y": r"\d\d", "%Y": r"\d{4}", "%b": "[A-Za-z]{3}", "%B": "[A-Za-z]+", "%H": r"\d\d", "%M": r"\d\d", "%S": r"\d\d"}
    if not re.fullmatch(re.sub("%.", lambda m: shape[m[0]], date_format), text or ""):
        return None
    try:
        return datetime.strptime(text, date_format)
    except ValueError:
        return None


def plain_summary(rows: list[tuple[int, list]]) -> list[tuple]:
    body = [cells for _, cells in sorted(rows)][1:-1]
    if not body or not set(jobs.SALARY_COLUMNS) <= set(body[0]):
        return []
    place = [body[0].index(c) for c in jobs.SALARY_COLUMNS]
    table = [[cells[p] if p < len(cells) else None for p in place] for cells in body[1:] if not all(map(blank, cells))]
    scores = [sum(plain_date(r[3], f) is not None for r in table) for f in DATE_FORMAT_CATALOGUE]
    best, voucher, groups = DATE_FORMAT_CATALOGUE[scores.index(max(scores))], None, defaultdict(list)
    for row in reversed(table):
        voucher = voucher if blank(row[4]) else row[4]
        for name, amount in (("Basic", row[1]), ("Bonus", row[2])):
            groups[voucher, name].append((row[0], plain_number(amount), plain_date(row[3], best)))
    return [(v, name, min((d for *_, d in g if d), default=None), len({e for e, *_ in g if not blank(e)}),
             float(sum(a for _, a, _ in g if a is not None))) for (v, name), g in groups.items()]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_salary_summary_equals_a_plain_loop(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    files = read_table(spark, folder, "workbooks")
    rows = defaultdict(list)
    for r in W.read_rows(files).where("file_name LIKE '%/salary%'").collect():
        rows[r["file_id"]].append((r["row_no"], r["cells"]))
    expected = Counter((file, *row) for file, found in rows.items() for row in plain_summary(found))
    found = jobs.summarise_salary_workbooks(spark, folder).select("file_id", "voucher", "component", "first_paid", "employees", "amount")
    assert Counter(tuple(r) for r in found.collect()) == expected and expected


def test_problems_and_log_are_reported(spark):
    text = lambda *cells: "".join(f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in cells)
    row = lambda *cells: f"<row>{text(*cells)}</row>"
    sheet = row("Title") + row("Emp ID", "Basic", "Bonus", "Paid on", "Voucher") + row("1", "10", "", "30-04-2025", "") + \
        row(" ", " ") + row("2", "5", "1", "30-04-2025", "V1") + row("Total", "15")
    files = [(1, "a/Salary_a.xlsx", build({"S": sheet})), (2, "a/salary_b.xlsx", build({"S": row("Title") + row("Emp ID", "Pay") + row("1", "2") + row("T")})),
             (3, "a/salary_c.xlsx", b"PK"), (4, "a/other.xlsx", build({"S": sheet})), (5, "salary_d.xlsx", build({"S": ""}))]
    found = jobs.salary_steps(spark.createDataFrame(files, FILES))
    paid = datetime(2025, 4, 30)
    assert sorted(tuple(r) for r in found["summary"].collect()) == [(1, "V1", "Basic", paid, 2, 15.0), (1, "V1", "Bonus", paid, 2, 1.0)]
    assert [r["rows_changed"] for r in found["log"].orderBy("step_no").collect()] == [2, 1, 1, 1]
    assert sorted((r["file_id"], r["problem"][:20]) for r in found["problems"].collect()) == [
        (2, "lacks columns: Basic"), (3, "cannot be opened as "), (5, "lacks columns: Emp I")]
