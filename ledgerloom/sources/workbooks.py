"""Read Excel workbooks (``.xlsx``) that are held as binary content, on the executors.

Input is a table with one row per file, such as ``spark.read.format("binaryFile")`` gives: an id, a
name and the file's bytes. Sheets are read row by row, so a large one is never held whole; only the
texts that its workbook shares between cells are. All cells become text, as a person would type
them: ``1200``, ``45.9``, ``2025-04-30 00:00:00``, ``True``. Empty cells and error values are NULL.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers of built-in cell formats that show a date or a time.
DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
#: What does not show in a format code: quoted text, escaped characters, and colours or conditions.
NOT_SHOWN = re.compile(r'"[^"]*"|[\\_*].|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE)
BROKEN = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, IndexError, ValueError, EOFError,
          NotImplementedError, RuntimeError)
BATCH_ROWS = 5_000
SHEETS_SCHEMA = "file_id long, file_name string, position int, sheet_name string, chosen boolean, readable boolean"


def _local(element) -> str:
    return element.tag.rpartition("}")[2]


def _text(element) -> str:
    """The text of a cell or shared string over all its formats, without reading aids."""
    if _local(element) == "t":
        return element.text or ""
    return "".join(_text(child) for child in element if _local(child) in ("t", "r", "is"))


class Workbook:
    """An open workbook; raises one of ``BROKEN`` if the content is not a complete one."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        if self.zip.testzip() is not None:
            raise zipfile.BadZipFile("a part of the workbook is damaged")
        self.main = next(path for kind, path in self._related("").values() if kind == "officeDocument")
        self.related = self._related(self.main)
        tree = ElementTree.fromstring(self.zip.read(self.main))
        self.sheets, self.epoch = [], datetime(1899, 12, 30)
        for element in tree.iter():
            if _local(element) == "sheet":
                link = next(v for k, v in element.attrib.items() if k.endswith("}id"))
                self.zip.getinfo(self.related[link][1])
                self.sheets.append((element.attrib["name"], self.related[link][1]))
            elif _local(element) == "workbookPr" and element.get("date1904", "0") in ("1", "true"):
                self.epoch = datetime(1904, 1, 1)
        if not self.sheets:
            raise ValueError("the workbook has no sheets")

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """``id: (kind, path)`` of the parts that ``part`` points to."""
        folder, name = posixpath.split(part)
        links = ElementTree.fromstring(self.zip.read(posixpath.join(folder, "_rels", name + ".rels")))
        return {link.get("Id"): (link.get("Type").rpartition("/")[2],
                                 posixpath.normpath(posixpath.join("/", folder, link.get("Target"))).lstrip("/"))
                for link in links if link.get("TargetMode") != "External"}

    def _part(self, kind: str) -> str | None:
        return next((path for k, path in self.related.values() if k == kind), None)

    def _each(self, part: str | None, tag: str) -> Iterator:
        """The elements called ``tag`` of a part, each dropped from memory once it is used."""
        if part is None:
            return
        with self.zip.open(part) as file:
            above = []
            for event, element in ElementTree.iterparse(file, ("start", "end")):
                if event == "start":
                    above.append(element)
                    continue
                above.pop()
                if _local(element) == tag:
                    yield element
                    if above:
                        above[-1].clear()

    def _date_styles(self) -> list[bool]:
        part = self._part("styles")
        if part is None:
            return []
        tree = ElementTree.fromstring(self.zip.read(part))
        codes = {int(e.get("numFmtId")): e.get("formatCode", "") for e in tree.iter() if _local(e) == "numFmt"}
        is_date = lambda n: bool(re.search("[dmyhs]", NOT_SHOWN.sub("", codes[n]), re.IGNORECASE)) if n in codes else n in DATE_FORMAT_IDS
        cells = next((e for e in tree if _local(e) == "cellXfs"), [])
        return [is_date(int(style.get("numFmtId", "0"))) for style in cells]

    def _number(self, value: str, date: bool) -> str:
        if date:
            moment = self.epoch + timedelta(seconds=round(float(value) * 86_400))
            return str(moment.time() if float(value) < 1 else moment)
        if re.fullmatch(r"-?\d+", value):
            return str(int(value))
        number = float(value)
        return str(int(number)) if number.is_integer() else repr(number)

    def rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        """``(row number, cells)`` of each row that holds a value, up to its last value."""
        shared = [_text(e) for e in self._each(self._part("sharedStrings"), "si")]
        dates, row_no = self._date_styles(), 0
        for row in self._each(part, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells: list[str | None] = []
            place = 0
            for cell in row:
                if cell.get("r"):
                    place = 0
                    for letter in re.match("[A-Z]+", cell.get("r"))[0]:
                        place = place * 26 + ord(letter) - 64
                else:
                    place += 1
                kind = cell.get("t", "n")
                value = next((e.text for e in cell if _local(e) == "v"), None)
                if kind == "inlineStr":
                    value = _text(cell)
                elif value is None or kind == "e":
                    value = None
                elif kind == "s":
                    value = shared[int(value)]
                elif kind == "b":
                    value = str(value.strip() == "1")
                elif kind == "d":
                    value = str(datetime.fromisoformat(value))
                elif kind == "n":
                    style = int(cell.get("s", "0"))
                    value = self._number(value.strip(), style < len(dates) and dates[style])
                if value:
                    cells += [None] * (place - len(cells))
                    cells[place - 1] = value
            if cells:
                yield row_no, cells


def open_workbook(name: str | None, content: bytes | None) -> Workbook | None:
    """The workbook, or None for old ``.xls`` files and for content that is not a complete workbook."""
    if content is None or (name or "").lower().endswith(".xls"):
        return None
    try:
        return Workbook(bytes(content))
    except (*BROKEN, StopIteration):
        return None


def choose_sheet(names: list[str], wanted: str) -> int:
    """The place of the first sheet with the wanted name in any case and padding, else 0."""
    return next((i for i, n in enumerate(names) if n.strip().lower() == wanted.strip().lower()), 0)


def list_sheets(files: DataFrame, wanted: str = "Sheet1") -> DataFrame:
    """One row per sheet of every workbook, in workbook order, with the one to read marked ``chosen``.

    ``files`` has ``file_id``, ``file_name`` and ``content``. A file that cannot be opened has one row
    with ``readable`` false and no sheet.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file_id, name, content in zip(batch["file_id"], batch["file_name"], batch["content"]):
                book = open_workbook(name, content)
                names = [n for n, _ in book.sheets] if book else []
                rows += [(file_id, name, i + 1, n, i == choose_sheet(names, wanted), True) for i, n in enumerate(names)]
                if not book:
                    rows.append((file_id, name, None, None, None, False))
            yield pd.DataFrame(rows, columns=[p.split()[0] for p in SHEETS_SCHEMA.split(", ")], dtype=object)

    return files.select("file_id", "file_name", "content").mapInPandas(run, SHEETS_SCHEMA)


def read_rows(files: DataFrame, wanted: str = "Sheet1") -> DataFrame:
    """``file_id, file_name, sheet_name, row_no, cells``: the rows of one sheet of every readable workbook.

    The sheet is the first called ``wanted``, in any case and padding, else the first of all. Rows
    without any value are left out; ``row_no`` is the row's number in the sheet.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                file_id, name, content = (batch.column(c)[row].as_py() for c in range(3))
                book = open_workbook(name, content)
                if book is None:
                    continue
                sheet, part = book.sheets[choose_sheet([n for n, _ in book.sheets], wanted)]
                held: list[tuple[int, list[str | None]]] = []
                for found in book.rows(part):
                    held.append(found)
                    if len(held) == BATCH_ROWS:
                        yield pack(file_id, name, sheet, held)
                        held = []
                yield pack(file_id, name, sheet, held)

    def pack(file_id: int, name: str, sheet: str, held: list) -> pa.RecordBatch:
        n = len(held)
        return pa.RecordBatch.from_arrays(
            [pa.array([file_id] * n, pa.int64()), pa.array([name] * n, pa.string()), pa.array([sheet] * n, pa.string()),
             pa.array([r for r, _ in held], pa.int32()), pa.array([c for _, c in held], pa.list_(pa.string()))],
            ["file_id", "file_name", "sheet_name", "row_no", "cells"])

    return files.select(F.col("file_id").cast("long"), "file_name", "content").mapInArrow(
        run, "file_id long, file_name string, sheet_name string, row_no int, cells array<string>")
