"""Jobs over uploaded Excel workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_readings
from ledgerloom.functions.numbers import parse_number
from ledgerloom.functions.text import is_blank
from ledgerloom.operators.ordering import forward_fill
from ledgerloom.session import read_table
from ledgerloom.sources import workbooks as W
from ledgerloom.sources.delimited import header_names
from ledgerloom.sources.sinks import job_output_dir, publish_set, read_set

SALARY_COLUMNS = ["Emp ID", "Basic", "Bonus", "Paid on", "Voucher"]
MONEY = "decimal(38,6)"


def list_workbook_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet of every uploaded workbook, the one to read, and the files that cannot be opened."""
    return W.list_sheets(read_table(spark, folder, "workbooks"))


def data_rows(rows: DataFrame) -> DataFrame:
    """The rows below each file's first row, with the names that this row gives to the columns."""
    heads = rows.groupBy("file_id").agg(F.min("row_no").alias("_head"), F.min_by("cells", "row_no").alias("_cells"))
    heads = heads.select("file_id", "_head", header_names(F.col("_cells")).alias("names"))
    return rows.join(heads, "file_id").where("row_no > _head").drop("_head")


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen sheet of every workbook as an all-text table: one row per sheet row and heading."""
    rows = data_rows(W.read_rows(read_table(spark, folder, "workbooks")).checkpoint())
    return rows.select("file_id", "sheet_name", "row_no", F.posexplode("names").alias("_place", "column_name"), "cells").select(
        "file_id", "sheet_name", "row_no", (F.col("_place") + 1).alias("column_no"), "column_name",
        F.get("cells", F.col("_place")).alias("value"))


def best_dates(rows: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: ``column`` read in the date format that reads most of its file's values.

    Each different value of a file is tried once. Of equally good formats the first in the catalogue counts.
    """
    values = rows.groupBy("file_id", column).agg(F.count("*").alias("_n"))
    reads = values.select("file_id", column, "_n", F.inline(date_readings(column))).checkpoint()
    count = reads.groupBy("file_id", "format").agg(F.sum("_n").alias("_n"))
    best = count.groupBy("file_id").agg(F.max_by("format", F.struct("_n", -F.col("format"))).alias("format"))
    dates = reads.join(best, ["file_id", "format"]).select("file_id", column, F.col("date").alias(out))
    return rows.join(dates, ["file_id", column], "left")


def salary_steps(files: DataFrame) -> dict[str, DataFrame]:
    """Run the salary recipe over workbooks; returns the ``summary``, the step ``log`` and the ``problems``.

    Per file: the title row and the last row go, the next row names the columns, blank rows go, a blank
    voucher is filled from the next one below, amounts and dates are read, and each voucher's basic pay
    and bonus are summed. ``problems`` names files that cannot be read and files that lack a column;
    these are not in the summary.
    """
    salary = files.where(F.lower(F.element_at(F.split("file_name", "/"), -1)).startswith("salary"))
    rows = W.read_rows(salary).select("file_id", "row_no", "cells").checkpoint()
    edges = rows.groupBy("file_id").agg(F.min("row_no").alias("_first"), F.max("row_no").alias("_last"))
    kept = rows.join(edges, "file_id").where("row_no > _first AND row_no < _last").drop("_first", "_last")
    table = data_rows(kept)

    lacks = F.array(*[F.lit(c) for c in SALARY_COLUMNS])
    names = kept.groupBy("file_id").agg(header_names(F.min_by("cells", "row_no")).alias("names"))
    sheets = W.list_sheets(salary).checkpoint()
    missing = sheets.where("chosen").join(names, "file_id", "left").select(
        "file_id", "file_name", F.array_except(lacks, F.coalesce("names", F.array().cast("array<string>"))).alias("missing"))
    problems = sheets.where("NOT readable").select(
        "file_id", "file_name", F.lit("cannot be opened as a workbook").alias("problem")).union(
        missing.where("size(missing) > 0").select(
            "file_id", "file_name", F.concat(F.lit("lacks columns: "), F.array_join("missing", ", "))))

    def column(name: str) -> Column:
        return F.get("cells", F.array_position("names", name).cast("int") - 1)

    complete = table.where(F.size(F.array_except(lacks, F.col("names"))) == 0)
    filled = complete.where(F.exists("cells", lambda c: ~is_blank(c))).select(
        "file_id", "row_no", column("Emp ID").alias("emp_id"), column("Basic").alias("basic"), column("Bonus").alias("bonus"),
        column("Paid on").alias("paid_on"), column("Voucher").alias("given"))
    filled = forward_fill(filled, "given", is_blank("given"), ["file_id", "row_no"], out="voucher", backward=True,
                          within_part=True).checkpoint()
    paid = best_dates(filled, "paid_on", "paid")
    parts = F.array(*[F.struct(F.lit(name).alias("component"), parse_number(name.lower()).cast(MONEY).alias("amount"))
                      for name in ("Basic", "Bonus")])
    summary = paid.select("file_id", "voucher", "emp_id", "paid", F.inline(parts)).groupBy("file_id", "voucher", "component").agg(
        F.min("paid").alias("first_paid"), F.countDistinct(F.when(~is_blank("emp_id"), F.col("emp_id"))).alias("employees"),
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("amount"))

    steps = rows.groupBy("file_id").agg(F.count("*").alias("all")).join(
        filled.groupBy("file_id").agg(F.count("*").alias("left"), F.count_if(is_blank("given") & F.col("voucher").isNotNull())
                                      .alias("filled")), "file_id")
    log = steps.select("file_id", F.inline(F.array(*[
        F.struct(F.lit(number).alias("step_no"), F.lit(action).alias("action"), F.expr(count).alias("rows_changed"))
        for number, (action, count) in enumerate([
            ("drop title and last row", "least(`all`, 2L)"), ("promote header", "1L"), ("remove empty rows", "`all` - 3 - left"),
            ("fill voucher from below", "filled")], 1)])))
    return {"summary": summary, "log": log, "problems": problems}


def summarise_salary_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Paid components per voucher of every branch's salary workbook; also publishes the log and the problems."""
    target = job_output_dir(spark, "salary_workbooks", folder)
    publish_set(spark, salary_steps(read_table(spark, folder, "workbooks")), target)
    return read_set(spark, target)["summary"]
