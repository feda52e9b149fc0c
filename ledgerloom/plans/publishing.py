"""The month-end hand-over: result tables published together under names that fit a workbook."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import quote_name
from ledgerloom.plans import gst, payroll
from ledgerloom.sources.sinks import job_output_dir, publish_set, read_set

#: What one sheet holds below its heading: rows, columns and characters in a cell; and characters of its name.
SHEET_ROWS, SHEET_COLUMNS, CELL_CHARACTERS, NAME_CHARACTERS = 1_048_575, 16_384, 32_767, 31
LOG, CONTENTS = "_Cleaning log", "_Contents"


def sheet_names(wished: Sequence[str], taken: Sequence[str] = (LOG, CONTENTS)) -> list[str]:
    """A name for each table that a workbook accepts for a sheet, all different whatever their case.

    Characters that sheets may not have become ``_``, white space is tidied and long names are cut. A
    name already taken is numbered from 2.
    """
    used, names = {name.lower() for name in taken}, []
    for wish in wished:
        name = re.sub(r"\s+", " ", re.sub(r"[\[\]:*?/\\]", "_", wish)).strip(" '")[:NAME_CHARACTERS]
        name = base = "Sheet" if name.lower() in ("", "history") else name
        number = 1
        while name.lower() in used:
            number += 1
            name = base[:NAME_CHARACTERS - len(f"_{number}")] + f"_{number}"
        used.add(name.lower())
        names.append(name)
    return names


def contents(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its place, name, rows and columns, and whether it fits into a sheet."""
    found = None
    for position, (name, df) in enumerate(tables.items(), 1):
        cells = [F.max(F.length(F.col(quote_name(c)).cast("string"))) for c in df.columns]
        longest = F.coalesce(F.greatest(F.lit(0), *cells), F.lit(0))
        row = df.agg(F.count("*").alias("rows"), longest.alias("_longest")).select(
            F.lit(position).alias("position"), F.lit(name).alias("name"), "rows", F.lit(len(df.columns)).alias("columns"),
            ((F.col("rows") <= SHEET_ROWS) & F.lit(len(df.columns) <= SHEET_COLUMNS)
             & (F.col("_longest") <= CELL_CHARACTERS)).alias("fits_sheet"))
        found = row if found is None else found.union(row)
    return found


def publish_results(spark: SparkSession, results: Sequence[tuple[str, DataFrame]], log: DataFrame, target: str) -> None:
    """Publish ``results`` under names made from the wished ones, with their contents and the cleaning log.

    Tables are written whole, also those too large for a sheet. The new set replaces the old one at once.
    """
    names = sheet_names([wish for wish, _ in results])
    tables = dict(zip(names, [df for _, df in results]))
    publish_set(spark, tables | {LOG: log}, target,
                describe=lambda written: {CONTENTS: contents({name: written[name] for name in names})})


def publish_table_set(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the month's results as one set; returns its list of contents."""
    target = job_output_dir(spark, "month_end", folder)
    publish_results(spark, [
        ("Payroll: cleaned", payroll.clean_payroll_upload(spark, folder)),
        (" payroll_ cleaned", payroll.apply_template(spark, folder)),
        ("GST reconciliation by tax and side", gst.gst_itc_reconciliation(spark, folder)),
        ("History", gst.itc_status_counts(spark, folder)),
    ], payroll.recipe_audit(spark, folder), target)
    return read_set(spark, target)[CONTENTS]
