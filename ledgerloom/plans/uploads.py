"""Jobs over uploaded delimited files held as raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.ordering import drop_edges
from ledgerloom.session import read_table
from ledgerloom.sources import delimited as D

def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_lines")


def detect_file_dialects(spark: SparkSession, folder: str) -> DataFrame:
    """Delimiter, byte-order mark, line counts and header width for every uploaded file."""
    return D.detect_dialects(lines(spark, folder))


def readable(raw: DataFrame) -> DataFrame:
    """Lines of files that can be read (see :func:`delimited.unreadable_files`)."""
    return raw.join(D.unreadable_files(raw).select("file_id"), "file_id", "left_anti")


def read_lines_as_cells(raw: DataFrame) -> DataFrame:
    raw = readable(raw)
    heads = D.headers(raw, D.detect_dialects(raw))
    return D.long_cells(raw, heads)


def read_uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded file as an all-text table in long form: one row per data line and heading."""
    return read_lines_as_cells(lines(spark, folder))


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    raw = lines(spark, folder)
    heads = D.headers(raw, D.detect_dialects(raw))
    return heads.select("file_id", F.posexplode("names").alias("pos", "column_name")).select(
        "file_id", (F.col("pos") + 1).cast("int").alias("column_no"), "column_name")


def stamp_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines stamped with their source row (the line number, header on line 1), dropping
    lines whose first cell is empty."""
    raw = lines(spark, folder)
    dialects = D.detect_dialects(raw).select("file_id", "delimiter")
    data = raw.filter(F.col("line_no") > 1).join(dialects, "file_id")
    first = F.try_element_at(D.split_cells(F.col("line"), F.col("delimiter")), F.lit(1))
    return data.select("file_id", F.col("line_no").cast("int").alias("source_row"), first.alias("key_value")).filter(
        F.col("key_value").isNotNull())


def append_lines(raw: DataFrame, skip_top: int = 0, skip_bottom: int = 1) -> DataFrame:
    """Stack files by heading name after skipping lines per file; one row per data line and
    column of the union of all headings."""
    raw = readable(raw)
    kept = drop_edges(raw, ["file_id"], "line_no", skip_top, skip_bottom)
    dialects = D.detect_dialects(raw).select("file_id", "delimiter")
    heads = D.headers(kept, dialects)
    # One row with all headings, added to each file's headings.
    union = heads.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("union"))
    with_pos = heads.join(F.broadcast(union)).select("file_id", "delimiter", "header_line_no",
                            F.transform("union", lambda c: F.struct(
                                c.alias("column_name"), F.array_position(F.col("names"), c).alias("pos")))
                            .alias("columns"))
    names = raw.groupBy("file_id").agg(F.first("file_name", ignorenulls=True).alias("source_file"))
    data = kept.join(with_pos, "file_id").filter(F.col("line_no") > F.col("header_line_no"))
    cells = data.select("file_id", "line_no", "columns", D.split_cells(F.col("line"), F.col("delimiter")).alias("cells"))
    out = cells.select("file_id", "line_no", "cells", F.explode("columns").alias("c")).select(
        "file_id", F.col("line_no").cast("int").alias("line_no"), F.col("c.column_name").alias("column_name"),
        F.when(F.col("c.pos") > 0, F.try_element_at("cells", F.col("c.pos").cast("int"))).alias("value"))
    return out.join(names, "file_id").select("source_file", "line_no", "column_name", "value")


def append_files(spark: SparkSession, folder: str) -> DataFrame:
    """All uploaded files stacked by heading name, the last line of each skipped, file named per row."""
    return append_lines(lines(spark, folder), skip_top=0, skip_bottom=1)


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """A unique slug per uploaded file with its data-row and column counts."""
    raw = lines(spark, folder)
    heads = D.headers(raw, D.detect_dialects(raw))
    files = raw.groupBy("file_id").agg(F.first("file_name", ignorenulls=True).alias("file_name"),
                                       F.count_if(F.col("line_no") > 1).alias("rows"))
    named = D.unique_slugs(files)
    return named.join(heads, "file_id", "left").select(
        "file_id", "slug", F.col("rows").cast("bigint").alias("rows"),
        F.coalesce(F.size("names"), F.lit(0)).cast("int").alias("columns"))


def unreadable_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return D.unreadable_files(lines(spark, folder))
