"""Delimited text uploads held as lines: dialect detection, splitting and headers.

Input is a long table of raw lines, ``(file_id, file_name, line_no, line)``,
one row per line of each uploaded file. Everything here is a column
expression or a grouped aggregation over that table, so a folder with
millions of files is read in parallel and a very large file is split by the
engine like any other large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.text import WHITESPACE_CLASS

# Candidate delimiters in the order they are preferred on ties: comma, semicolon, tab, pipe.
DELIMITERS = [",", ";", "\t", "|"]
BOM = "﻿"
QUOTED = '"[^"]*("|$)'


def _regex_literal(ch: str) -> str:
    return "\\" + ch if ch in ".^$*+?()[]{}|\\" else ch


def count_outside_quotes(line: Column, delimiter: str) -> Column:
    """Occurrences of ``delimiter`` outside double-quoted stretches."""
    bare = F.regexp_replace(line, QUOTED, "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(delimiter), F.lit("")))


def split_cells(line: Column, delimiter: Column | str) -> Column:
    """Split a line on the delimiter outside double quotes; quoted cells lose their quotes
    and ``""`` becomes ``"``. A quote that is never closed runs to the end of the line. Empty
    cells become NULL."""
    if isinstance(delimiter, str):
        delimiter = F.lit(delimiter)
    escaped = F.regexp_replace(delimiter, "([.^$*+?()\\[\\]{}|\\\\])", "\\\\$1")
    # Read from left to right: each cell follows a delimiter, the first one that is put before the line.
    cell = F.concat(escaped, F.lit('((?:"[^"]*+(?:"|$)|[^"'), escaped, F.lit("])*+)"))
    parts = F.regexp_extract_all(F.concat(delimiter, line), cell, F.lit(1))

    def unquote(p: Column) -> Column:
        inner = F.regexp_replace(p, '^"|"$', "")
        return F.when(p.rlike('^"(?s:.*)"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(p)

    return F.transform(parts, lambda p: F.nullif(unquote(p), F.lit("")))


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^" + BOM, "")


def detect_dialects(lines: DataFrame) -> DataFrame:
    """Per file: delimiter, byte-order mark, line counts and header width.

    For each candidate, count its occurrences outside quotes on each non-blank
    line; the score is the number of lines whose count equals the most common
    non-zero count. The highest positive score wins, earlier candidates on
    ties; comma when nothing scores. Counts are combined map-side, so the cost
    is one pass over the lines.
    """
    blank = F.col("line").rlike("^" + WHITESPACE_CLASS + "*$")
    per_line = lines.filter(~blank).select(
        "file_id", F.posexplode(F.array(*[count_outside_quotes(F.col("line"), d) for d in DELIMITERS]))
        .alias("cand", "cnt"))
    freq = per_line.filter(F.col("cnt") > 0).groupBy("file_id", "cand", "cnt").agg(F.count(F.lit(1)).alias("n"))
    scores = freq.groupBy("file_id", "cand").agg(F.max("n").alias("score"))
    best = scores.groupBy("file_id").agg(F.max_by("cand", F.struct(F.col("score"), -F.col("cand"))).alias("cand"))
    files = lines.groupBy("file_id").agg(
        F.first("file_name", ignorenulls=True).alias("file_name"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.min_by("line", "line_no").alias("first_line"),
    )
    delim = F.element_at(F.array(*[F.lit(d) for d in DELIMITERS]), F.coalesce(F.col("cand"), F.lit(0)) + 1)
    out = files.join(best, "file_id", "left").withColumn("delimiter", delim)
    header = strip_bom(F.col("first_line"))
    return out.select(
        "file_id", "file_name", "delimiter",
        F.col("first_line").startswith(BOM).alias("has_bom"),
        F.col("lines").cast("bigint").alias("lines"),
        F.col("blank_lines").cast("bigint").alias("blank_lines"),
        F.size(split_cells(header, F.col("delimiter"))).cast("int").alias("header_cells"),
    )


def header_names(cells: Column) -> Column:
    """Distinct heading names: empty ones become ``column_<n>``; a name already taken gets the
    first free of ``.1``, ``.2`` and so on."""
    named = F.transform(cells, lambda c, i: F.coalesce(c, F.concat(F.lit("column_"), (i + 1).cast("string"))))

    def add(taken: Column, name: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(1), F.size(taken) + 1), lambda k: F.concat_ws(".", name, k))
        free = F.filter(numbered, lambda n: ~F.array_contains(taken, n))
        return F.concat(taken, F.array(F.when(F.array_contains(taken, name), F.get(free, F.lit(0))).otherwise(name)))

    return F.aggregate(named, F.array().cast("array<string>"), add)


def headers(lines: DataFrame, dialects: DataFrame, header_line: Column | None = None) -> DataFrame:
    """One row per file with its delimiter and heading names taken from its first line."""
    first = lines.groupBy("file_id").agg(F.min_by("line", "line_no").alias("_h"), F.min("line_no").alias("_hl"))
    joined = first.join(dialects.select("file_id", "delimiter"), "file_id")
    return joined.select("file_id", "delimiter", F.col("_hl").alias("header_line_no"),
                         header_names(split_cells(strip_bom(F.col("_h")), F.col("delimiter"))).alias("names"))


def long_cells(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Data lines (after each file's header line) as one row per line and heading."""
    data = lines.join(heads, "file_id").filter(F.col("line_no") > F.col("header_line_no"))
    cells = data.select("file_id", "line_no", "names", split_cells(F.col("line"), F.col("delimiter")).alias("cells"))
    return cells.select("file_id", "line_no", F.posexplode("names").alias("pos", "column_name"), "cells").select(
        "file_id", F.col("line_no").cast("int").alias("line_no"), (F.col("pos") + 1).cast("int").alias("column_no"),
        "column_name", F.try_element_at("cells", F.col("pos") + 1).alias("value"))


def unreadable_files(lines: DataFrame) -> DataFrame:
    """Files that cannot be read as tables because their first line never arrived."""
    per_file = lines.groupBy("file_id").agg(F.first("file_name", ignorenulls=True).alias("file_name"),
                                            F.min("line_no").alias("first_line_no"))
    return per_file.filter(F.col("first_line_no") != 1).select(
        "file_id", "file_name", F.lit("line 1 (the header) is missing").alias("reason"))


def slug(name: Column, limit: int = 48) -> Column:
    """Table name from a file name: last path part without extension, lower case, other runs to '_'."""
    base = F.regexp_extract(name, "([^/\\\\]*)$", 1)
    stem = F.regexp_replace(base, "\\.[^.]*$", "")
    s = F.regexp_replace(F.lower(stem), "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.substring(s, 1, limit)


def unique_slugs(files: DataFrame) -> DataFrame:
    """Append ``_2``, ``_3`` to a slug already taken by a file with a smaller id.

    Of files that want the same name, the one with the smallest id has it and the others try
    their next number, until all names differ.
    """
    same = Window.partitionBy("_slug").orderBy("file_id")
    wanted = files.withColumn("_slug", slug(F.col("file_name"))).withColumn("_n", F.row_number().over(same))
    name = F.when(F.col("_n") == 1, F.col("_slug")).otherwise(F.concat_ws("_", "_slug", "_n"))
    while True:
        wanted = wanted.withColumn("slug", name).withColumn(
            "_late", F.row_number().over(Window.partitionBy("slug").orderBy("file_id")) > 1).checkpoint()
        if wanted.where("_late").isEmpty():
            return wanted.drop("_slug", "_n", "_late")
        wanted = wanted.withColumn("_n", F.col("_n") + F.col("_late").cast("int"))
