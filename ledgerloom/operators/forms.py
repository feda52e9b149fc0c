"""Form-field extraction from statement documents already split into text lines and table cells.

Inputs are ``(doc, page, line_no, text)`` lines and ``(doc, page, table_idx,
row_idx, cells)`` table fragments. Turning PDF bytes into those tables is the
job of a layout parser upstream; everything here runs per row or per document
with window functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.numbers import PLAIN_NUMBER
from ledgerloom.functions.text import WHITESPACE_CLASS, collapse_whitespace, strip_whitespace

JOIN = "\u0001"


def clean_cell(c: Column) -> Column:
    """Drop lone capital-letter lines, rejoin numbers wrapped after the decimal point, join the rest."""
    lines = F.filter(F.split(c, "\r?\n"), lambda x: ~x.rlike("^[A-Z]$"))
    joined = F.array_join(lines, JOIN)
    rejoined = F.regexp_replace(joined, "(?<=[0-9]\\.)" + JOIN + "(?=[0-9]+(" + JOIN + "|$))", "")
    return F.when(c.isNotNull(), strip_whitespace(F.regexp_replace(rejoined, JOIN, " "), WHITESPACE_CLASS))


def typed_value(c: Column) -> tuple[Column, Column]:
    """(value_num, value_text): blank or a lone dash is NULL; a plain number once commas are
    removed is numeric; anything else is text."""
    t = strip_whitespace(c, WHITESPACE_CLASS)
    empty = t.isNull() | (t == "") | (t == "-")
    bare = F.regexp_replace(t, ",", "")
    is_num = bare.rlike(PLAIN_NUMBER)
    num = F.when(~empty & is_num, bare.try_cast("double"))
    text = F.when(~empty & ~is_num, t)
    return num, text


def number_text(c: Column) -> Column:
    """A number as its shortest decimal text, never with an exponent: 1250.0 -> '1250', 1.5E7 -> '15000000'."""
    text = c.cast("double").cast("string")
    part = lambda i: F.regexp_extract(text, r"^-?([0-9])\.([0-9]+)E(-?[0-9]+)$", i)
    digits = F.concat(part(1), F.when(part(2) == "0", F.lit("")).otherwise(part(2)))
    shift = part(3).try_cast("int")
    whole = F.rpad(F.substr(digits, F.lit(1), shift + 1), shift + 1, F.lit("0"))
    rest = F.substr(digits, shift + 2)
    large = F.when(rest == "", whole).otherwise(F.concat_ws(".", whole, rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.when(text.contains("E"), F.concat(sign, F.when(shift > 0, large).otherwise(small))).otherwise(
        F.regexp_replace(text, r"\.0$", ""))


def after_first(cells: Column | str) -> Column:
    """All cells but the first."""
    return F.slice(cells, 2, F.greatest(F.size(cells) - 1, F.lit(0)))


def cells_long(cells: DataFrame) -> DataFrame:
    """One row per cell with its cleaned text and typed value."""
    exploded = cells.select("doc", "page", "table_idx", "row_idx", F.posexplode("cells").alias("cell_no", "raw"))
    cleaned = clean_cell(F.col("raw"))
    num, text = typed_value(cleaned)
    return exploded.select("doc", "page", "table_idx", "row_idx", F.col("cell_no").cast("int"),
                           cleaned.alias("cleaned"), num.alias("value_num"), text.alias("value_text"))


LABEL_RE = "^([^:]*):(.*)$"


def label_lines(lines: DataFrame) -> DataFrame:
    """``Label: Value`` lines: label (3-61 characters, starting with a letter) and typed value."""
    label = strip_whitespace(F.regexp_extract("text", LABEL_RE, 1), WHITESPACE_CLASS)
    value = strip_whitespace(F.regexp_extract("text", LABEL_RE, 2), WHITESPACE_CLASS)
    ok = F.col("text").contains(":") & label.rlike("^\\p{L}.{2,60}$")
    num, text = typed_value(value)
    return lines.filter(ok).select("doc", "page", "line_no", label.alias("label"), num.alias("value_num"),
                                   text.alias("value_text"))


def first_label_values(lines: DataFrame) -> DataFrame:
    """Per document and label (exact text) the first line's value."""
    labelled = label_lines(lines)
    pick = F.min_by(F.struct("line_no", "value_num", "value_text"), "line_no")
    return labelled.groupBy("doc", "label").agg(pick.alias("p")).select(
        "doc", "label", F.col("p.line_no").alias("line_no"), F.col("p.value_num").alias("value_num"),
        F.col("p.value_text").alias("value_text"))


def field_catalog(fields: DataFrame) -> DataFrame:
    """Distinct labels ignoring case with the first spelling, an example and the document count."""
    example = F.coalesce(F.col("value_text"), number_text(F.col("value_num")))
    f = fields.withColumn("label_lower", F.lower("label")).withColumn("example", example)
    first = F.min_by(F.struct("label", "example"), F.struct("doc", "line_no"))
    return f.groupBy("label_lower").agg(first.alias("f"), F.count_distinct("doc").alias("documents")).select(
        "label_lower", F.col("f.label").alias("first_spelling"), F.col("f.example").alias("example"),
        F.col("documents").cast("bigint"))


def map_fields(docs: DataFrame, fields: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """One row per document and mapping entry; lookup ignores case; missing or empty values become '0'."""
    entries = F.array(*[F.struct(F.lit(o).alias("output_column"), F.lit(k).alias("json_key")) for o, k in mapping])
    wanted = docs.select("doc", F.inline(entries)).withColumn("_k", F.lower("json_key"))
    value = F.coalesce(F.col("value_text"), number_text(F.col("value_num")))
    by_key = fields.withColumn("_k", F.lower("label")).groupBy("doc", "_k").agg(
        F.min_by(value, "line_no").alias("value"))
    j = wanted.join(by_key, ["doc", "_k"], "left")
    return j.select(F.col("doc").alias("Filename"), "output_column", "json_key",
                    F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit("0")).otherwise(F.col("value"))
                    .alias("value"))


# -- logical tables -------------------------------------------------------------

def _cleaned(cells: Column) -> Column:
    return F.transform(cells, lambda x: strip_whitespace(F.coalesce(clean_cell(x), F.lit("")), WHITESPACE_CLASS))


def _is_header_row(cells: Column) -> Column:
    """Whether cleaned cells are headings: text but no numbers after the first, in a table wider than two columns."""
    rest = after_first(cells)
    return (F.size(cells) > 2) & ~F.exists(rest, _is_number) & F.exists(rest, lambda x: x != "")


def _is_number(x: Column) -> Column:
    return F.regexp_replace(x, ",", "").rlike(PLAIN_NUMBER)


def stitch_tables(cells: DataFrame) -> DataFrame:
    """Number logical tables per document and mark header rows.

    A fragment is one ``(page, table_idx)``. Its first row is a header when the
    table is wider than two columns and the cells after the first are text
    (not numbers, not all empty); a second such row extends the header if two
    or more of its cells are filled and the first is no number either. Cells
    are cleaned before they are judged. A fragment continues the previous table when
    the widths match and it repeats that table's header, or when it has no
    header and is the first table on its page.
    """
    frag_w = Window.partitionBy("doc", "page", "table_idx").orderBy("row_idx")
    rows = cells.withColumn("_rn", F.row_number().over(frag_w)).withColumn("_clean", _cleaned(F.col("cells")))
    rows = rows.withColumn("_hdr", _is_header_row(F.col("_clean")))
    more = F.col("_hdr") & ~_is_number(F.get("_clean", F.lit(0))) & (F.size(F.filter("_clean", lambda x: x != "")) >= 2)
    frags = rows.groupBy("doc", "page", "table_idx").agg(
        F.max(F.when(F.col("_rn") == 1, F.size("cells"))).alias("width"),
        F.max(F.when(F.col("_rn") == 1, F.col("_hdr"))).alias("has_header"),
        F.first(F.when(F.col("_rn") == 1, F.col("cells")), ignorenulls=True).alias("first_cells"),
        F.max(F.when(F.col("_rn") == 2, more)).alias("second_header"))
    order = Window.partitionBy("doc").orderBy("page", "table_idx")
    frags = frags.withColumn("_prev_width", F.lag("width").over(order))
    goes_on = F.coalesce((F.col("width") == F.col("_prev_width")) & (F.col("table_idx") == 0), F.lit(False))
    # The header of the table that a fragment may continue: that of the last fragment with a header,
    # or none if a table without one began since.
    spelling = F.array_join(F.transform("first_cells", lambda x: F.lower(collapse_whitespace(x))), JOIN, "")
    frags = frags.withColumn("_header", F.when(F.col("has_header"), spelling))
    known = F.when(F.col("has_header"), F.col("_header")).when(~goes_on, F.lit(""))
    frags = frags.withColumn("_known", known).withColumn("_table_header", F.last("_known", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1)))
    repeats = (F.col("width") == F.col("_prev_width")) & (F.col("_header") == F.col("_table_header"))
    continues = F.coalesce(F.when(F.col("has_header"), repeats).otherwise(goes_on), F.lit(False))
    frags = frags.withColumn("table_no", F.sum(F.when(continues, 0).otherwise(1)).over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    out = rows.join(frags.select("doc", "page", "table_idx", "table_no", "has_header", "second_header", "width"),
                    ["doc", "page", "table_idx"])
    is_header = F.col("has_header") & ((F.col("_rn") == 1) | ((F.col("_rn") == 2) & F.col("second_header")))
    return out.select("doc", "page", "table_idx", "row_idx", F.col("table_no").cast("int"), is_header.alias("is_header"),
                      F.col("width").cast("int"), "cells")


def flatten_table_fields(stitched: DataFrame) -> DataFrame:
    """Turn logical-table cells into keyed fields ``T<n> | <section> | <row> - <column>``.

    Tables up to two columns give ``T<n> | <row>``. In wider tables a row with
    no values starts a section (and is itself a field with no value).
    Repeated keys within a document get `` (2)``, `` (3)``.
    """
    table_order = Window.partitionBy("doc", "table_no").orderBy("page", "table_idx", "row_idx")
    # A heading that wraps into a second row is one heading; repeats on later pages add nothing.
    rows = F.array_sort(F.collect_list(F.struct("page", "table_idx", "row_idx", "cells")))
    first = F.filter("rows", lambda r: (r["page"] == F.col("rows")[0]["page"])
                     & (r["table_idx"] == F.col("rows")[0]["table_idx"]))
    joined = F.aggregate(first, F.array().cast("array<string>"), lambda done, r: F.zip_with(
        done, r["cells"], lambda x, y: F.concat_ws(" ", F.nullif(x, F.lit("")), F.nullif(collapse_whitespace(y), F.lit("")))))
    header = stitched.filter("is_header").groupBy("doc", "table_no").agg(rows.alias("rows")).select(
        "doc", "table_no", F.transform(joined, lambda h: F.nullif(h, F.lit(""))).alias("header"))
    body = stitched.filter(~F.col("is_header")).join(header, ["doc", "table_no"], "left")
    label = strip_whitespace(F.coalesce(F.element_at("cells", 1), F.lit("")), WHITESPACE_CLASS)
    rest = after_first("cells")
    valueless = F.forall(rest, lambda x: strip_whitespace(F.coalesce(x, F.lit("")), WHITESPACE_CLASS).isin("", "-"))
    wide = F.col("width") > 2
    body = body.withColumn("_label", label).withColumn("_section_start", wide & valueless)
    body = body.withColumn("_section", F.last(F.when(F.col("_section_start"), F.col("_label")), ignorenulls=True)
                           .over(table_order.rowsBetween(Window.unboundedPreceding, 0)))
    prefix = F.concat(F.lit("T"), F.col("table_no").cast("string"))
    section_rows = body.filter("_section_start").select(
        "doc", "page", "table_idx", "row_idx", F.lit(0).alias("cell_no"),
        F.concat_ws(" | ", prefix, F.col("_label")).alias("key"), F.lit(None).cast("string").alias("raw"))
    cells = body.filter(~F.col("_section_start")).select(
        "doc", "page", "table_idx", "row_idx", "width", "header", "_label", "_section", prefix.alias("_t"),
        F.posexplode(rest).alias("pos", "raw"))
    column = F.coalesce(strip_whitespace(F.try_element_at("header", F.col("pos") + 2), WHITESPACE_CLASS),
                        F.concat(F.lit("Column "), (F.col("pos") + 2).cast("string")))
    key = F.when(F.col("width") <= 2, F.concat_ws(" | ", F.col("_t"), F.col("_label"))).otherwise(
        F.concat_ws(" | ", F.col("_t"), F.col("_section"), F.concat(F.col("_label"), F.lit(" - "), column)))
    value_rows = cells.select("doc", "page", "table_idx", "row_idx", (F.col("pos") + 1).alias("cell_no"),
                              key.alias("key"), "raw")
    fields = section_rows.unionByName(value_rows)
    cleaned = clean_cell(F.col("raw"))
    num, text = typed_value(cleaned)
    numbered = F.row_number().over(Window.partitionBy("doc", "key").orderBy("page", "table_idx", "row_idx", "cell_no"))
    out = fields.withColumn("_n", numbered)
    return out.select("doc", F.when(F.col("_n") == 1, F.col("key")).otherwise(
        F.concat(F.col("key"), F.lit(" ("), F.col("_n").cast("string"), F.lit(")"))).alias("key"),
        num.alias("value_num"), text.alias("value_text"), "page", "table_idx", "row_idx", "cell_no")
