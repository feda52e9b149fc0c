"""Statement-document jobs: label-value lines, table cells and field mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import forms as FM
from ledgerloom.plans import sqlparts as S
from ledgerloom.session import read_table

# The starter mapping from output columns to field labels.
FIELD_MAPPING = [("Invoice", "invoice no"), ("Total", "TOTAL AMOUNT"), ("GSTIN", "gstin"), ("Due", "Due Date")]


def extract_label_values(spark: SparkSession, folder: str) -> DataFrame:
    fields = FM.first_label_values(read_table(spark, folder, "pdf_lines"))
    return fields.select("doc", "label", "value_num", "value_text")


def field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return FM.field_catalog(FM.first_label_values(read_table(spark, folder, "pdf_lines")))


def map_fields(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "pdf_lines")
    docs = lines.select("doc").distinct()
    return FM.map_fields(docs, FM.first_label_values(lines), FIELD_MAPPING)


def clean_extracted_cell(spark: SparkSession, folder: str) -> DataFrame:
    return FM.cells_long(read_table(spark, folder, "pdf_cells"))


def stitch_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Table fragments numbered into logical tables per document, header rows marked."""
    return FM.stitch_tables(read_table(spark, folder, "pdf_cells")).drop("cells")


def flatten_table_fields(spark: SparkSession, folder: str) -> DataFrame:
    stitched = FM.stitch_tables(read_table(spark, folder, "pdf_cells"))
    return FM.flatten_table_fields(stitched).select("doc", "key", "value_num", "value_text")


def extract_statement_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of each statement: label-value lines plus flattened table fields."""
    labels = FM.first_label_values(read_table(spark, folder, "pdf_lines")).select(
        "doc", F.col("label").alias("key"), "value_num", "value_text", F.lit("line").alias("origin"))
    tables = FM.flatten_table_fields(FM.stitch_tables(read_table(spark, folder, "pdf_cells"))).select(
        "doc", "key", "value_num", "value_text", F.lit("table").alias("origin"))
    return labels.unionByName(tables)


_TRIM = f"regexp_replace(@X@, '^[{S.WS}]+|[{S.WS}]+$', '', 'g')"


def _typed(expr: str) -> tuple[str, str]:
    t = _TRIM.replace("@X@", expr)
    bare = f"replace({t}, ',', '')"
    empty = f"({t} IS NULL OR {t} = '' OR {t} = '-')"
    num = f"CASE WHEN NOT {empty} AND regexp_full_match({bare}, {S.PLAIN_RE}) THEN CAST({bare} AS DOUBLE) END"
    text = f"CASE WHEN NOT {empty} AND NOT regexp_full_match({bare}, {S.PLAIN_RE}) THEN {t} END"
    return num, text


_LABEL = _TRIM.replace("@X@", "regexp_extract(text, '^([^:]*):', 1)")
_VALUE = _TRIM.replace("@X@", "substr(text, strpos(text, ':') + 1)")
_NUM, _TEXT = _typed("v")

EXTRACT_LABEL_VALUES_SQL = f"""
WITH l AS (SELECT doc, line_no, {_LABEL} AS label, {_VALUE} AS v FROM pdf_lines
           WHERE strpos(text, ':') > 0 AND regexp_full_match({_LABEL}, '\\p{{L}}.{{2,60}}')),
f AS (SELECT doc, label, arg_min(v, line_no) AS v FROM l GROUP BY doc, label)
SELECT doc, label, {_NUM} AS value_num, {_TEXT} AS value_text FROM f
"""
