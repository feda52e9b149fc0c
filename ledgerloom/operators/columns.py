"""Calculated columns and conditional updates on working tables, written as SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.relationships import Link


class ColumnRefused(ValueError):
    """A column change that would break the table or one of its links."""


def add_calculated_column(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add ``name`` computed by a SQL expression; the analyser type-checks it before any job runs.

    An existing column name, in any case, is refused.
    """
    if not name or not name.strip():
        raise ColumnRefused("a column needs a name")
    if name.lower() in {c.lower() for c in df.columns}:
        raise ColumnRefused(f"column {name!r} already exists")
    out = df.withColumn(name, F.expr(expression))
    out.schema  # analyse now: a bad expression fails here
    return out


def add_calculated_columns(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Add several calculated columns in order; later ones may use earlier ones."""
    for name, expression in columns:
        df = add_calculated_column(df, name, expression)
    return df


def update_column_values(df: DataFrame, column: str, value_expression: str, condition: str | None = None) -> DataFrame:
    """Set ``column`` to the expression where the condition holds (everywhere without one).

    The column keeps its type; rows where the condition is false or NULL keep their value.
    """
    if column not in df.columns:
        raise ColumnRefused(f"no column {column!r}")
    dtype = df.schema[column].dataType
    value = F.expr(value_expression).cast(dtype)
    new = value if condition is None else F.when(F.coalesce(F.expr(condition), F.lit(False)), value).otherwise(F.col(column))
    out = df.withColumn(column, new)
    out.schema
    return out


def affected_row_count(df: DataFrame, condition: str | None = None) -> DataFrame:
    """How many rows an update would touch (NULL counts as false)."""
    if condition is None:
        return df.agg(F.count(F.lit(1)).alias("rows"))
    return df.agg(F.count_if(F.coalesce(F.expr(condition), F.lit(False))).alias("rows"))


def drop_working_column(df: DataFrame, table: str, column: str, enforced: Sequence[Link]) -> tuple[DataFrame, bool, str]:
    """Drop a column unless an enforced link uses it; returns (frame, dropped, reason)."""
    for link in enforced:
        if (link.child_table, link.child_column) == (table, column) or (link.parent_table, link.parent_column) == (
                table, column):
            return df, False, "enforced link"
    if column not in df.columns:
        return df, False, "no such column"
    return df.drop(column), True, "ok"
