"""Small helpers shared by operators: column checks and long-to-wide helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns an operator needs."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> None:
    """Fail early, before any job runs, when required columns are absent."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")


def present_columns(df: DataFrame, columns: Iterable[str]) -> tuple[list[str], list[str]]:
    """Split ``columns`` into those the frame has and those it lacks."""
    have = set(df.columns)
    cols = list(columns)
    return [c for c in cols if c in have], [c for c in cols if c not in have]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def struct_rows(items: Sequence[tuple[str, Column]], name_field: str, value_field: str) -> Column:
    """An array of ``struct(name, value)`` for ``inline`` - a one-pass unpivot."""
    return F.array(*[F.struct(F.lit(n).alias(name_field), v.alias(value_field)) for n, v in items])
