"""Summaries, pivots and unpivots as steps of a recipe.

Their parameters are plain JSON values. Like the cleaning steps they work with the columns that
are there and report the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.operators import reshape as X
from ledgerloom.operators.cleaning import StepResult


def _usable(df: DataFrame, measures: Sequence[dict]) -> tuple[list[tuple[str, str]], list[str], list[str]]:
    """``(measures that can be worked out, absent columns, warnings)``."""
    kept, absent, warnings = [], [], []
    for measure in measures:
        column, function = measure["column"], measure["function"]
        if function not in X.AGGREGATES:
            raise ValueError(f"unknown aggregate {function!r}")
        if column not in df.columns:
            absent.append(column)
        elif function in X.NUMERIC_ONLY and not X.is_numeric(df, column):
            warnings.append(f"{column} is not numeric and has no {function}")
        else:
            kept.append((column, function))
    return kept, absent, warnings


def group_summarise(df: DataFrame, measures: Sequence[dict], group_by: Sequence[str] = (),
                    output_names: dict[str, str] | None = None) -> StepResult:
    """One row for each group; without ``group_by`` one row of totals."""
    kept, absent, warnings = _usable(df, measures)
    absent = [c for c in group_by if c not in df.columns] + absent
    if not kept:
        return StepResult(df, absent, warnings, skipped=True)
    out = X.group_summarise(df, [c for c in group_by if c in df.columns], kept, output_names=output_names)
    return StepResult(out, absent, warnings, changes_rows=True)


def pivot(df: DataFrame, index: Sequence[str], columns: str, measures: Sequence[dict], values: Sequence | None = None,
          fill_value=None, output_names: dict[str, str] | None = None) -> StepResult:
    """Spread ``measures`` over the values of ``columns``; given ``values`` fix the headings beforehand."""
    kept, absent, warnings = _usable(df, measures)
    if any(function == "median" for _, function in kept):
        raise ValueError("a pivot has no medians")
    absent = [c for c in (*index, columns) if c not in df.columns] + absent
    if not kept or absent:
        return StepResult(df, absent, warnings, skipped=True)
    out = X.pivot(df, index, columns, kept, fill_value=fill_value, values=values)
    return StepResult(X.rename_outputs(out, output_names or {}), absent, warnings, changes_rows=True)


def unpivot(df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str] | None = None,
            variable_name: str = "Attribute", value_name: str = "Value") -> StepResult:
    """Stack ``value_columns``, by default all but ``id_columns``, into rows of name and value."""
    ids = [c for c in id_columns if c in df.columns]
    wanted = [c for c in df.columns if c not in ids] if value_columns is None else value_columns
    values = [c for c in wanted if c in df.columns]
    absent = [c for c in (*id_columns, *wanted) if c not in df.columns]
    if not values:
        return StepResult(df, absent, skipped=True)
    return StepResult(X.unpivot(df, ids, values, variable_name, value_name), absent, changes_rows=True)


RESHAPES = {"group_summarise": group_summarise, "pivot": pivot, "unpivot": unpivot}
