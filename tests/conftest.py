"""Shared fixtures: one local session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest

from ledgerloom.session import build_session, ensure_checkpoint_dir

TABLES = [
    "purchase_register", "gst_return", "upload_lines", "payroll_sheet", "employee_master", "pdf_cells",
    "pdf_lines", "meeting_invitees", "agenda_items", "grid_answers", "meeting_messages", "evaluation_results",
]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="ledgerloom-tests")
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, (str, bytes)) else v)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, rtol: float = 1e-9) -> None:
    """Compare two result sets as multisets of rows (column order from ``actual``)."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    expected = expected[list(actual.columns)]
    a, b = normalise(actual), normalise(expected)
    keys = list(keys or a.columns)

    def ordered(df: pd.DataFrame) -> pd.DataFrame:
        sort_key = df[keys].astype(str).agg("\x1f".join, axis=1) if len(df) else pd.Series([], dtype=str)
        return df.assign(_k=sort_key.values).sort_values("_k", kind="stable").drop(columns="_k").reset_index(drop=True)

    a, b = ordered(a), ordered(b)
    assert len(a) == len(b), (len(a), len(b))
    pd.testing.assert_frame_equal(a, b, check_dtype=False, check_exact=False, rtol=rtol)
