"""How a recipe adds up from requests, and which columns may refer to each other."""

from __future__ import annotations

import pytest

from ledgerloom.operators.relationships import alike, column_subjects


def step(action, **params):
    return {"action": action, "params": params}


def test_column_subjects():
    assert column_subjects("agenda_items", "id") == {"agenda_items", "agenda_item"}
    assert column_subjects("meeting", "Meeting_Ref_No") == {"meeting_ref_no", "meeting_ref", "ref_no", "ref"}
    assert column_subjects("payroll", "emp_id") == {"emp_id", "emp"}


def test_alike():
    assert alike({"emp"}, {"employee"}) and alike({"a"}, {"a"})
    assert not alike({"em"}, {"employee"}) and not alike({"dept"}, {"employee"})


SALES = "source_file string, row_no long, region string, product string, amount double, note string"
