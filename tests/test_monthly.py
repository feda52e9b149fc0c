"""Monthly rule figures on small made-up payrolls, and against plain counting."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerloom.functions.numbers import parse_number
from ledgerloom.plans import monthly
from ledgerloom.session import read_table
from ledgerloom.sources.sinks import job_output_dir, read_set


def test_months_come_from_file_names(spark):
    names = {"pay_2025-04.csv": "2025-04", "a.b/x2025-12.xlsx": "2025-12", "pay_2025-13.csv": None, "2025-04_x.csv": None, "2025-04": None, None: None}
    df = spark.createDataFrame([(n,) for n in names], "f string")
    assert {r[0]: r[1] for r in df.select("f", monthly.month_of("f")).collect()} == names


def test_each_month_is_compared_with_the_latest_earlier_one(spark):
    rows = [("2025-01", True), ("2025-01", False), ("2025-03", True), ("2025-03", None), (None, False), ("2025-04", None)]
    found, problems = monthly.monthly_rules(spark.createDataFrame(rows, "month string, good boolean"), {"bad": "missing > 1", "good": "good"})
    got = {(r.month, r.rule): tuple(r)[2:] for r in found.collect()}
    assert got["2025-01", "good"] == ("ok", 1, 1, 50.0, None) and got["2025-03", "good"] == ("ok", 1, 0, 0.0, -50.0)
    assert got["2025-04", "good"] == ("ok", 0, 0, 0.0, 0.0) and got[None, "good"] == ("ok", 0, 1, 100.0, None)
    assert {v for (_, rule), v in got.items() if rule == "bad"} == {("failed", None, None, None, None)} and len(got) == 8
    assert [r.rule for r in problems.collect()] == ["bad"]


def test_payroll_rules_equal_plain_counting(spark, data_root):
    folder = f"{data_root}/odd"
    people = defaultdict(list)
    for r in read_table(spark, folder, "employee_master").collect():
        people[r.emp_id].append(r.department)
    counts, months = Counter(), set()
    payroll = read_table(spark, folder, "payroll_sheet")
    for r in payroll.select("emp_id", monthly.month_of("source_file").alias("month"), parse_number("basic").alias("basic"),
                            parse_number("bonus").alias("bonus")).collect():
        months.add(r.month)
        if r.basic is not None and r.bonus is not None:
            share = Decimal("0.1") if people.get(r.emp_id) == ["HR"] else Decimal("0.01")
            counts[r.month, "bonus allowed", Decimal(str(r.bonus)) <= Decimal(str(r.basic)) * share] += 1
        if r.emp_id is not None:
            counts[r.month, "employee known", r.emp_id in people] += 1
    found = {(r.month, r.rule): r for r in monthly.compare_monthly_rules(spark, folder).collect()}
    assert len(found) == 3 * len(months)
    for (month, rule), r in found.items():
        if rule != "grade set":
            assert (r.status, r.met, r.breached) == ("ok", counts[month, rule, True], counts[month, rule, False])
            assert r.breached_pct == pytest.approx(100 * r.breached / max(r.met + r.breached, 1))
    assert "grade" in read_set(spark, job_output_dir(spark, "monthly_rules", folder))["problems"].first().problem
