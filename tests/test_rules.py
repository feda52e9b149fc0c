"""Rule checks, scorecards, report queries and task replay."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from ledgerloom.operators import checks as CK
from ledgerloom.plans import rules as RU

ORACLE_CASES = [
    (RU.run_check, RU.RUN_CHECK_SQL, None),
    (RU.check_exceptions, RU.CHECK_EXCEPTIONS_SQL, None),
    (RU.check_scorecard, RU.CHECK_SCORECARD_SQL, ["rule"]),
    (RU.check_totals, RU.CHECK_TOTALS_SQL, None),
    (RU.sql_report_item, RU.SQL_REPORT_ITEM_SQL, ["source_file"]),
]


@pytest.mark.parametrize("job,sql,keys", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, keys):
    assert_same_rows(job(spark, sf_dir).toPandas(), duck.execute(sql).df(), keys)


def test_writing_queries_are_refused(spark):
    for sql in ["DROP TABLE x", "SELECT 1; DELETE FROM x", "INSERT INTO x SELECT 1", "SET a = 1", "TABLE x",
                "FROM x INSERT INTO y SELECT * INSERT INTO z SELECT *", "CACHE TABLE x"]:
        with pytest.raises(CK.NotReadOnly):
            CK.assert_read_only(spark, sql)


@pytest.mark.parametrize("sql, value", [
    ("SELECT ';' AS v", ";"), ("SELECT '--x' AS v", "--x"), ("SELECT '/*k*/' AS v", "/*k*/"),
    ("-- note\nWITH a AS (SELECT 'drop table x' AS v) SELECT * FROM a", "drop table x"),
])
def test_quoted_text_is_left_alone(spark, sql, value):
    assert CK.run_query(spark, sql).first().v == value


def test_scorecard_from_rule_results(spark):
    a = spark.createDataFrame([("e1", 0.1, "Yes"), ("e2", 0.2, "No"), ("e3", 0.3, "No")],
                              "employee string, criteria_result double, criteria_met string")
    b = spark.createDataFrame([("e1", 0.1, " yes"), ("e2", 0.2, "YES"), ("e3", None, None)],
                              "employee string, criteria_result double, criteria_met string")
    card = CK.scorecard(CK.rule_counts("a", a).unionByName(CK.rule_counts("b", b)))
    got = {r.rule: (r.met, r.breached, r.records) for r in card.collect()}
    assert got == {"a": (1, 2, 3), "b": (2, 0, 2)}
    assert CK.totals(card).collect()[0].breaches == 2


def test_validation_lists_bad_values(spark, sf_dir):
    got = {r.variant: (r.valid, r.bad_values) for r in RU.validate_check_result(spark, sf_dir).collect()}
    assert got["rule"] == (True, [])
    assert got["broken"][0] is False and 0 < len(got["broken"][1]) <= 10
    assert got["broken"][1] == sorted(got["broken"][1])


def test_replay_isolates_failures(spark, sf_dir):
    status = {r.name: r.status for r in RU.replay_saved_task(spark, sf_dir).collect()}
    assert status["tax by state"] == "ok" and status["needs a dropped column"] == "failed"
    assert status["writes"] == "failed" and status["register has voucher"] == "ok"
    assert status["large return is for review"] == "ok" and status["no verdict"] == "failed"


def test_replayed_rules_see_the_changed_tables(spark, sf_dir):
    _, outputs = RU.replay_task(spark, sf_dir)
    card = {r.rule: r for r in outputs["scorecard"].collect()}
    assert card["large return is for review"].breached == 0 and card["register has voucher"].met > 0
