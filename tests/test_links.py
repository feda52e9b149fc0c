"""Merges, key checks, lookups and column changes against reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from ledgerloom.operators import columns as XC
from ledgerloom.operators import relationships as RL
from ledgerloom.plans import links as L

ORACLE_CASES = [
    (L.merge_datasets, L.MERGE_DATASETS_SQL, None),
    (L.lookup_column, L.LOOKUP_COLUMN_SQL, ["message_id"]),
    (L.key_containment, L.KEY_CONTAINMENT_SQL, ["child"]),
    (L.duplicate_parent_keys, L.DUPLICATE_PARENT_KEYS_SQL, None),
    (L.orphan_rows, L.ORPHAN_ROWS_SQL, None),
    (L.check_relationships, L.CHECK_RELATIONSHIPS_SQL, ["child"]),
    (L.linked_table_query, L.LINKED_TABLE_QUERY_SQL, ["meeting_id"]),
    (L.add_calculated_column, L.ADD_CALCULATED_COLUMN_SQL, ["source_file", "row_no"]),
    (L.update_column_values, L.UPDATE_COLUMN_VALUES_SQL, ["source_file", "row_no"]),
    (L.affected_row_count, L.AFFECTED_ROW_COUNT_SQL, ["condition"]),
    (L.preview_rows, L.PREVIEW_ROWS_SQL, ["source_file", "row_no"]),
]


@pytest.mark.parametrize("job,sql,keys", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, keys):
    assert_same_rows(job(spark, sf_dir).toPandas(), duck.execute(sql).df(), keys)


def test_null_keys_match_in_merges(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("b", 20)], "k string, x int")
    rows = RL.merge(left, right, ["k"], ["k"], "inner", "l", "r").collect()
    assert [(r.k, r.x__l, r.x__r) for r in rows] == [(None, 1, 10)]


def test_star_schema_checks(spark):
    sales = spark.createDataFrame([("c1", "s1", 100.0), ("c2", "s2", 50.0), ("c1", "s1", 250.0), ("c9", "s1", 75.0)],
                                  "cust_id string, sku string, basic double")
    customer = spark.createDataFrame([("c1", "Ana"), ("c2", "Bo"), ("c3", "Cy")], "id string, name string")
    stock = spark.createDataFrame([("s1", "Widget"), ("s2", "Gadget")], "sku string, name string")
    t = {"sales": sales, "customer": customer, "stock": stock}
    c = RL.check_link(t, RL.Link("sales", "cust_id", "customer", "id")).collect()[0]
    assert c.verdict == "orphans" and c.orphans == 1 and abs(c.containment - 2 / 3) < 1e-9
    assert RL.check_link(t, RL.Link("sales", "sku", "stock", "sku")).collect()[0].verdict == "ok"
    found = {(r.child_table, r.child_column, r.parent_table, r.parent_column) for r in RL.suggest_links(t).collect()}
    assert ("sales", "sku", "stock", "sku") in found
    assert ("customer", "name", "stock", "name") not in found and ("stock", "name", "customer", "name") not in found


def test_cycles_are_not_enforced():
    a = RL.Link("a", "x", "b", "y")
    b = RL.Link("b", "y", "a", "x")
    self_link = RL.Link("e", "manager", "e", "id")
    out = RL.enforceable([a, b, self_link], {(a.child, a.parent): "ok", (b.child, b.parent): "ok",
                                             (self_link.child, self_link.parent): "ok"})
    assert [(ok, reason) for _, ok, reason in out] == [(True, "ok"), (False, "cycle"), (False, "cycle")]


def test_calculated_columns_refuse_existing_names(spark):
    df = spark.createDataFrame([(1.0,)], "IGST double")
    with pytest.raises(XC.ColumnRefused):
        XC.add_calculated_column(df, "igst", "1")
    salary = spark.createDataFrame([("e1", 1000.0), ("e2", 2000.0)], "employee_id string, basic_salary double")
    master = spark.createDataFrame([("e1", "HR"), ("e2", "Sales")], "employee_id string, department string")
    j = RL.merge(salary, master, ["employee_id"], ["employee_id"], "left")
    out = XC.add_calculated_column(j, "bonus", "basic_salary * CASE WHEN department = 'HR' THEN 0.1 ELSE 0.01 END")
    assert sorted(r.bonus for r in out.collect()) == [20.0, 100.0]
