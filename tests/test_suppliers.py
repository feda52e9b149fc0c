"""Supplier reports on a few made-up invoices."""

from __future__ import annotations

from ledgerloom.plans import suppliers

REGISTER = ("source_file string, row_no long, invoice_no string, gst_reg_no string, comm_inv_no string, "
            "igst string, cgst string, sgst string")
RETURN = ("source_file string, row_no long, gstin_of_supplier string, invoice_number string, igst double, "
          "cgst double, sgst double, itc_availability string")


def ledgers(spark):
    register = [("b_202504.xlsx", 3, "v1", "S1", "A/1", "10", "0", "0"), ("b_202505.xlsx", 3, "v2", "S1", "A2", "5", "5", "5"),
                ("b_202505.xlsx", 4, "v3", "S2", "B1", "100", "0", "0"), ("notes.xlsx", 5, "v4", "S2", "B2", "7", "0", "0"),
                ("b_202504.xlsx", 6, None, "S2", "B3", "9", "0", "0")]
    filed = [("r_202506.xlsx", 5, "S1", "a1", 10.0, 0.0, 0.0, "Yes"), ("r_202505.xlsx", 6, "S1", "A2", 5.0, 5.0, 1.0, "Yes"),
             ("r_202505.xlsx", 7, "S3", "C1", 3.0, 0.0, 0.0, "Yes"), ("r_202504.xlsx", 8, "S2", "B2", 7.0, 0.0, 0.0, "No")]
    return spark.createDataFrame(register, REGISTER), spark.createDataFrame(filed, RETURN)


def test_suppliers_rank_by_credit_at_risk(spark):
    found = suppliers.rank_mismatches(*ledgers(spark)).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [("S2", 1, 0, 0, 1, 100.0, 1), ("S1", 0, 0, 1, 1, 4.0, 2), ("S3", 0, 1, 0, 0, 0.0, 3)]


def test_months_between_booking_and_filing(spark):
    found = {tuple(r) for r in suppliers.filing_lag(*ledgers(spark)).collect()}
    assert found == {("202504", "202506", 2, 1, 10.0), ("202505", "202505", 0, 1, 15.0), ("202505", None, None, 1, 100.0),
                     (None, "202504", None, 1, 7.0)}
