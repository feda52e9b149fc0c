"""Follow-up reports on suppliers: which invoices disagree, and how late they are filed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.operators import reconcile as R
from ledgerloom.plans import gst


def rank_mismatches(register: DataFrame, gst_return: DataFrame) -> DataFrame:
    """One row per supplier: invoices in each state and the tax credit at risk, largest first.

    An invoice is ``not_filed`` if only the register has it, ``not_booked`` if only the return has
    it, and otherwise ``differs`` or ``agrees`` by whether each tax is within the tolerance.
    """
    left, right, pairs = gst.gst_sides(register, gst_return)
    taxes = range(len(pairs))
    booked, filed = (sum((F.col(f"{side}{i}") for i in taxes), F.lit(0).cast(R.MONEY)) for side in "lr")
    apart = F.greatest(*[F.abs(F.col(f"l{i}") - F.col(f"r{i}")) for i in taxes]) > F.lit(gst.TOLERANCE)
    state = (F.when(F.col("right_rows") == 0, "not_filed").when(F.col("left_rows") == 0, "not_booked")
             .when(apart, "differs").otherwise("agrees"))
    risk = F.when(F.col("state") == "not_filed", booked).when(
        F.col("state") == "differs", F.greatest(booked - filed, F.lit(0).cast(R.MONEY)))
    invoices = R.key_totals(left, right, len(pairs)).withColumn("state", state)
    suppliers = invoices.groupBy(F.substring_index("match_key", "-", 1).alias("supplier")).agg(
        *[F.count_if(F.col("state") == s).alias(s) for s in ("not_filed", "not_booked", "differs", "agrees")],
        F.coalesce(F.sum(risk).cast("double"), F.lit(0.0)).alias("credit_at_risk"))
    # One row per supplier is left by now.
    order = Window.orderBy(F.desc(F.round("credit_at_risk", 2)), "supplier")
    return suppliers.withColumn("rank", F.row_number().over(order).cast("bigint"))


def file_month(source_file: Column) -> Column:
    """The month (``yyyyMM``) at the end of a file's name, or NULL."""
    found = F.regexp_extract(source_file, r"([0-9]{4}(?:0[1-9]|1[0-2]))\.[^./]*$", 1)
    return F.nullif(found, F.lit(""))


def filing_lag(register: DataFrame, gst_return: DataFrame) -> DataFrame:
    """Booked invoices and their tax by the month of booking and the month of filing."""
    left, right, pairs = gst.gst_sides(register, gst_return)
    month, booked = file_month(F.col("source_file")), F.col("side") == "left"
    tax = sum((F.col(f"a{i}") for i in range(len(pairs))), F.lit(0).cast(R.MONEY))
    invoices = left.unionByName(right).groupBy("match_key").agg(
        F.count_if(booked).alias("rows"), F.min(F.when(booked, month)).alias("booked_month"),
        F.min(F.when(~booked, month)).alias("filed_month"), F.sum(F.when(booked, tax)).alias("tax"))
    months = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 5, 2).cast("int")
    return invoices.where("rows > 0").groupBy("booked_month", "filed_month").agg(
        F.count("*").alias("invoices"), F.sum("tax").cast("double").alias("tax")).select(
        "booked_month", "filed_month", (months("filed_month") - months("booked_month")).alias("months_late"),
        "invoices", "tax")


def supplier_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers ranked by the tax credit at risk in one period's ledgers."""
    return rank_mismatches(*gst.load_ledgers(spark, folder))


def itc_filing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many months after booking suppliers filed the period's invoices."""
    return filing_lag(*gst.load_ledgers(spark, folder))
