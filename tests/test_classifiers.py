"""Tag classifiers: predictions stay within the allowed classes and beat the majority baseline."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.plans import classifiers as C


def _majority(train, keys, label):
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), label)
    return (train.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("r", F.row_number().over(w)).filter("r = 1").select(*keys, F.col(label).alias("majority")))


def test_answers_beat_majority_on_held_out_fifth(spark, sf_dir):
    train, _ = C.answer_frames(spark.read.parquet(f"{sf_dir}/evaluation_results.parquet"))
    hold = F.pmod(F.xxhash64("field_id", "invitee_id"), F.lit(5)) == 0
    fit, held = train.filter(~hold), train.filter(hold)
    pred = C.classify_answers(fit, held).join(held.select("field_id", "invitee_id", "_label"),
                                              ["field_id", "invitee_id"])
    acc = pred.agg(F.avg((F.col("predicted_tag") == F.col("_label")).cast("double"))).collect()[0][0]
    base = held.join(_majority(fit, ["field_id"], "_label"), "field_id", "left").agg(
        F.avg(F.coalesce(F.col("majority") == F.col("_label"), F.lit(False)).cast("double"))).collect()[0][0]
    assert acc >= base


def test_answer_predictions_are_buckets(spark, sf_dir):
    out = C.answer_tag_classifier(spark, sf_dir)
    res = spark.read.parquet(f"{sf_dir}/evaluation_results.parquet").select("field_id", "invitee_id", "buckets")
    bad = out.join(res, ["field_id", "invitee_id"]).filter(~F.array_contains("buckets", F.col("predicted_tag")))
    assert bad.count() == 0


def test_messages_beat_conversation_majority(spark, sf_dir):
    train, score = C.message_frames(spark.read.parquet(f"{sf_dir}/meeting_messages.parquet"),
                                    spark.read.parquet(f"{sf_dir}/agenda_items.parquet"))
    hold = F.pmod(F.xxhash64("message_id"), F.lit(5)) == 0
    fit, held = train.filter(~hold), train.filter(hold)
    pred = C.classify_messages(fit, held).join(held.select("message_id", "label", "meeting_id", "invitee_id"),
                                               "message_id")
    acc = pred.agg(F.avg((F.col("predicted_item") == F.col("label")).cast("double"))).collect()[0][0]
    base = held.join(_majority(fit, ["meeting_id", "invitee_id"], "label"), ["meeting_id", "invitee_id"], "left").agg(
        F.avg(F.coalesce(F.col("majority") == F.col("label"), F.lit(False)).cast("double"))).collect()[0][0]
    assert acc >= base
    assert C.classify_messages(fit, score).count() == score.count()


def test_messages_are_not_gathered_by_candidate_item(spark):
    # Made-up chat messages; the last two name no agenda item.
    messages = spark.createDataFrame(
        [(1, 1, 1, "user", "pump valve pump", "Repairs"), (2, 1, 2, "user", "invoice unpaid invoice", " bills "),
         (3, 1, 3, "user", "valve and pump", None), (4, 1, 4, "user", "unpaid invoice", "misc")],
        "message_id long, meeting_id long, invitee_id long, sender string, text string, agenda_tag string")
    agenda = spark.createDataFrame([(1, 1, "Repairs", "discussion"), (1, 2, "Bills", "discussion")],
                                   "meeting_id long, position int, title string, kind string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to copy
    try:
        out = C.classify_messages(*C.message_frames(messages, agenda))
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in out.collect()} == {(3, "Repairs"), (4, "Bills")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert not re.search(r"hashpartitioning\(label#\d+, (token#\d+, )?\d+\)", plan)
