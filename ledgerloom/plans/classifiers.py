"""Learned tags for evaluation answers and chat messages whose stored tag is unusable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions.text import WHITESPACE_CLASS, strip_whitespace
from ledgerloom.operators import classify as CL
from ledgerloom.operators.responses import OTHER, tag_items
from ledgerloom.session import read_table


def vocabulary(train: DataFrame) -> int:
    """Distinct training tokens, the Laplace smoothing denominator (a single number)."""
    return max(int(train.select(F.explode("features").alias("t")).agg(F.approx_count_distinct("t")).collect()[0][0]), 1)


def _norm(c):
    return F.lower(strip_whitespace(c, WHITESPACE_CLASS))


def answer_frames(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows with a bucket label, rows to score)."""
    tag = F.filter("buckets", lambda b: _norm(b) == _norm(F.col("classified_tag")))
    r = results.withColumn("_label", F.try_element_at(tag, F.lit(1))).withColumn(
        "features", CL.tokens(F.col("question"), F.col("raw_answer")))
    return r.filter(F.col("_label").isNotNull()), r.filter(F.col("_label").isNull())


def classify_answers(train: DataFrame, score: DataFrame) -> DataFrame:
    counts, classes = CL.train_counts(train.withColumnRenamed("_label", "tag"), ["field_id"], "tag", "features")
    pred = CL.predict(score, ["field_id", "invitee_id"], ["field_id"], "buckets", "features", counts, classes,
                      "tag", vocabulary(train), name_weight=3.0)
    return pred.select("field_id", "invitee_id", F.col("predicted").alias("predicted_tag"))


def answer_tag_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket tags for answers whose stored tag is not one of the question's buckets."""
    train, score = answer_frames(read_table(spark, folder, "evaluation_results"))
    return classify_answers(train, score)


def message_frames(messages: DataFrame, agenda: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training messages with a known item, messages to score), each with tokens of its own text,
    its sender and its neighbours in the conversation, and the meeting's candidate items."""
    tagged = tag_items(messages, agenda)
    conv = Window.partitionBy("meeting_id", "invitee_id").orderBy("message_id")
    feats = F.concat(
        CL.tokens(F.col("text")),
        F.array(F.concat(F.lit("sender_"), F.col("sender"))),
        F.transform(CL.tokens(F.lag("text").over(conv)), lambda t: F.concat(F.lit("prev_"), t)),
        F.transform(CL.tokens(F.lead("text").over(conv)), lambda t: F.concat(F.lit("next_"), t)),
    )
    t = tagged.withColumn("features", feats)
    items = agenda.groupBy("meeting_id").agg(F.array_sort(F.collect_set("title")).alias("_titles"))
    t = t.join(items, "meeting_id", "left").withColumn(
        "candidates", F.concat(F.coalesce("_titles", F.array().cast("array<string>")), F.array(F.lit(OTHER))))
    known = F.col("item") != OTHER
    return t.filter(known).withColumn("label", F.col("item")), t.filter(~known)


def classify_messages(train: DataFrame, score: DataFrame) -> DataFrame:
    train = train.withColumn("_all", F.lit(0))
    score = score.withColumn("_all", F.lit(0))
    counts, classes = CL.train_counts(train, ["_all"], "label", "features")
    pred = CL.predict(score, ["message_id"], ["_all"], "candidates", "features", counts, classes, "label",
                      vocabulary(train), name_weight=3.0)
    return pred.select("message_id", F.col("predicted").alias("predicted_item"))


def message_tag_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Agenda items for messages whose tag is missing or unknown."""
    train, score = message_frames(read_table(spark, folder, "meeting_messages"),
                                  read_table(spark, folder, "agenda_items"))
    return classify_messages(train, score)
