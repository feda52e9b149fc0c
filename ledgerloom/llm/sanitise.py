"""Find personal data, and the ordinary words that give a person away.

Known formats (e-mail, IP address, payment card, phone) are found by pattern and are the
protected entities. Words that stand near an entity again and again, and seldom anywhere
else in the corpus, reveal it even when the entity itself is masked. How strongly a word
does so is measured by co-occurrence counts over all documents: the share of the word's
texts that hold the entity, and the bits of information that the word gives about it.
Words over both thresholds are reported, and generalised when a text is sanitised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.joins import broadcast_if_small
from ledgerloom.llm.spans import SPAN, match_spans, ordered_spans, replace_spans, rewrite_text, spans_text
from ledgerloom.session import read_table

# The possessive quantifiers (++) and look-behinds keep long runs of text from being searched over and over.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
KINDS = ["email", "ip", "card", "phone", "term"]
NOT_TERM = r"[^\p{L}\p{N}]+"
#: The first and last character of a piece of text, with the rest of the words that they belong to.
EDGES = r"(?s)^(?:[\p{L}\p{N}]+|.)|(?:[\p{L}\p{N}]+|.)$"
#: Characters on either side of an entity that count as its surroundings.
REACH = 60


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    backwards = F.split(F.reverse(_digits(value)), "")
    digits = F.transform(F.filter(backwards, lambda d: d != ""), lambda d: d.cast("int"))
    weighted = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d)))
    total = F.aggregate(weighted, F.lit(0), lambda s, d: s + d)
    return F.when(F.length(_digits(value)).between(13, 19), total % 10 == 0).otherwise(F.lit(False))


def personal_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, card and phone numbers; none for null or empty text."""
    body = F.coalesce(text, F.lit(""))
    return F.concat(match_spans(body, EMAIL, "email"),
                    match_spans(body, IP, "ip", lambda m: F.regexp_like(m, F.lit(IP_PARTS))),
                    match_spans(body, CARD, "card", _is_card),
                    match_spans(body, PHONE, "phone", lambda m: F.length(_digits(m)).between(9, 15)))


def text_key(text: Column) -> Column:
    """A 256-bit digest that stands for a whole text."""
    return F.unhex(F.sha2(text, 256))


def _terms(text: Column) -> Column:
    return F.filter(F.array_distinct(F.split(F.lower(text), NOT_TERM)), lambda w: w != "")


def revealing_terms(docs: DataFrame, text: str = "text", least_texts: int = 3, least_share: float = 0.5,
                    least_bits: float = 4.0) -> DataFrame:
    """``text_key, terms``: for each distinct text, the words in it that reveal a protected entity.

    A word counts once for each different text in which it stands near the entity, so that
    exact copies add nothing. It is revealing if ``least_texts`` texts hold it there, if at least
    ``least_share`` of the texts that hold the word hold it near the entity, and if seeing the
    word makes the entity at least ``2 ** least_bits`` times as likely.
    """
    found = docs.select(F.col(text).alias("t"), F.explode(personal_spans(F.col(text))).alias("s"))
    # One character more on each side, or a blank where the text ends, tells which words are cut.
    before = F.lpad(F.substring("t", F.greatest(F.col("s.start") - REACH, F.lit(1)),
                                F.least(F.col("s.start") + 1, F.lit(REACH + 2))), REACH + 2, " ")
    after = F.rpad(F.substring("t", F.col("s.end"), F.lit(REACH + 2)), REACH + 2, " ")
    around = F.concat_ws(" ", *[F.regexp_replace(side, EDGES, "") for side in (before, after)])
    entity = F.concat_ws(":", "s.kind", F.when(F.col("s.kind").isin("card", "phone"), _digits(F.col("s.value")))
                         .otherwise(F.lower("s.value")))
    near = found.select(entity.alias("entity"), around.alias("around"),
                        text_key(F.col("t")).alias("text_key")).distinct().checkpoint()
    terms = near.withColumn("term", F.explode(_terms(F.col("around"))))
    pairs = terms.groupBy("entity", "term").agg(F.count_distinct("text_key").alias("n_both"))
    # The texts that hold a word near any entity are some of those that hold it at all, so words
    # that are common near entities can be left out before the whole corpus is counted.
    held_near = terms.groupBy("term").agg(F.count_distinct("text_key").alias("n_near"))
    pairs = pairs.where(F.col("n_both") >= least_texts).join(held_near, "term").where(
        F.col("n_both") >= least_share * F.col("n_near")).drop("n_near")
    pairs = broadcast_if_small(pairs)
    candidates = broadcast_if_small(pairs.select("term").distinct())
    # Only the candidate words are counted, over every distinct text.
    held = docs.select(text_key(F.col(text)).alias("text_key"), F.explode(_terms(F.col(text))).alias("term"))
    held = held.join(candidates, "term").distinct().checkpoint()
    n_texts = docs.select(text_key(F.col(text)).alias("text_key")).distinct().count()
    n_entity = near.groupBy("entity").agg(F.count_distinct("text_key").alias("n_entity"))
    share = F.least(F.col("n_both") / F.col("n_term"), F.lit(1.0))
    revealing = (pairs.join(held.groupBy("term").agg(F.count("*").alias("n_term")), "term").join(n_entity, "entity")
                 .where((share >= least_share) & (F.log2(share * n_texts / F.col("n_entity")) >= least_bits))
                 .select("term").distinct())
    return held.join(revealing, "term").groupBy("text_key").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def find_personal_data(docs: DataFrame, text: str = "text", **thresholds: float) -> DataFrame:
    """Add ``personal``: spans of personal data and of revealing words, by kind, then start.

    Null and empty texts have none, an empty table stays empty and repeated rows get the same
    spans. Other columns stay as they are; one called ``personal`` is replaced.
    """
    terms = broadcast_if_small(revealing_terms(docs, text, **thresholds)).select(
        F.col("text_key").alias("_key"), F.col("terms").alias("_terms"))
    marked = docs.withColumn("_key", text_key(F.col(text))).join(terms, "_key", "left")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?iu:"), F.array_join("_terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    words = F.when(F.col("_terms").isNotNull(), match_spans(F.col(text), pattern, "term")).otherwise(
        F.array().cast(SPAN))
    spans = ordered_spans(F.concat(personal_spans(F.col(text)), words), KINDS, kind_first=True)
    return marked.withColumn("personal", spans).drop("_key", "_terms")


def sanitise(docs: DataFrame, text: str = "text", **thresholds: float) -> DataFrame:
    """``docs`` with personal data masked by kind and revealing words generalised to ``[TERM]``."""
    spans = ordered_spans(F.col("personal"), KINDS, kind_first=False)
    masked = replace_spans(F.col("text"), spans, lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
    return rewrite_text(docs, text, lambda rows: find_personal_data(rows, **thresholds), masked)


def personal_data_digest(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: personal data of each kind, a digest of its places, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS[:4]],
        F.sha2(spans_text(F.filter(spans, lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"))
