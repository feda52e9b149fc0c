"""Find credentials: known formats, and strings that pass a battery of randomness tests.

Long unbroken strings are candidates. Each gets an inferred encoding (its alphabet)
and three tests: chi-squared uniformity over the alphabet, a runs test and a lag-one
serial-correlation test. Strings that look random are then held against ordinary
text: the fewer repeated characters a string of its length has, the smaller its
p-value. Hexadecimal strings repeat characters as often as text does, but as many letters
of text seldom keep to A to F; their digits say nothing. A Benjamini-Hochberg threshold per length band, taken over the candidates
of the whole corpus, keeps the share of false alarms down.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.spans import SPAN, match_spans, ordered_spans, replace_spans, rewrite_text, spans_text
from ledgerloom.session import read_table

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
# An equals sign parts a name from its value, or pads base64 at the end.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
KINDS = ["assign", "access", "hex", "random"]

#: Alphabets in which secrets are written, smallest first.
ENCODINGS = [
    ("decimal", "0123456789"),
    ("hex", "0123456789abcdef"),
    ("hex_upper", "0123456789ABCDEF"),
    ("lower", "abcdefghijklmnopqrstuvwxyz"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
]
#: Chance that two characters of ordinary text are the same.
TEXT_COINCIDENCE = 0.066
#: Share of the letters A to F in ordinary text.
TEXT_HEX = 0.32


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function (logistic approximation, error below 0.0002)."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``."""
    return F.greatest(normal_cdf(-z), F.lit(1e-30))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times."""
    return F.transform(F.array(value), use)[0]


def _total(xs: Column, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(xs, F.lit(0.0), lambda total, x: total + of(x))


def randomness(value: Column) -> Column:
    """``struct<p_random, p_text, hex>`` of a string; null if no encoding fits.

    ``p_random`` combines the three tests by Fisher's method: a small value means that the
    string is not random in its alphabet. ``p_text`` is the chance that ordinary text of
    that length repeats as few characters or, for ``hex``, that its letters all come before G.
    """
    letters = F.lit(None).cast("string")
    for _, alphabet in reversed(ENCODINGS):
        letters = F.when(F.length(F.translate(value, alphabet, "")) == 0, alphabet).otherwise(letters)

    def numbers(alphabet: Column) -> Column:
        return F.struct(F.length(alphabet).cast("double").alias("k"), F.length(value).cast("double").alias("n"),
                        F.transform(F.filter(F.split(value, ""), lambda c: c != ""),
                                    lambda c: F.position(c, alphabet).cast("double")).alias("x"))

    def sums(s: Column) -> Column:
        x, k, n = s["x"], s["k"], s["n"]
        pairs = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        squares = _total(F.array_distinct(x),
                         lambda c: F.pow(F.size(F.filter(x, lambda d: d == c)).cast("double"), F.lit(2.0)))
        return F.struct(k.alias("k"), n.alias("n"), x.alias("x"), pairs.alias("pairs"), squares.alias("squares"),
                        (_total(x, lambda v: v) / n).alias("mean"))

    def statistics(s: Column) -> Column:
        k, n, mean, half = s["k"], s["n"], s["mean"], s["k"] / 2
        high = _total(s["x"], lambda v: F.when(v > half, 1.0).otherwise(0.0))
        changes = _total(s["pairs"], lambda p: F.when((p["a"] > half) != (p["b"] > half), 1.0).otherwise(0.0))
        return F.struct(k.alias("k"), n.alias("n"), s["squares"].alias("squares"), changes.alias("changes"),
                        (2 * high * (n - high)).alias("product"),
                        _total(s["x"], lambda v: (v - mean) * (v - mean)).alias("variance"),
                        _total(s["pairs"], lambda p: (p["a"] - mean) * (p["b"] - mean)).alias("lagged"))

    def tests(s: Column) -> Column:
        n, free, product = s["n"], s["k"] - 1, s["product"]
        ratio = F.greatest((s["k"] * s["squares"] / n - n) / free, F.lit(0.0))
        uniform = (F.pow(ratio, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        spread = F.sqrt(F.greatest(product * (product - n) / (n * n * (n - 1)), F.lit(1e-9)))
        runs = (s["changes"] - product / n) / spread
        serial = F.when(s["variance"] > 0, s["lagged"] / s["variance"]).otherwise(1.0) * F.sqrt(n)
        expected = n * (n - 1) * TEXT_COINCIDENCE
        fewer = (s["squares"] - n - expected) / F.sqrt(2 * expected * (1 - TEXT_COINCIDENCE))
        fisher = -2 * (F.log(_tail(uniform)) + F.log(2 * _tail(F.abs(runs))) + F.log(2 * _tail(F.abs(serial))))
        hexadecimal = s["k"] == 16
        lettered = F.length(F.translate(value, "0123456789", "")).cast("double")
        p_text = F.when(hexadecimal, F.greatest(F.pow(F.lit(TEXT_HEX), lettered), F.lit(1e-30))).otherwise(_tail(-fewer))
        return F.struct(_tail((F.pow(F.greatest(fisher, F.lit(0.0)) / 6, F.lit(1 / 3)) - (1 - 2 / 54))
                              / F.lit((2 / 54) ** 0.5)).alias("p_random"), p_text.alias("p_text"),
                        hexadecimal.alias("hex"))

    tested = _let(letters, lambda a: _let(numbers(a), lambda s: _let(sums(s), lambda t: _let(statistics(t), tests))))
    return F.when(letters.isNotNull(), tested)


def length_band(value: Column, hexadecimal: Column) -> Column:
    """Bands that double in length: 20-39 characters, 40-79, and so on; below 0 for hexadecimal strings.

    These have bands of their own, so that many of them do not ease the threshold of the others.
    """
    band = F.floor(F.log2(F.length(value) / 20)).cast("int")
    return F.when(hexadecimal, -1 - band).otherwise(band)


def discovery_thresholds(tested: DataFrame, false_share: float) -> DataFrame:
    """The least ``-10 log10(p_text)`` that counts as a discovery in each length band.

    Benjamini-Hochberg over rounded p-values, so that only counts are ranked: a band has
    at most 300 steps. Expects ``band``, ``p_text`` and ``p_random`` of every candidate.
    """
    steps = tested.groupBy("band", F.floor(-10 * F.log10("p_text")).cast("int").alias("step")).agg(
        F.count("*").alias("n"))
    ranked = steps.withColumns({
        "found": F.sum("n").over(Window.partitionBy("band").orderBy(F.desc("step"))),
        "all": F.sum("n").over(Window.partitionBy("band")),
    })
    return (ranked.where(F.pow(F.lit(10.0), -F.col("step") / 10) <= false_share * F.col("found") / F.col("all"))
            .groupBy("band").agg(F.min("step").alias("least_step")))


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = 0.01,
                 least_random: float = 0.01) -> DataFrame:
    """Add ``secrets``: the spans of every secret in ``text``, ordered by start, then kind.

    Null and empty texts have none, an empty table stays empty and repeated rows get the
    same spans. Other columns stay as they are; one called ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    tested = F.transform(match_spans(body, CANDIDATE, "random"),
                         lambda s: F.struct(s.alias("span"), randomness(F.rtrim(s["value"], F.lit("="))).alias("p")))
    each = docs.select(F.explode(tested).alias("c")).where("c.p IS NOT NULL").select(
        length_band(F.col("c.span.value"), F.col("c.p.hex")).alias("band"), "c.p.p_text")
    # One row for each doubling of length, however large the corpus.
    least = {r["band"]: r["least_step"] for r in discovery_thresholds(each, false_share).collect()}

    def discovered(c: Column) -> Column:
        band, step = length_band(c["span"]["value"], c["p"]["hex"]), F.floor(-10 * F.log10(c["p"]["p_text"]))
        enough = F.lit(False)
        for b, s in least.items():
            enough = enough | ((band == b) & (step >= s))
        return F.coalesce((c["p"]["p_random"] >= least_random) & enough, F.lit(False))

    random = F.transform(F.filter(tested, discovered), lambda c: c["span"]) if least else F.array().cast(SPAN)
    assign = match_spans(body, ASSIGN, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 6)
    known = F.concat(assign, match_spans(body, ACCESS, "access"), match_spans(body, HEX, "hex"), random)
    return docs.withColumn("secrets", ordered_spans(known, KINDS, kind_first=False))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; no row is dropped.

    Null texts stay null.
    """
    return rewrite_text(docs, text, find_secrets,
                        replace_spans(F.col("text"), F.col("secrets"), lambda s: F.lit("[SECRET]")))


def secret_digest(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: secrets of each known format, a digest of their places, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans_text(F.filter(spans, lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"))
