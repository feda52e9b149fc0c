"""Token counts of documents and of their sections, from one encoding of the whole text.

Encoding each section by itself gives other tokens than encoding the document. So every
document is encoded once, the byte range of each token is mapped back onto the text, and
token ranges are joined to section ranges. A token that crosses a boundary is allotted by
a stated rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.codepoints import slices
from ledgerloom.session import read_table

#: How byte-level vocabularies expect text to be split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "largest", "split")
#: Longer runs of white space are encoded in parts of this length, as the splitter cannot hold them whole.
LONGEST_BLANK = 4_096


def bounded_blanks(text: str) -> list[str]:
    """``text`` in parts, cut only within very long runs of white space."""
    cuts = [at for run in re.finditer(rf"\s{{{LONGEST_BLANK + 1},}}", text)
            for at in range(run.start() + LONGEST_BLANK, run.end(), LONGEST_BLANK)]
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]


def attribute(lengths: np.ndarray, ends: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens in each section, given the bytes of each token and the end of each section.

    Sections follow each other without a gap and cover the text. ``first`` gives a token to the
    section of its first byte, ``largest`` to the one that holds most of it (the earlier of two
    equal ones), and ``split`` shares it by bytes.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    counts = np.zeros(len(ends))
    if not len(lengths):
        return counts
    stop = np.cumsum(lengths)
    start = stop - lengths
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    if rule == "first":
        return np.bincount(first, minlength=len(ends)).astype(float)
    whole = first == last
    counts += np.bincount(first[whole], minlength=len(ends))
    begins = np.append(0, ends[:-1])
    for i in np.flatnonzero(~whole):
        inside = np.arange(first[i], last[i] + 1)
        held = np.minimum(ends[inside], stop[i]) - np.maximum(begins[inside], start[i])
        if rule == "split":
            counts[inside] += held / lengths[i]
        else:
            counts[inside[held.argmax()]] += 1
    return counts


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", rule: str = "first",
                 separator: str = "\n") -> DataFrame:
    """``key, section, start, end, n_tokens``: a row for each section of each document.

    A section ends after each ``separator``; positions count characters. The sections of a
    document add up to the tokens of its whole text. Null and empty texts have one section of
    no tokens. Repeated rows are counted each, and other columns are left out. ``vocabulary``
    is a file of base64 tokens and ranks that the driver can read; it is sent to the executors.
    """
    with open(vocabulary, encoding="ascii") as file:
        shared = docs.sparkSession.sparkContext.broadcast([line for line in file if line.strip()])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in shared.value)}
        encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        size = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            size[rank] = len(token)
        for batch in batches:
            for begin, end in slices(batch["text"]):
                found = []
                for k, t in zip(batch["key"].iloc[begin:end], batch["text"].iloc[begin:end]):
                    t = t if isinstance(t, str) else ""
                    parts = t.split(separator)
                    parts = [p + separator for p in parts[:-1]] + ([parts[-1]] if parts[-1] or len(parts) == 1 else [])
                    ends = np.cumsum([len(p.encode("utf-8", "replace")) for p in parts])
                    tokens = [token for part in bounded_blanks(t) for token in encoding.encode_ordinary(part)]
                    counts = attribute(size[np.array(tokens, np.int64)], ends, rule)
                    stops = np.cumsum([len(p) for p in parts])
                    found.append((k, parts, stops, counts))
                lengths = [len(f[1]) for f in found]
                stops = np.concatenate([f[2] for f in found])
                yield pd.DataFrame({
                    "key": pd.Series([f[0] for f in found], dtype=object).repeat(lengths).to_numpy(),
                    "section": np.concatenate([np.arange(n) for n in lengths]),
                    "start": np.concatenate([np.append(0, f[2][:-1]) for f in found]), "end": stops,
                    "n_tokens": np.concatenate([f[3] for f in found])})

    kind = docs.schema[key].dataType.simpleString()
    counted = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        run, f"key {kind}, section int, start long, end long, n_tokens double")
    return counted.withColumnRenamed("key", key)


def section_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens in every line of every document; a token belongs to the line of its first byte.

    The vocabulary is by default the 50,000-token file in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents")
    return count_tokens(docs, vocabulary).withColumn("n_tokens", F.col("n_tokens").cast("long"))
