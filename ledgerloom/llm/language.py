"""Language of each word and document by a linear-chain conditional random field.

A word's features are its character n-grams (those that touch a blank are its affixes) and
the whole word. Learned transitions say how likely a text is to stay in a language or to
switch. The forward-backward algorithm gives each word its probabilities. Neighbouring words
of one language form a run, so that the parts of a mixed text are told apart, and a document
has the language with the largest sum over its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.codepoints import Words
from ledgerloom.llm.training import Adam, fold, labelled_sample, score_texts
from ledgerloom.session import read_table

ORDERS = (1, 2, 3, 4)
BUCKETS = 1 << 14
#: Words worked on side by side; a longer text is several chains that pass on what they know.
CHAIN = 64
RUNS = "array<struct<start:bigint,end:bigint,lang:string,score:double>>"


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(feature, word, share)``: n-grams share half of a word's weight, the word itself has the rest."""
    parts = [words.grams(n, BUCKETS) for n in ORDERS]
    feature = np.concatenate([g + k * BUCKETS for k, (g, _) in enumerate(parts)])
    word = np.concatenate([w for _, w in parts])
    share = 1 / np.maximum(np.bincount(word, minlength=len(words.start)), 1)
    return (np.append(feature, words.whole(BUCKETS) + len(ORDERS) * BUCKETS), np.append(word, np.arange(len(share))),
            np.append(4 * share[word], np.ones(len(share))))


def _emissions(table: np.ndarray, features: tuple, n_words: int) -> np.ndarray:
    feature, word, share = features
    return np.column_stack([np.bincount(word, table[feature, k] * share, n_words) for k in range(table.shape[1])])


def _messages(e: np.ndarray, known: np.ndarray, step: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each chain learns from the chains before and after it in its text.

    Each chain is summed up as one matrix, from its first word's language to its last word's, so
    that only one step a chain is left to be taken in order.
    """
    chains, length, k = e.shape
    enter, leave = np.ones((chains, k)), np.ones((chains, k))
    several = np.flatnonzero(~(first & np.append(first[1:], True)))
    if not len(several):
        return enter, leave
    through = e[several, 0][:, None, :] * np.eye(k)
    for i in range(1, length):
        moved = (through @ step) * e[several, i][:, None, :]
        through = np.where(known[several, i][:, None, None], moved, through)
        through /= through.sum((1, 2), keepdims=True)
    place = several - np.maximum.accumulate(np.where(first, np.arange(chains), 0))[several]
    later = np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place))[:-1])[1:]
    for at in later:
        m = np.einsum("ci,cij->cj", enter[several[at] - 1], through[at - 1]) @ step
        enter[several[at]] = m / m.sum(-1, keepdims=True)
    for at in reversed(later):
        m = np.einsum("cij,cj->ci", through[at], leave[several[at]]) @ step.T
        leave[several[at] - 1] = m / m.sum(-1, keepdims=True)
    return enter, leave


def marginals(emission: np.ndarray, known: np.ndarray, transition: np.ndarray, pairs: bool = True,
              first: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains side by side.

    ``emission`` is chains x words x languages and ``known`` marks the words that exist. ``first``
    marks the chains that begin a text; the others carry on from the chain before. By default all do.
    Returns each word's probabilities and, if ``pairs``, the expected number of each transition.
    """
    chains, length, k = emission.shape
    step = np.exp(transition)
    e = np.where(known[..., None], np.exp(emission - emission.max(-1, keepdims=True)), 1.0)
    forward, backward = np.empty_like(e), np.ones_like(e)
    if first is not None:
        enter, backward[:, -1] = _messages(e, known, step, first)
        e[:, 0] *= enter
    forward[:, 0] = e[:, 0] / e[:, 0].sum(-1, keepdims=True)
    for i in range(1, length):
        f = np.where(known[:, i, None], (forward[:, i - 1] @ step) * e[:, i], forward[:, i - 1])
        forward[:, i] = f / f.sum(-1, keepdims=True)
    for i in range(length - 2, -1, -1):
        b = np.where(known[:, i + 1, None], (backward[:, i + 1] * e[:, i + 1]) @ step.T, backward[:, i + 1])
        backward[:, i] = b / b.sum(-1, keepdims=True)
    p = forward * backward
    p /= p.sum(-1, keepdims=True)
    pair = np.zeros((k, k))
    for i in range(1, length if pairs else 0):
        both = forward[:, i - 1, :, None] * step * (e[:, i] * backward[:, i])[:, None, :]
        pair += (both / both.sum((1, 2), keepdims=True))[known[:, i]].sum(0)
    return p, pair


def _label(emission: np.ndarray, text: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Probabilities of every word, chain by chain."""
    number = np.arange(len(text)) - np.searchsorted(text, text)
    place = number % CHAIN
    chain = np.cumsum(place == 0) - 1
    laid = np.zeros((chain[-1] + 1, CHAIN, emission.shape[1]))
    known = np.zeros(laid.shape[:2], bool)
    laid[chain, place], known[chain, place] = emission, True
    return marginals(laid, known, transition, pairs=False, first=number[place == 0] == 0)[0][chain, place]


def fit(texts: list[str], language: np.ndarray, n_languages: int, steps: int = 40, seed: int = 3) -> tuple:
    """Train features and transitions together on runs of words from texts of known language.

    Runs of 2 to 16 words from different texts are joined to chains, so that switches occur.
    """
    words = Words(texts)
    truth = np.asarray(language)[words.text]
    features = _features(words)
    random = np.random.default_rng(seed)
    runs = np.cumsum(random.random(len(truth)) < 1 / 8)
    order = np.argsort(random.permutation(runs[-1] + 1)[runs], kind="stable")
    order = order[:len(order) // 32 * 32].reshape(-1, 32)
    gold, known = truth[order], np.ones(order.shape, bool)
    gold_pairs = np.zeros((n_languages, n_languages))
    np.add.at(gold_pairs, (gold[:, :-1].ravel(), gold[:, 1:].ravel()), 1)
    table = np.zeros(((len(ORDERS) + 1) * BUCKETS, n_languages))
    transition = np.zeros((n_languages, n_languages))
    adam = Adam([table, transition], 0.1)
    feature, word, share = features
    for _ in range(steps):
        p, pair = marginals(_emissions(table, features, len(truth))[order], known, transition)
        error = np.zeros((len(truth), n_languages))
        error[order.ravel()] = (p - np.eye(n_languages)[gold]).reshape(-1, n_languages) / order.size
        push = np.column_stack([np.bincount(feature, error[word, k] * share, len(table)) for k in range(n_languages)])
        adam.step([push + 1e-7 * table, (pair - gold_pairs) / order.size + 1e-4 * transition])
    return table, transition


def _runs(words: Words, p: np.ndarray, languages: list[str], lettered: np.ndarray) -> pa.Array:
    """For each text its runs of words with the same likeliest language."""
    best = p.argmax(1)
    new = np.append(True, (np.diff(best) != 0) | (np.diff(words.text) != 0))[:len(best)]
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(best))[:len(at)] - 1
    mean = np.add.reduceat(p.max(1), at) / (last - at + 1) if len(at) else np.zeros(0)
    wanted = lettered[words.text[at]]
    at, last, mean = at[wanted], last[wanted], mean[wanted]
    text = words.text[at]
    parts = pa.StructArray.from_arrays(
        [pa.array(words.start[at] - words.origin[text], pa.int64()), pa.array(words.end[last] - words.origin[text], pa.int64()),
         pa.array(np.array(languages, object)[best[at]], pa.string()), pa.array(np.clip(mean, 0, 1), pa.float64())],
        ["start", "end", "lang", "score"])
    ends = np.cumsum(np.bincount(text, minlength=words.n_texts))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), parts)


def predict(model: tuple, languages: list[str], texts: list[str | None]) -> dict[str, np.ndarray | pa.Array]:
    """The language of each text, its share of the words, and the runs; ``und`` without a letter."""
    words = Words(texts)
    total, p = np.zeros((len(texts), len(languages))), np.zeros((0, len(languages)))
    if len(words.text):
        table, transition = model
        p = _label(_emissions(table, _features(words), len(words.text)), words.text, transition)
        for k in range(len(languages)):
            total[:, k] = np.bincount(words.text, p[:, k], len(texts))
    lettered = np.array([any(c.isalpha() for c in t or "") for t in texts], bool)
    share = total.max(1) / np.maximum(total.sum(1), 1e-9)
    return {"lang_pred": np.where(lettered, np.array(languages, object)[total.argmax(1)], "und"),
            "score": np.where(lettered, np.clip(share, 0, 1), 0.0), "lang_runs": _runs(words, p, languages, lettered)}


def identify_language(docs: DataFrame, examples: DataFrame, per_language: int = 200) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_runs`` to ``docs``, by a model fitted on ``examples`` (``text``, ``lang``).

    ``lang_runs`` holds the stretches of text in one language: ``start`` and ``end`` in characters (the
    end excluded), ``lang``, and as ``score`` the mean probability of their words.

    ``per_language`` bounds the sample that is trained on; of texts of over 3,000 characters it
    holds passages, if shorter ones are too few. A null text, or one without a letter,
    is ``und`` with score 0 and no runs; so is every text if there are no examples. Repeated rows get the
    same answer; other columns stay, those called like the new ones are replaced.
    """
    known = examples.where("lang IS NOT NULL AND text IS NOT NULL")
    languages = [r["lang"] for r in known.select("lang").distinct().orderBy("lang").collect()]
    sample = labelled_sample(known, known, "lang", languages, per_language, most_chars=3_000) if languages else []
    if not len(sample):
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "lang_runs": F.array().cast(RUNS)})
    number = {name: i for i, name in enumerate(languages)}
    model = fit(sample["text"].tolist(), sample["label"].map(number).to_numpy(), len(languages))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return score_texts(docs, lambda texts: predict(shared.value, languages, texts),
                       f"lang_pred string, score double, lang_runs {RUNS}")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one fold in four is held out from training."""
    docs = read_table(spark, folder, "documents")
    examples = docs.where(fold("doc_id", 4) != 2).select("doc_id", "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), examples)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
