"""Find toxic documents and the sentences that make them so.

Labels mark whole documents, while offence sits in single sentences.  Each
sentence gets a probability from its words, and a document is toxic if at least
one of its sentences is: one minus the product of their complements (*noisy-or*).
Training fits the weights to document labels through that formula, so the weights
also tell which sentences offend.

Length alone makes no document toxic.  A sentence without known words still has a
small chance, the background.  It is taken out of every sentence and counted once
for the whole document, so only what words add to it adds up.

Weights belong to whole words and to *stems*, the beginnings of longer words, so
that inflected and compounded forms that the labelled documents lack count too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents to learn from, and most characters of text among them.
SAMPLE_DOCS = 16_000
SAMPLE_CHARS = 40_000_000
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")
#: Letters of the shortest and longest stems.
STEM = (4, 16)
#: Words whose stems are remembered at a time.
KNOWN_WORDS = 300_000
#: Stems counted at a time.
COUNTED_STEMS = 100_000
#: Standard errors by which a stem's share among toxic documents must exceed that among others.
LEAST_LINK = 5.0

SCORES = "doc_id long, score double, sentences array<struct<start:int,end:int,score:double>>"


def _stems_of(word: str) -> list[str]:
    """Beginnings that the word goes on from, then the whole word, marked by a space at its end."""
    return [*(word[:k] for k in range(STEM[0], min(STEM[1] + 1, len(word)))), f"{word} "]


def _heads(stems: Iterable[str]) -> frozenset[str]:
    """First letters of stems; a word that starts otherwise has none of them."""
    return frozenset(s.rstrip()[: STEM[0]] for s in stems)


class _Longest(dict[str, str]):
    """The longest known stem of each word, or none; looked up once while the word stays known."""

    def __init__(self, known: Iterable[str]) -> None:
        super().__init__()
        self.known = frozenset(known)
        self.heads = _heads(self.known)

    def __missing__(self, word: str) -> str:
        stems = _stems_of(word) if word[: STEM[0]] in self.heads else []
        found = next((s for s in reversed(stems) if s in self.known), "")
        if len(self) < KNOWN_WORDS and len(word) < 100:
            self[word] = found
        return found


class Stems:
    """Finds known stems in sentences."""

    def __init__(self, known: Iterable[str]) -> None:
        self.longest = _Longest(known)

    def of(self, sentence: str) -> list[str]:
        """The different stems in a lower-case sentence, in alphabetical order."""
        found = set(map(self.longest.__getitem__, _WORD.findall(sentence)))
        found.discard("")
        return sorted(found)


@dataclass(frozen=True)
class SentenceModel:
    """Weights of stems for a sentence's log-odds of being toxic."""

    bias: float
    weights: dict[str, float]

    @cached_property
    def stems(self) -> Stems:
        return Stems(self.weights)

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Probability that a text is toxic, and (start, end, probability) of sentences at 0.5 or more."""
        background = np.logaddexp(0.0, self.bias)
        calm, found, weights, stems = -background, [], self.weights, self.stems
        lowered = text.lower()
        if len(lowered) != len(text):
            lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        for m in _SENTENCE.finditer(lowered):
            hits = stems.of(m[0])
            if not hits:
                continue
            z = self.bias + sum(weights[w] for w in hits)
            calm -= np.logaddexp(0.0, z) - background
            if z >= 0:
                found.append((m.start(), m.end(), float(1 / (1 + np.exp(-z)))))
        return float(-np.expm1(calm)), found


def stem_counts(texts: Iterable[str], toxic: Iterable[bool]) -> Iterator[pd.DataFrame]:
    """How many toxic texts and how many others have each stem, in parts of bounded size to be added up."""
    others, bad = seen = Counter(), Counter()

    def part() -> pd.DataFrame:
        stems = list(others | bad)
        return pd.DataFrame({"stem": stems, "in_toxic": [bad[s] for s in stems], "in_others": [others[s] for s in stems]})

    for text, label in zip(texts, toxic, strict=True):
        seen[bool(label)].update({s for w in set(_WORD.findall(text.lower())) for s in _stems_of(w)})
        if len(others) + len(bad) > COUNTED_STEMS:
            yield part()
            others.clear()
            bad.clear()
    yield part()


def links(in_toxic: pd.Series, in_others: pd.Series, n_toxic: int, n_others: int, least_docs: int = 3) -> pd.Series:
    """By how many standard errors the share of toxic documents with a stem exceeds that of others.

    Zero for stems in fewer than ``least_docs`` documents or in a single toxic one.
    """
    docs = in_toxic + in_others
    p = docs / (n_toxic + n_others)
    error = np.sqrt(np.maximum(p * (1 - p), 1e-12) * (1 / n_toxic + 1 / n_others))
    return ((in_toxic / n_toxic - in_others / n_others) / error).where((docs >= least_docs) & (in_toxic > 1), 0.0)


def usual_weights(linked: pd.DataFrame, n_toxic: int, n_others: int) -> dict[str, float]:
    """Log-odds ratios of stems that toxic documents have more often than others.

    Of stems in the same documents only the longest stays; a stem stays beside a
    shorter one only if its link is no weaker.
    """
    found = {r.stem: (r.in_toxic, r.in_others) for r in linked.itertuples()}
    link = dict(zip(linked["stem"], linked["link"], strict=True))
    for s in found:
        shorter = s.rstrip()[:-1]
        if found.get(shorter) == found[s]:
            link[shorter] = 0.0
    return {
        s: float(np.log((found[s][0] + 0.5) / (n_toxic + 1)) - np.log((found[s][1] + 0.5) / (n_others + 1)))
        for s, x in sorted(link.items())
        if x and x >= max((link.get(s[:k], 0.0) for k in range(STEM[0], len(s))), default=0.0)
    }


def known_stems(texts: Iterable[str], known: list[str]) -> Iterator[tuple[list[int], list[int]]]:
    """For each text, how many known stems its sentences have, without those that have none, and the stems' numbers."""
    stems, number = Stems(known), {s: k for k, s in enumerate(known)}
    for text in texts:
        hits = [h for m in _SENTENCE.finditer(text.lower()) if (h := stems.of(m[0]))]
        yield [len(h) for h in hits], [number[s] for h in hits for s in h]


def constant(n_toxic: int, n_others: int) -> SentenceModel:
    """A model that always gives the share of toxic documents."""
    share = (n_toxic + 0.5) / (n_toxic + n_others + 1) if n_toxic + n_others else 0.01
    return SentenceModel(float(np.log(share / (1 - share))), {})


def fit_weights(usual: dict[str, float], y: np.ndarray, sentences: np.ndarray, sizes: np.ndarray, col: np.ndarray, rounds: int = 400, pull_back: float = 1e-4) -> SentenceModel:
    """Learn weights by gradient steps on the noisy-or likelihood of the labels ``y``.

    ``sentences`` counts each document's sentences with known stems, ``sizes`` the
    stems of each of these, and ``col`` has the stems' numbers.  Weights start from
    ``usual`` and are held near it where the labels leave them open; none falls below
    zero, as no word makes up for an offence.
    """
    n_docs = len(y)
    of, row = np.repeat(np.arange(n_docs), sentences), np.repeat(np.arange(len(sizes)), sizes)
    start = np.array(list(usual.values()))
    w, bias = start.copy(), np.log(0.01)
    square, square_bias = np.zeros(len(start)), 0.0
    for k in range(rounds):
        z = bias + np.bincount(row, w[col], len(of))
        p, p_plain = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-bias))
        background = np.logaddexp(0, bias)
        calm = -background - np.bincount(of, np.logaddexp(0, z) - background, n_docs)
        pull = np.where(y > 0, np.exp(calm) / np.maximum(-np.expm1(calm), 1e-9), -1.0) / n_docs
        felt = pull[of] * p
        step = np.bincount(col, felt[row], len(start)) - pull_back * (w - start)
        step_bias = felt.sum() + (pull.sum() - pull[of].sum()) * p_plain
        square, square_bias = 0.9 * square + 0.1 * step**2, 0.9 * square_bias + 0.1 * step_bias**2
        rate = 0.3 / (1 + k / 40)
        w = np.maximum(w + rate * step / (np.sqrt(square) + 1e-6), 0)
        bias += rate * step_bias / (np.sqrt(square_bias) + 1e-6)
    return SentenceModel(float(bias), dict(zip(usual, w.tolist(), strict=True)))


def fit(texts: list[str], labels: list[int], rounds: int = 400, least_docs: int = 3, least_link: float = LEAST_LINK, pull_back: float = 1e-4) -> SentenceModel:
    """Learn sentence weights from the labels of a few documents at hand; :func:`learn` does the same for a table.

    With labels of one kind only, the model always gives that kind's share.
    """
    y = np.array(labels, float)
    n_toxic, n_others = int((y > 0).sum()), int((y <= 0).sum())
    if not n_toxic or not n_others:
        return constant(n_toxic, n_others)
    counts = pd.concat(stem_counts(texts, y > 0)).groupby("stem", as_index=False).sum()
    counts["link"] = links(counts["in_toxic"], counts["in_others"], n_toxic, n_others, least_docs)
    usual = usual_weights(counts[counts["link"] > least_link], n_toxic, n_others)
    sizes, numbers = zip(*known_stems(texts, list(usual)), strict=True)
    flat = [np.array([x for part in parts for x in part], np.int64) for parts in (sizes, numbers)]
    return fit_weights(usual, y, np.array([len(x) for x in sizes]), *flat, rounds, pull_back)


def learn(docs: DataFrame, labels: DataFrame, most_docs: int = SAMPLE_DOCS, most_chars: int = SAMPLE_CHARS) -> SentenceModel:
    """Fit on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are left
    out, and a ``doc_id`` with several labels counts as toxic if one of them is.
    The sample takes ``most_docs`` ids by their hash, so it is the same in every
    run, and stops at ``most_chars`` characters of text; a document with over a
    200th of them is left out.

    Tasks read the texts.  The driver gets only the stems linked to toxic documents
    and where sentences have them.
    """
    spark = docs.sparkSession
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_docs)
    )
    toxic = {r[0]: int(r[1] > 0) for r in sample.collect()}
    texts = docs.select("doc_id", "text").where("text is not null")

    def of(ids: Iterable[int]) -> DataFrame:
        return texts.join(F.broadcast(spark.createDataFrame([(i, toxic[i]) for i in ids], "doc_id long, toxic int")), "doc_id")

    sizes = of(toxic).groupBy("doc_id").agg(F.sum(F.length("text")).alias("n"), F.count("*").alias("texts")).where(F.col("n") <= max(most_chars // 200, 1))
    by_hash = sizes.orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    upto = accumulate(r["n"] for r in by_hash)
    taken = {r["doc_id"]: r["texts"] for r, n in zip(by_hash, upto, strict=True) if n <= most_chars}
    n_toxic = sum(n for i, n in taken.items() if toxic[i])
    n_others = sum(taken.values()) - n_toxic
    if not n_toxic or not n_others:
        return constant(n_toxic, n_others)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield from stem_counts(b["text"], b["toxic"])

    @F.pandas_udf("double")
    def link(in_toxic: pd.Series, in_others: pd.Series) -> pd.Series:
        return links(in_toxic, in_others, n_toxic, n_others)

    rows = of(taken).persist()
    try:
        counts = rows.mapInPandas(count, "stem string, in_toxic long, in_others long").groupBy("stem").agg(*[F.sum(c).alias(c) for c in ("in_toxic", "in_others")])
        linked = counts.where("in_toxic > 1").withColumn("link", link("in_toxic", "in_others")).where(F.col("link") > LEAST_LINK)
        usual = usual_weights(linked.toPandas(), n_toxic, n_others)
        known = spark.sparkContext.broadcast(list(usual))

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                sizes, numbers = zip(*known_stems(b["text"], known.value), strict=True) if len(b) else ((), ())
                yield pd.DataFrame({"toxic": b["toxic"], "sizes": sizes, "stems": numbers})

        # Sorted, so that sums round alike in every run.
        found = rows.orderBy("doc_id", "text").mapInPandas(find, "toxic int, sizes array<int>, stems array<int>").toArrow()
    finally:
        rows.unpersist()
    flat = [pc.list_flatten(found.column(c)).to_numpy() for c in ("sizes", "stems")]
    return fit_weights(usual, found.column("toxic").to_numpy(), pc.list_value_length(found.column("sizes")).to_numpy(), *flat)


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id``, toxicity ``score`` (0 to 1) and the offending ``sentences`` of each row.

    Sentence positions count characters, the end exclusive.  A null or empty
    text is scored like one without known words.  Repeated rows and null
    ids are kept; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [shared.value.score(t or "") for t in b["text"]]
            sentences = [[{"start": s, "end": e, "score": p} for s, e, p in spans] for _, spans in found]
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": [s for s, _ in found], "sentences": sentences})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, SCORES)


def drop_toxic(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """Rows whose toxicity score is below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t or "")[0] for t in texts], dtype="float64")

    return docs.where(toxicity(F.col("text").cast("string")) < threshold)
