"""Toxicity by a weighted lexicon, learned from labelled documents.

Texts are folded first: case, accents, full-width letters, look-alike letters of
other scripts, and digits or signs that stand for letters. One Aho-Corasick pass finds all lexicon words
and exception phrases of a text, however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from unicodedata import normalize

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import stored

SAMPLE_PER_CLASS = 10_000  # labelled documents learned from: at most so many toxic and so many clean ones
LEAST_DOCS = 3
THRESHOLD = 0.7

#: Cyrillic, Greek and other letters that look like Latin ones, and what they look like.
LOOKALIKES = ("абвгеіјкӏмносрԛѕтухһԁԝѵүԍαβγεηικνορτυχωıɡℓ", "abbreijklmhocpqstyxhdwvygabyenikvoptuxwigl")
#: Digits and signs written for letters.
SUBSTITUTES = ("0134578@$69", "oieastbasbg")
#: Characters without width, and accents apart from their letters.
_UNSEEN = re.compile("[\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff]")
_FOLD = str.maketrans(dict(zip(*LOOKALIKES)) | dict(zip(*SUBSTITUTES)))
_WORD = re.compile(r"\w+")


def fold(text: str) -> str:
    """Lower case, without accents and characters that nobody sees, look-alikes and substitutes replaced."""
    text = text.lower()
    return (text if text.isascii() else _UNSEEN.sub("", normalize("NFKD", text))).translate(_FOLD)


@dataclass
class Lexicon:
    """Weights of folded words; phrases inside which words don't count; and the line from density to log-odds."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    intercept: float = -2.0
    _found: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_found": None}  # built anew on each machine

    def matches(self, folded: str) -> list[tuple[int, int, float]]:
        """(start, end, weight) of the whole lexicon words outside exception phrases."""
        if self._found is None:
            self._found = ahocorasick.Automaton()
            for word in self.weights.keys() | self.exceptions:
                self._found.add_word(word.replace("l", "i"), word)  # a 1 that stands for l has become i
            for word in self.weights.keys() | self.exceptions:
                self._found.add_word(word, word)
            self._found.make_automaton()
        if not len(self._found):
            return []
        words, excepted, end = [], [], len(folded)
        for last, word in self._found.iter(folded):  # each variant is as long as its word
            start, stop = last - len(word) + 1, last + 1
            if (start and folded[start - 1].isalnum()) or (stop < end and folded[stop].isalnum()):
                continue
            if word in self.exceptions:
                excepted.append((start, stop))
            else:
                words.append((start, stop, self.weights[word]))
        return [w for w in words if not any(a <= w[0] and w[1] <= b for a, b in excepted)] if excepted else words

    def density(self, text: str | None) -> float:
        """Weight of the words found, over the root of the length in hundreds of characters."""
        folded = fold(text or "")
        return sum(w for *_, w in self.matches(folded)) / (1 + len(folded) / 100) ** 0.5

    def score(self, text: str | None) -> float:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.density(text) + self.intercept, -50, 50)))


def _document_counts(sample: DataFrame, terms: Callable[[str], Iterable[str]]) -> pd.DataFrame:
    """Terms of at least LEAST_DOCS distinct sample texts, with the number of toxic and clean ones."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(term, y) for text, y in zip(batch["text"], batch["toxic"]) for term in set(terms(fold(text)))]
            yield pd.DataFrame(found, columns=["term", "toxic"])
    counts = sample.select("text", "toxic").mapInPandas(split, "term string, toxic int").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    kept = counts.withColumn("lead", F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)))
    return kept.filter(F.col("toxic") + F.col("clean") >= LEAST_DOCS)


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: Iterable[str] = ()) -> Lexicon:
    """Weigh the words of labelled documents (``labels``: ``doc_id``, ``toxic``) by their log-odds.

    At most 10,000 toxic and 10,000 clean documents are used, chosen by a hash
    of their id; copies count once, as toxic if one of them is labelled so. A word enters the lexicon if it marks toxic
    texts beyond chance. Two-word phrases around lexicon words that clean texts
    use become exceptions, beside those given. Without labelled texts the
    lexicon is empty and every score low.
    """
    named = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [named.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for y in (1, 0)]
    sample = stored(docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
                    .groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled-sample")
    sizes = dict(sample.groupBy("toxic").count().collect())
    base = np.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1))
    # 1.64 standard errors below the estimate still speak for toxicity
    sure = F.col("lead") - float(base) - 1.64 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    top = _document_counts(sample, _WORD.findall).filter(sure > 1).collect()  # few of the sample's words
    lexicon = Lexicon({r["term"]: r["lead"] - base for r in top})

    def phrases(folded: str) -> Iterator[str]:
        for start, end, _ in lexicon.matches(folded):
            before, after = re.search(r"\w+\W$", folded[max(0, start - 40):start]), re.match(r"\W\w+", folded[end:end + 40])
            yield from (folded[start - len(before[0]):end],) if before else ()
            yield from (folded[start:end + len(after[0])],) if after else ()
    harmless = _document_counts(sample, phrases).filter(F.col("lead") - float(base) < 0).collect()
    lexicon = Lexicon(lexicon.weights, frozenset(map(fold, exceptions)) | {r["term"] for r in harmless})

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [lexicon.density(t) for t in batch["text"]], "toxic": batch["toxic"]})
    points = sample.select("text", "toxic").mapInPandas(measure, "x double, toxic int").toPandas()  # at most 20,000 rows
    lexicon.slope, lexicon.intercept = _line(points["x"].to_numpy(float), points["toxic"].to_numpy(float))
    return lexicon


def _line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable, classes weighed alike, by Newton's method with a little shrinkage."""
    if len(set(y)) < 2:
        return 1.0, -2.0
    rows, line = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ line, -50, 50)))
        gradient = rows.T @ (weight * (y - p)) - 0.1 * line
        line = line + np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), gradient)
    return float(max(line[0], 0.0)), float(line[1])


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """The score of a whole text, from 0 to 1. NULL and empty texts score as texts without lexicon words do."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(lexicon.score(t)) for t in texts], dtype=float)
    return score(text)
