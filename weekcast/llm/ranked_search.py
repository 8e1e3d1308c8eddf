"""Ranked word search by two trees: one over the search items, one over documents.

A document's coordinate for a word is what one use of that word in an item adds
to its score, before the word's weight. Every node of a tree holds the greatest
coordinates below it, so the product of two nodes is no less than any score
between their items and documents. Where it stays below the weakest score that
each of those items has already, the whole batch of pairs is left out. Nothing
that belongs in a result can be lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.common import stored

#: Every ASCII character but letters and digits becomes a space, A-Z become lower case.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Items are searched in blocks of about so many items and words, with one pass over the documents each.
BLOCK_ITEMS, BLOCK_TERMS = 512, 8192
#: Documents of one tree, and how many children a node has below the top level and the next. Items come apart first:
#: unlike items have few words in common, so their greatest coordinates say little.
TREE_DOCS = 1024
DOC_FANS, ITEM_FANS = (16, 4), (4, 1)
#: Term frequencies count less in longer documents: this percentage of the effect of length.
LENGTH_PERCENT = 75


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and all characters beyond ASCII, only A-Z lower-cased."""
    return (text or b"").translate(_FOLD).split()


def term_weight(n_docs: int, holding: int) -> int:
    return floor(1000 * log((2 * n_docs + 2) / (2 * holding + 1)))


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and how often it uses those of the vocabulary."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n", "terms", "uses"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = terms(text)
                uses = Counter(map(vocabulary.get, words))
                uses.pop(None, None)
                sizes.append(len(words))
                found.append(uses)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(map(list, found), pa.list_(pa.int32())),
                                              pa.array([list(x.values()) for x in found], pa.list_(pa.int32()))], names)
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n long, terms array<int>, uses array<int>")


def _levels(leaves: np.ndarray, fans: tuple[int, ...]) -> list[np.ndarray]:
    """Greatest coordinates of the nodes of each level, from the top down; the last level is the leaves themselves."""
    levels = [leaves]
    for fan in reversed(fans):
        levels.append(levels[-1].reshape(-1, fan, leaves.shape[1]).max(1))
    return levels[::-1]


def _padded(rows: np.ndarray, fans: tuple[int, ...]) -> np.ndarray:
    """Rows of zeros fill up the last nodes of a tree."""
    under = int(np.prod(fans))
    return np.concatenate([rows, np.zeros((-len(rows) % under, rows.shape[1]))])


class ItemTree:
    """Items with the ``k`` best scores of each so far."""

    def __init__(self, uses: np.ndarray, k: int):
        self.order = np.argsort(uses.argmax(1), kind="stable")
        self.levels = _levels(_padded(uses[self.order], ITEM_FANS), ITEM_FANS)
        # Only scores above 0 count. Padding never takes part.
        self.top = np.ones((len(self.levels[-1]), k))
        self.top[len(uses):] = np.inf
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def search(self, docs: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(item, document, score) arrays that hold the best pairs, and few others."""
        self.found = []
        self.docs = _levels(_padded(docs, DOC_FANS), DOC_FANS)
        self._descend(0, np.arange(len(self.levels[0])), slice(0, len(self.docs[0])))
        return [(self.order[item], doc, score) for item, doc, score in self.found]

    def _descend(self, level: int, items: np.ndarray, docs: slice) -> None:
        bounds = self.levels[level][items] @ self.docs[level][docs].T
        if level == len(DOC_FANS):
            self._keep(items, docs.start, bounds)
            return
        fan, doc_fan = ITEM_FANS[level], DOC_FANS[level]
        for doc in np.argsort(-bounds.max(0)):  # the most promising first, which raises the weakest scores early
            weakest = self.top.min(1).reshape(len(self.levels[level]), -1).min(1)
            near = items[bounds[:, doc] >= weakest[items]]
            if len(near):
                below = (docs.start + doc) * doc_fan
                self._descend(level + 1, (near[:, None] * fan + np.arange(fan)).ravel(), slice(below, below + doc_fan))

    def _keep(self, items: np.ndarray, first: int, scores: np.ndarray) -> None:
        good = scores >= self.top[items].min(1)[:, None]
        at, doc = np.nonzero(good)
        if len(at):
            self.found.append((items[at], first + doc, scores[at, doc].astype(np.int64)))
            changed = np.unique(at)
            both = np.concatenate([self.top[items[changed]], np.where(good, scores, 0)[changed]], 1)
            self.top[items[changed]] = np.partition(both, -self.top.shape[1], axis=1)[:, -self.top.shape[1]:]


def _search(counted: DataFrame, item_ids: pa.Array, item_type: str, uses: list[Counter], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of each item within each task: ``item_id``, ``doc_id``, ``score``."""
    id_type = counted.schema["doc_id"].dataType.simpleString()

    def coordinates(batch: pa.RecordBatch) -> np.ndarray:
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * batch["n"].to_numpy() * n_docs // n_terms
        row = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths().to_numpy())
        often = batch["uses"].flatten().to_numpy().astype(np.int64)
        found = np.zeros((len(batch), len(weights)))
        found[row, batch["terms"].flatten().to_numpy()] = 10**9 * often // (1000 * often + 8 * length[row])
        return found

    def best(found: pa.Table) -> pa.Table:
        found = found.take(pc.sort_indices(found, [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")], null_placement="at_start"))
        item = found["item"].to_numpy()
        return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((len(uses), len(weights)))
        for i, found in enumerate(uses):
            matrix[i, list(found)] = list(found.values())
        tree, kept = ItemTree(matrix * weights, k), None
        for whole in batches:
            for at in range(0, len(whole), TREE_DOCS):
                batch = whole.slice(at, TREE_DOCS)
                new = [pa.table({"item": item, "score": score, "doc_id": batch["doc_id"].take(pa.array(doc))})
                       for item, doc, score in tree.search(coordinates(batch))]
                if new:
                    kept = best(pa.concat_tables([*new, kept] if kept else new))
        if kept:
            yield from pa.table({"item_id": item_ids.take(kept["item"].combine_chunks()), "doc_id": kept["doc_id"], "score": kept["score"]}).to_batches()
    # Documents of like length have like coordinates; the short ones, with the greatest, come first.
    return counted.filter("size(terms) > 0").sortWithinPartitions("n").mapInArrow(search, f"item_id {item_type}, doc_id {id_type}, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` holds ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.
    Rare words weigh more, repeats of a word in a document less and less, and
    less in long documents; a word that an item repeats counts each time. Only
    scores above 0 count; equal ones are ranked by ``doc_id``.

    NULL and empty texts match nothing. Each document row is ranked by itself,
    so repeated rows repeat, and a NULL id comes first among equals. Of items
    that share an id, the one with the least text is searched. Other columns are
    ignored.
    """
    items = stored(items.filter("text IS NOT NULL").groupBy("item_id").agg(F.min("text").alias("text")), "search-items")
    n_items, size = items.agg(F.count("*"), F.coalesce(F.sum(F.size(F.split("text", r"\W+"))), F.lit(0))).first()
    blocks = max(1, ceil(n_items / BLOCK_ITEMS), ceil(size / BLOCK_TERMS))
    item_type = items.schema["item_id"].dataType.simpleString()
    found = []
    for block in range(blocks):
        table = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        words = [terms(text) for text in table["text"].cast(pa.binary()).to_pylist()]
        vocabulary = {word: i for i, word in enumerate(sorted({b" "}.union(*words)))}  # never empty; no text has the term " "
        counted = stored(_count_terms(docs, vocabulary), "term-counts")
        n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most the vocabulary
        weights = np.array([term_weight(n_docs, holding.get(i, 0)) for i in range(len(vocabulary))])
        uses = [Counter(map(vocabulary.get, w)) for w in words]
        found.append(_search(counted, table["item_id"].combine_chunks(), item_type, uses, weights, n_docs, n_terms, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
