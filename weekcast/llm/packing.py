"""Documents packed into as few token sequences as possible, by a grouping genetic algorithm.

Pieces are dealt at random to islands. On each, solutions are populations of
bins (the lengths that share a sequence). A child takes whole well-filled bins
of one parent, loses the bins of the other that would use a piece twice, and
best-fits what is left over. Islands then send their full bins to a neighbour
as an elite, and evolve once more.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import ids_as_text, stored
from weekcast.llm.tokens import encoder, slices

ISLAND = 50_000   # pieces on an island, about
POPULATION = 4
GENERATIONS = 6
ELITE = 2_000     # kinds of bins that an island sends on

Bin = tuple[int, ...]


def best_fit(left: Counter, bins: Counter, capacity: int, order: list[int] | None = None) -> Counter:
    """Put the lengths ``left`` into the fullest of ``bins`` that have room, or into new ones. Equal bins move together."""
    rooms: dict[int, Counter] = {}
    for b, n in bins.items():
        rooms.setdefault(capacity - sum(b), Counter())[b] += n
    sizes = sorted(rooms)

    def put(b: Bin, n: int) -> None:
        room = capacity - sum(b)
        if room not in rooms:
            rooms[room] = Counter()
            insort(sizes, room)
        rooms[room][b] += n
    for length in order or sorted(left, reverse=True):
        n = left[length]
        while n > 0:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                put((), n)
                continue
            room = sizes[at]
            b, there = rooms[room].popitem()
            used = min(n, there)
            if used < there:
                rooms[room][b] = there - used
            if not rooms[room]:
                del rooms[room]
                sizes.pop(at)
            put((*b, length), used)
            n -= used
    return Counter({b: n for kinds in rooms.values() for b, n in kinds.items() if b})


def crossover(injected: Counter, other: Counter, pieces: Counter, capacity: int) -> Counter:
    """A child with the bins ``injected`` as they are, those of ``other`` for which pieces remain, and the rest best-fitted."""
    left, child = Counter(pieces), Counter()
    for bins in (injected, other):
        for b, n in bins.items():
            need = Counter(b)
            n = min(n, *(left[length] // k for length, k in need.items()))
            if n > 0:
                child[b] += n
                for length, k in need.items():
                    left[length] -= n * k
    return best_fit(+left, child, capacity)


def evolve(pieces: Counter, capacity: int, elite: Counter, seed: int) -> Counter:
    """The best bins found for ``pieces`` (length to number), starting from best fit and a neighbour's ``elite``."""
    rng = np.random.default_rng(seed)
    least = -(-sum(length * n for length, n in pieces.items()) // capacity)

    def cost(bins: Counter) -> tuple[int, float]:
        return bins.total(), -sum(n * (sum(b) / capacity) ** 2 for b, n in bins.items())

    def full(bins: Counter) -> Counter:
        kept = {b: int(rng.integers(n + 1)) for b, n in bins.items() if sum(b) >= 0.999 * capacity}
        return Counter({b: n for b, n in kept.items() if n})
    people = [best_fit(pieces, Counter(), capacity)]
    if elite:
        people.append(crossover(elite, people[0], pieces, capacity))
    while len(people) < POPULATION and min(p.total() for p in people) > least:
        shaken = sorted(pieces, key=lambda length: -length * rng.uniform(0.8, 1.0))
        people.append(best_fit(pieces, Counter(), capacity, shaken))
    for _ in range(GENERATIONS):
        people.sort(key=cost)
        if people[0].total() <= least:
            break
        a, b = rng.permutation(len(people))[:2]
        people = people[:POPULATION - 1] + [crossover(full(people[a]), people[b], pieces, capacity)]
    return min(people, key=cost)


def cut_pieces(docs: DataFrame, capacity: int, vocabulary: str | None = None) -> DataFrame:
    """Encode every whole text and cut it into pieces of at most ``capacity`` ids.

    Only longer documents are cut: full pieces, with what is over in front.
    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``. NULL counts as empty.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = count()
            for texts in slices(text.as_py() for text in batch["text"]):  # the others stay in Arrow, where they take least memory
                docs_of, rows = [], []
                for ids in encoder(vocabulary).encode(texts):
                    doc, n = next(place), len(ids) // 4
                    edges = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                    docs_of += [doc] * (len(edges) - 1)
                    rows += [(k, lo, hi - lo, zlib.crc32(ids[4 * lo:4 * hi])) for k, (lo, hi) in enumerate(zip(edges, edges[1:]))]
                values = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(docs_of)), *values], ["doc_id", *kinds])
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def _elite(bins: Counter, capacity: int) -> pd.DataFrame:
    best = [(list(b), n) for b, n in bins.most_common() if sum(b) == capacity][:ELITE]
    return pd.DataFrame(best, columns=["bin", "times"])


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece (``length`` from 1 to ``capacity``).

    Sequences hold at most ``capacity`` ids, without gaps. Ids of sequences are
    unique, not dense. An island holds about 50,000 pieces whatever their
    origin, so no group of documents can fill one. Repeated rows are packed each.
    """
    islands = -(-pieces.count() // ISLAND) or 1
    home = pieces.withColumn("island", F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32", F.monotonically_increasing_id()), F.lit(islands)).cast("int"))
    home = stored(ids_as_text(home), "islands")

    def lengths(island: pd.DataFrame) -> Counter:
        return Counter({int(k): int(n) for k, n in island["length"].value_counts().items()})

    def settle(key: tuple, island: pd.DataFrame) -> pd.DataFrame:
        found = _elite(evolve(lengths(island), capacity, Counter(), int(key[0])), capacity)
        return found.assign(island=(int(key[0]) + 1) % islands)
    elites = stored(home.select("island", "length").groupBy("island").applyInPandas(settle, "bin array<int>, times int, island int"), "elites")

    def place(key: tuple, island: pd.DataFrame, elite: pd.DataFrame) -> pd.DataFrame:
        if island.empty:
            return island.assign(sequence_id=0, offset=0)
        arrived = Counter({tuple(map(int, b)): int(n) for b, n in zip(elite["bin"], elite["times"])})
        bins = [b for b, n in evolve(lengths(island), capacity, arrived, int(key[0]) + islands).items() for _ in range(n)]
        each = np.array([length for b in bins for length in b])
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = np.cumsum(each)
        first = np.concatenate([[0], np.flatnonzero(np.diff(number)) + 1])
        offset = ends - each - np.repeat((ends - each)[first], [len(b) for b in bins])
        slots, rows = np.argsort(each, kind="stable"), island.sort_values("length", kind="stable")
        return rows.assign(sequence_id=int(key[0]) * 2**32 + number[slots], offset=offset[slots])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in home.schema)
    packed = home.groupBy("island").cogroup(elites.groupBy("island")).applyInPandas(place, f"{columns}, sequence_id long, offset long")
    return packed.drop("island").withColumn("doc_id", F.col("doc_id").cast(pieces.schema["doc_id"].dataType))


def pack_documents(docs: DataFrame, capacity: int, vocabulary: str | None = None) -> DataFrame:
    """Encode, cut and pack all documents; see ``cut_pieces`` and ``pack_pieces``. Other columns are ignored."""
    return pack_pieces(stored(cut_pieces(docs, capacity, vocabulary), "pieces"), capacity)
