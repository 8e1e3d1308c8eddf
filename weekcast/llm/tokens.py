"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library.

Byte-level vocabularies start a new token at every space that a printing
character follows, so a text's ids are the ids of its space-separated words in
a row. Words repeat; each worker keeps the ids of those it has met, and only
new ones go through the library. Words stay in Arrow arrays throughout, as a
Python object for each would cost more than its ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_ID = 2
VOCABULARY = "byte_bpe_50k.json"
KEPT_BYTES = 40_000_000  # per worker; about a million words and their ids. Beyond it the memory starts anew.

_encoders: dict[str, "Encoder"] = {}
_OTHER_SPACE = re.compile(r" (?!\S)")


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Encoder:
    """Turns texts into little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core already
        self.library = Tokenizer.from_file(path)
        vocabulary = self.library.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)  # ids of tokens with a leading space
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, "<u4")  # of all words in a row, each after a space
        self.starts = np.zeros(1, np.int64)  # where those of each word start, and the end

    def _each(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text by the library, a few texts at a time: what it returns takes a hundred bytes a token."""
        for part in slices(texts, 100_000):
            for found in self.library.encode_batch_fast(part, add_special_tokens=False):
                yield np.array(found.ids, "<u4").tobytes()

    def _ids(self, texts: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(self._each(texts)), "<u4")

    def _learn(self, new: pa.Array) -> None:
        """Add different words, none of them with a space inside."""
        lists = pa.ListArray.from_arrays(pa.array([*range(0, len(new), 50), len(new)], pa.int32()), new)
        ids = self._ids([" " + words for words in pc.binary_join(lists, " ").to_pylist()])
        at = np.flatnonzero(self.spaced[ids])
        if len(at) != len(new):
            raise ValueError("not a byte-level vocabulary: its tokens do not start at spaces")
        self.words = pa.concat_arrays([self.words, new])
        self.starts = np.concatenate([self.starts[:-1], len(self.ids) + at, [len(self.ids) + len(ids)]])
        self.ids = np.concatenate([self.ids, ids])

    def _spaced_words(self, texts: list[str | None]) -> list[bytes]:
        """The ids of texts that a space precedes and whose spaces each precede a word; nothing for None."""
        words = pc.split_pattern(pa.array(texts, pa.string()), " ")
        coded = words.flatten().dictionary_encode()
        found = pc.index_in(self.words, coded.dictionary)  # this way round, as the table it makes is of the fewer words
        rows = np.full(len(coded.dictionary), -1)
        rows[found.drop_null().to_numpy()] = np.flatnonzero(found.is_valid())
        unmet = rows < 0
        rows[unmet] = len(self.words) + np.arange(unmet.sum())
        self._learn(coded.dictionary.filter(pa.array(unmet)))
        rows = rows[coded.indices.to_numpy()]
        sizes = np.diff(self.starts)[rows]
        ids = self.ids[_places(self.starts[rows], sizes)]
        words_before = np.cumsum([0, *pc.fill_null(pc.list_value_length(words), 0).to_pylist()])
        before = np.concatenate([[0], np.cumsum(sizes)])[words_before]
        return [ids[lo:hi].tobytes() for lo, hi in zip(before[:-1], before[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, the end id last; NULL counts as empty."""
        if self.words.nbytes + self.ids.nbytes + self.starts.nbytes > KEPT_BYTES:
            self._forget()
        firsts, rests = [], []  # no space precedes the first word
        for text in texts:
            first, space, rest = (text or "").partition(" ")
            if space and (_OTHER_SPACE.search(text) or any(token in text for token in self.added)):  # words may not stand alone
                first, space = text, ""
            firsts.append(first)
            rests.append(rest if space else None)
        end = END_ID.to_bytes(4, "little")
        ids = [first + rest + end for first, rest in zip(self._each(firsts), self._spaced_words(rests))]
        pa.default_memory_pool().release_unused()  # Arrow would keep a hundred megabytes for later
        return ids


def slices(texts: Iterable[str | None], chars: int = 4_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``chars`` characters, so that working memory stays small."""
    part, total = [], 0
    for text in texts:
        part.append(text)
        total += len(text or "")
        if total >= chars:
            yield part
            part, total = [], 0
    if part:
        yield part


def encoder(path: str | None = None) -> Encoder:
    """This worker's encoder for a vocabulary file; by default the one in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
