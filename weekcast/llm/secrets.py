"""Secrets in texts: known key formats, and strings too random for prose or code.

Random-looking strings are found by Shannon entropy in a window that slides
over each candidate string. Its character counts, and the sum of n*log2(n) over
them, change by the one character that enters and the one that leaves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import ids_as_text

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20

CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}", re.A)
#: Between joining signs, as in key=value, a part is judged by its own class; not a digest after its name.
PART = re.compile(r"(?<![A-Za-z0-9])(?!(?<=sha1[-_=])[0-9a-f]{40}(?![a-z0-9]))(?!(?<=sha256[-_=])[0-9a-f]{64}(?![a-z0-9]))"
                  rf"[A-Za-z0-9]{{{WINDOW},}}", re.I | re.A)
#: Character classes, the narrowest first, with the entropy in bits from which a window is random. Words and
#: names come close to random letters, so strings without digits have stricter limits than their likes with digits.
CLASSES = ((re.compile(r"[0-9a-fA-F]+"), 3.2), (re.compile(r"[a-z]+|[A-Z]+"), 3.9), (re.compile(r"[A-Za-z]+"), 4.0),
           (re.compile(r"[A-Za-z+/_=-]+"), 4.15), (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.7), (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9))
#: Strings that look random and are no secrets: UUIDs, alphabets, SHA-1 and SHA-256 after their name, numbers.
ALLOWED = (re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
           re.compile(r"([a-z]{0,19}[-_+/=])*(abcdefghijklmnopqrstuvwxyz[-_+/=]*)+", re.I),
           re.compile(r"sha(1[-_=][0-9a-f]{40}|256[-_=][0-9a-f]{64})", re.I), re.compile(r"[-_=+/0-9]+"))


def random_span(string: str, least: float, window: int = WINDOW) -> tuple[int, int] | None:
    """From the start of the first to the end of the last window with at least ``least`` bits a character, or None."""
    counts: dict[str, int] = {}
    total, found = 0.0, None
    weight = [0.0] + [n * log2(n) for n in range(1, window + 2)]
    for i, char in enumerate(string):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += weight[n + 1] - weight[n]
        if i >= window:
            n = counts[old := string[i - window]]
            counts[old] = n - 1
            total += weight[n - 1] - weight[n]
        if i >= window - 1 and log2(window) - total / window >= least - 1e-9:
            found = (found[0] if found else i - window + 1, i + 1)
    return found


def _allowed(string: str) -> bool:
    return any(rule.fullmatch(string) for rule in ALLOWED)


def random_spans(candidate: str) -> list[tuple[int, int]]:
    """Where a candidate is random, as a whole or in a part between joining signs; spans that overlap become one."""
    if _allowed(candidate):
        return []
    parts = [(m.start(), m[0]) for m in PART.finditer(candidate) if m[0] != candidate and not _allowed(m[0])]
    found: list[tuple[int, int]] = []
    for at, string in [(0, candidate), *parts]:
        least = next(bits for kind, bits in CLASSES if kind.fullmatch(string))
        if span := random_span(string, least):
            found.append((at + span[0], at + span[1]))
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1]:
            first, last = merged.pop()
            start, end = first, max(last, end)
        merged.append((start, end))
    return merged


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; leftmost and without overlap within a kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if ":" in text or "=" in text else []
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        found += [("entropy", m.start() + start, m.start() + end) for start, end in random_spans(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every whole text: ``doc_id`` and ``spans``, an array of struct(kind, start, end).

    Places are code points, the end exclusive. NULL and empty texts have none;
    each row is scanned by itself, so repeated rows repeat. Other columns are ignored.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [
                [{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t or "")] for t in batch["text"]]})
    found = ids_as_text(docs.select("doc_id", "text")).mapInPandas(scan, "doc_id string, spans array<struct<kind:string,start:int,end:int>>")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
