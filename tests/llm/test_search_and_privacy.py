"""Personal data, hard negatives and ranked search against plain versions, on small rows made for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.llm import ranked_search as search
from weekcast.llm.hard_negatives import SLAB, exact_products, hard_negatives, primes_for, residues
from weekcast.llm.jaccard import near_duplicates
from weekcast.llm.packing import pack_documents
from weekcast.llm.personal_data import confident_patterns, personal_data
from weekcast.llm.secrets import scan_secrets
from weekcast.llm.token_files import read_tokens, write_tokens

# All names, numbers and addresses in these tests are made up.


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def plain_formats(text: str) -> list[tuple[str, int, int]]:
    def digits(m): return re.sub("[^0-9]", "", m[0])
    rules = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15))
    return [(kind, *m.span()) for kind, rule, valid in rules for m in re.finditer(rule, text) if valid(m)]


def test_known_formats_equal_a_plain_scan_of_odd_texts(docs):
    pick = random.Random(3)
    parts = ["@", "a", "b.c", ".", "1", "22", "255", "4111 1111 1111 1111", "+", "-", " ", "(", ")", "x@y.z", "9", "\n", "😀", "é", "_", "1.2.3.4", "+44 20 7946 0958"]
    texts = {i: "".join(pick.choices(parts, k=pick.randint(0, 40))) for i in range(1500)}
    texts |= {2000: None, 2001: "", 2002: "word 12 " * 50_000, 2003: "1.2.3.4 " * 3000}
    for r in personal_data(docs(*texts.items())).collect():
        assert [tuple(s) for s in r["spans"] if s["kind"] != "id"] == plain_formats(texts[r["doc_id"]] or "")


def test_long_runs_of_one_character_are_read_once(docs):
    found = personal_data(docs((1, "a" * 1_000_000 + "@b.c"), (2, "1 2 " * 200_000), (3, "+1" + " " * 500_000), (4, "1" * 500_000 + ".1.1.1")))
    assert {r["doc_id"]: len(r["spans"]) for r in found.collect()} == {1: 1, 2: 0, 3: 0, 4: 0}


def test_words_before_seeds_discover_identifiers_without_a_format(docs):
    seeds = ["ann@mail.example", "+1 555 010 9999", "10.0.0.7", "bob@mail.example", "4111 1111 1111 1111"]
    rows = [(i, f"text {i}: Customer record: {seed} and more") for i, seed in enumerate(seeds)]
    rows += [(10, "customer  record: AB 1234567, paid"), (11, "in the year 123456 of"), (12, "customer record: none"), (None, "Customer record: X99-20-1")]
    rows += [(20 + i, f"in the {100000 + i} of") for i in range(5)]
    found = {r["doc_id"]: [tuple(s) for s in r["spans"] if s["kind"] == "id"] for r in personal_data(docs(*rows)).collect()}
    assert found.pop(10) == [("id", 18, 28)] and found.pop(None) == [("id", 17, 25)]
    assert not any(found.values())
    assert personal_data(docs()).count() == 0


def test_discovered_identifiers_vouch_for_further_patterns(spark):
    rows = [("card no", f"seed{i}", True) for i in range(9)] + [("card no", f"new{i}", False) for i in range(3)]
    rows += [("id of", f"new{i}", False) for i in range(3)] + [("id of", f"seed{i}", True) for i in range(4)] + [("only once", "seed1", True)]
    rows += [("page", f"seed{i}", True) for i in range(2)] + [("page", f"n{i}", False) for i in range(6)] + [(None, "seed1", True)]
    table = spark.createDataFrame(rows, "pattern string, match string, seed boolean")
    assert {r["pattern"] for r in confident_patterns(table).collect()} == {"card no", "id of"}
    seeds_only = 4 / 8  # without the scores of discovered ones "id of" would miss the limit of 0.6
    assert {r["pattern"]: r["confidence"] > seeds_only for r in confident_patterns(table).collect()}["id of"]


@pytest.mark.parametrize("width,size", [(3, 300), (64, 257), (SLAB + 5, 10**5)])
def test_residue_products_are_exact(width, size):
    pick = np.random.default_rng(1)
    a, b = (pick.integers(-size, size + 1, (7, width)) for _ in range(2))
    a[0], b[0] = size, -size
    primes = primes_for(float(size) ** 2 * width)
    assert (exact_products(residues(a.astype(float), primes), residues(b.astype(float), primes), primes) == a @ b.T).all()


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr("weekcast.llm.hard_negatives.ROW_BLOCK", 600)  # several tiles
    monkeypatch.setattr("weekcast.llm.hard_negatives.ANCHOR_BLOCK", 60)
    pick = random.Random(2)
    rows = [(i, [pick.randint(-9, 30) / 32 for _ in range(6)], i % 3) for i in range(300)]
    rows += [(i, rows[7][1], i % 3) for i in range(300, 340)]  # ties
    odd = [(None, [1.0], 1), (400, None, 1), (401, [None, 1.0], 1), (402, [float("nan")], 1), (403, [float("inf")], 2), (404, [1.0], None), rows[5]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, embedding array<float>, label int, band string, row int")
    got = sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    whole = np.array([[floor(256 * float(np.float32(x))) for x in r[1]] for r in rows])
    want = []
    for a, _, label in rows[::10]:
        scores = (whole @ whole[a]).tolist()
        order = sorted(range(len(rows)), key=lambda j: (-scores[j], j))
        for p in [j for j in order if j != a and rows[j][2] == label][:5]:
            near = [j for j in order if rows[j][2] != label and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            want += [(a, p, k + 1, j, scores[p], scores[j]) for k, j in enumerate(near)]
    assert got == sorted(want) and len(want) > 100
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def plain_search(docs: dict, items: dict, k: int) -> list[tuple]:
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    def words(text): return [w.translate(fold) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counts = {i: Counter(words(t)) for i, t in docs.items()}
    n_docs, n_terms = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    holding = Counter(w for c in counts.values() for w in c)
    found = []
    for item, text in items.items():
        scores = []
        for doc, c in counts.items():
            length = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * length)) for w in words(text) if c[w])
            scores += [(-score, doc)] if score > 0 else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_ranked_search_equals_a_full_comparison(spark, docs, monkeypatch):
    monkeypatch.setattr(search, "TREE_DOCS", 64)
    monkeypatch.setattr(search, "BLOCK_ITEMS", 9)  # several blocks of items
    pick = random.Random(4)
    vocabulary = [f"{a}{b}{n}" for a in "bdkÉ" for b in "aeß" for n in ("", "l", "RT")]
    def prose(n): return pick.choice((" ", ", ", "_")).join(pick.choices(vocabulary, range(1, len(vocabulary) + 1), k=n))
    texts = {i: prose(pick.randint(1, 60)) for i in range(700)}
    texts |= {700 + i: texts[3] for i in range(60)} | {900: None, 901: "", 902: "?!", 903: "bal " * 100_000, 904: "unique"}
    items = {i: prose(pick.randint(1, 12)) for i in range(25)} | {30: "", 31: "absent words", 32: texts[3], 33: "unique unique"}
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in [*items.items(), (34, None)]], "item_id long, text string, score int, n int")
    got = sorted(map(tuple, search.ranked_search(docs(*texts.items()), table, 4).collect()))
    assert got == plain_search(texts, items, 4)
    assert search.ranked_search(docs(), table).count() == 0 and search.ranked_search(docs((1, "a")), table.limit(0)).count() == 0


def test_large_ids_stay_exact_beside_missing_ones(docs, spark, tmp_path):
    large = 2**60 + 1
    table = docs((large, "one a@b.cd"), (None, "one"), (3, "two"))
    write_tokens(table, str(tmp_path / "tokens"))
    for found in (personal_data(table), scan_secrets(table), read_tokens(spark, str(tmp_path / "tokens")), pack_documents(table, 64), near_duplicates(table)):
        assert {r["doc_id"] for r in found.collect()} == {large, None, 3}
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert [r["doc_id"] for r in search.ranked_search(table, items).collect()] == [None, large]
