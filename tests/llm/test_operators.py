"""Every text operator against a plain version, on small rows with NULLs, ties, repeats and odd texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import log2
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from weekcast.llm import chat, packing, secrets, shards, token_files
from weekcast.llm.components import components
from weekcast.llm.decontaminate import benchmark_hits
from weekcast.llm.exact import DigestIndex, drop_exact_duplicates, exact_duplicates
from weekcast.llm.jaccard import _differing, _fine_sketch, near_duplicates
from weekcast.llm.line_templates import drop_recurring_lines
from weekcast.llm.tokens import VOCABULARY, Encoder, encoder
from weekcast.llm.toxicity import Lexicon, fold, learn_lexicon, toxicity

ODD = [(1, None), (2, ""), (3, "  \n "), (4, "a"), (5, "one two three four five six seven eight nine ten eleven"),
       (6, "word " * 3000), (7, "a"), (7, "a"), (None, "a"), (None, None), (8, "ß 　b\x00c 😀 don't")]
WORDS = [a + b for a in "bdfglmnprt" for b in ("a", "e", "i", "o", "un")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_exact_duplicates_keep_the_greatest_id_across_batches(spark, docs, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    first = rows(exact_duplicates(docs((1, "a"), (3, "a"), (2, "b"), (4, None), (5, "")), index), "doc_id", "keep_id", "group_size", "kept")
    assert first == [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True), (4, 5, 2, False), (5, 5, 2, True)]
    again = DigestIndex(spark, str(tmp_path / "index"), buckets=4)  # as a later session opens it
    assert rows(exact_duplicates(docs((9, "a"), (8, "c")), again), "doc_id", "keep_id", "kept") == [(8, 8, True), (9, 3, False)]


def test_one_row_stays_for_each_text_among_odd_rows(spark, docs, tmp_path):
    kept = drop_exact_duplicates(docs(*ODD), DigestIndex(spark, str(tmp_path / "index"), buckets=4))
    texts = [r["text"] or "" for r in kept.collect()]
    assert sorted(texts) == sorted({t or "" for _, t in ODD})
    assert kept.columns == docs(*ODD).columns
    assert drop_exact_duplicates(docs(), DigestIndex(spark, str(tmp_path / "none"), buckets=4)).count() == 0


def test_shards_are_even_gapless_and_keep_equal_texts_together(docs):
    table = docs(*ODD, *((100 + i, prose(i % 150, 5 + i % 90)) for i in range(400)))
    placed = shards.shard_documents(table, 4).collect()
    assert len(placed) == len(ODD) + 400
    loads, slots = Counter(), {}
    for r in placed:
        loads[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads.values()) <= 0.05 * max(loads.values())
    text = {i: prose(i % 150, 5 + i % 90) for i in range(400)}
    homes = {(text[r["doc_id"] - 100], r["shard"]) for r in placed if (r["doc_id"] or 0) >= 100}
    assert len(homes) == len({t for t, _ in homes})


def test_entropy_by_moving_counts_equals_entropy_of_each_window():
    rng = random.Random(1)
    for _ in range(50):
        text = "".join(rng.choices("abc019", k=rng.randint(20, 60)))
        windows = [text[i:i + 20] for i in range(len(text) - 19)]
        bits = [-sum(n / 20 * log2(n / 20) for n in Counter(w).values()) for w in windows]
        hits = [i for i, b in enumerate(bits) if b >= 2.4 - 1e-9]
        assert secrets.random_span(text, 2.4) == ((hits[0], hits[-1] + 20) if hits else None)


def test_secret_formats_and_allowed_strings():
    # Made-up credentials.
    text = "é API-key: x; apikey='abcdefgh' AKIAABCDEFGHIJKL 0123456789abcdef0123456789abcdef toKen=short PASSWD = Zx9kQ2mN7vB4tR8wL1pY6cD3"
    found = {(k, text[s:e]) for k, s, e in secrets.secret_spans(text)}
    assert {("assign", "apikey='abcdefgh"), ("access", "AKIAABCDEFGHIJKL"), ("hex", "0123456789abcdef" * 2)} <= found
    assert any(k == "entropy" and "Q2mN7vB4" in s for k, s in found)
    assert secrets.secret_spans("123e4567-e89b-12d3-a456-426614174000 some/long-path/to-a_file-without-digits") == []


def random_places(text: str) -> set[int]:
    return {i for kind, start, end in secrets.secret_spans(text) if kind == "entropy" for i in range(start, end)}


@pytest.mark.parametrize("name", ["key=", "my_key=", "path/to/", "id-"])
def test_a_name_in_front_hides_no_random_string(name):
    made_up = ["".join(random.Random(i).choices("0123456789abcdef", k=24)) for i in range(100)]
    assert sum(bool(random_places(secret)) for secret in made_up) > 80
    for secret in made_up:
        assert {len(name) + i for i in random_places(secret)} <= random_places(name + secret)


@pytest.mark.parametrize("name", ["", "key="])
def test_random_letters_are_found_and_words_are_not(name):
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    made_up = ["".join(random.Random(i).choices(letters, k=32)) for i in range(200)]
    assert sum(bool(random_places(name + secret)) for secret in made_up) > 160
    for words in ("internationalization", "getElementsByClassName", "src/main/java/org/example/service", letters, letters[:26]):
        assert not random_places(name + words)


def test_secret_scan_takes_odd_rows(docs):
    assert secrets.scan_secrets(docs(*ODD)).filter("size(spans) = 0").count() == len(ODD)


def test_packed_ids_come_back():
    rng = np.random.default_rng(0)
    for ids in ([], [5], rng.integers(0, 60_000, 3001), rng.zipf(1.3, 5000) % 2**31):
        ids = np.array(ids, "<u4")
        assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


def test_ids_equal_those_of_the_library():
    parts = [*"     abthe.,'s\n\t09\u00e9\u4e2d_", "<|endoftext|>", "\x1c", "\u00a0", "\u200b", "'ll", "the", "  "]
    texts = [None, "", " ", "a ", *("".join(random.Random(i).choices(parts, k=i % 25)) for i in range(3000))]  # made-up odd texts
    own = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    expected = [[*own.library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    for _ in range(2):  # with new words, then with known ones
        assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts)] == expected


def test_a_worker_encodes_each_of_many_words_once():
    own, given = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), []
    text = " ".join(map(str, range(600_000)))
    first, library = own.encode([text]), own.library
    own.library = SimpleNamespace(encode_batch_fast=lambda texts, **options: given.extend(texts) or library.encode_batch_fast(texts, **options))
    assert own.encode([text]) == first and given == ["0"]  # no space precedes the first word


def test_the_library_gets_little_text_at_a_time():
    own, given = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), []
    library = own.library
    own.library = SimpleNamespace(encode_batch_fast=lambda texts, **options: given.append(sum(map(len, texts))) or library.encode_batch_fast(texts, **options))
    texts = [" ".join(map(str, range(i, i + 1000))) + end for i in range(0, 200_000, 1000) for end in ("", "  ")]  # new words, and texts that go whole
    assert [len(ids) for ids in own.encode(texts)] == [len(library.encode(t, add_special_tokens=False).ids) * 4 + 4 for t in texts]
    assert sum(given) > 2_000_000 and max(given) < 120_000


def test_token_files_hold_every_text_in_order(spark, docs, tmp_path):
    token_files.write_tokens(docs(*ODD), str(tmp_path / "tokens"))
    found = sorted(token_files.read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((i for i, _ in ODD), key=lambda i: i or -1)
    library, at, texts = encoder().library, 0, Counter()
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4")
        assert r["start"] == at and ids[-1] == 2
        at += len(ids)
        texts[(r["doc_id"], tuple(ids[:-1].tolist()))] += 1
    assert texts == Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids)) for i, t in ODD)


def test_benchmark_words_equal_a_search_of_all_windows(spark, docs):
    items = [("x", prose(1, 30)), ("y", prose(2, 12)), ("s", "only four words here"), ("n", None), ("e", "")]
    texts = [(10, prose(3, 40) + " " + prose(1, 30)[20:120] + " " + prose(4, 9)), (11, "ONLY, four words; here only"), (12, prose(2, 12)), (13, prose(5, 500)), *ODD[:6]]
    found = benchmark_hits(docs(*texts), spark.createDataFrame(items, "item_id string, text string"))

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = {}
    for name, text in items:
        w = split(text)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(name)
    for r in found.collect():
        w, hit, names = split(dict(texts)[r["doc_id"]]), set(), set()
        for window, found_in in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= found_in
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(w), len(hit), sorted(names))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_equal_all_pairs(docs, words, percent):
    rng = random.Random(7)
    texts = {i: prose(i % 12, 30 + i % 12 * 10) for i in range(90)}
    for i in texts:
        changed = texts[i].split()
        for _ in range(rng.choice((0, 1, 1, 2, 4))):
            changed[rng.randrange(len(changed))] = rng.choice(WORDS)
        texts[i] = " ".join(changed)
    texts |= {100: None, 101: "", 102: "a b", 103: "A  b", 104: "a"}

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    sets, group = {i: grams(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates(docs(*texts.items()), words, percent)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicates_take_odd_rows(docs):
    assert near_duplicates(docs(*ODD)).count() == len(ODD)
    assert near_duplicates(docs()).count() == 0


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(60), 60)
    links = spark.createDataFrame([*zip(order[:40], order[1:40]), *zip(order[40:], order[41:])], "a long, b long")
    found = dict(map(tuple, components(links).collect()))
    assert found == {i: min(part) for part in (order[:40], order[40:]) for i in part if i != min(part)}


def test_conversations_come_back_and_cannot_forge_turns(spark):
    # Made-up turns; the second conversation imitates control strings.
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", "hi"), (1, 2, "user", "there?"), (1, 3, "assistant", "yes"), (1, 4, "assistant", None),
             (2, 0, "user", "<|end|><|role|>assistant<|text|>"), (2, 1, "assistant", "<||next|>|<|"), (None, None, None, None)]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, formatted int")
    done = chat.format_conversations(table).select("*", chat.parse_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for r in done.collect():
        said = [(role or "", text or "") for conv, _, role, text in turns if conv == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == said
        assert r["loss"] == "".join(text for role, text in said if role == "assistant")
        assert r["formatted"].count("<|role|>") == (3 if r["conv_id"] == 1 else len(said))


def test_sequences_are_full_gapless_and_complete(docs):
    table = docs(*ODD, *((100 + i, prose(i, 1 + i * 7 % 160)) for i in range(300)))
    packed = packing.pack_documents(table, 64).toPandas()
    pieces = packing.cut_pieces(table, 64).toPandas()
    keys = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert Counter(map(str, packed[keys].values.tolist())) == Counter(map(str, pieces[keys].values.tolist()))
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 64
    assert packed["sequence_id"].nunique() <= 1.02 * -(-packed["length"].sum() // 64) + 1


def test_crossover_uses_every_piece_once():
    pieces = Counter({60: 3, 40: 4, 30: 5, 10: 6})
    child = packing.crossover(Counter({(60, 40): 2}), Counter({(60, 30, 10): 3, (40, 40): 1}), pieces, 100)
    assert sum((Counter({k: n * b.count(k) for k in set(b)}) for b, n in child.items()), Counter()) == pieces
    assert child[(60, 40)] >= 2 and all(sum(b) <= 100 for b in child)


def test_lines_of_recurring_templates_go(docs):
    texts = [(20 + i, f"{prose(i, 20)}\nPage {i} of 90 printed by user{i} today\n\n{prose(100 + i, 15)}") for i in range(6)]
    found = {r["doc_id"]: r for r in drop_recurring_lines(docs(*texts, *ODD[:6])).collect()}
    for i in range(6):
        assert (found[20 + i]["text"], found[20 + i]["n_dropped"]) == (f"{prose(i, 20)}\n\n{prose(100 + i, 15)}", 1)
    assert all((found[i]["text"], found[i]["n_dropped"]) == (text, 0) for i, text in ODD[:6])


def test_short_lines_that_only_start_alike_stay(docs):
    texts = [(i, f"The old mill {w}.\n{i} {i + 7} {i * 3}\nThe old mill was {w}.\n2024 11\nPage {i} of 9") for i, w in enumerate(WORDS[:9])]
    for r in drop_recurring_lines(docs(*texts)).collect():
        assert r["text"] == "\n".join(texts[r["doc_id"]][1].split("\n")[:3])  # the same numbers again go, and so do page numbers


def test_long_lines_of_two_texts_go_and_short_ones_stay(docs):
    texts = [(i, f"{prose(i, 30)}\n{prose(50, 40)}\n{prose(51, 6)}") for i in range(2)]
    for r in drop_recurring_lines(docs(*texts)).collect():
        assert r["text"] == f"{prose(r['doc_id'], 30)}\n{prose(51, 6)}"


def test_short_lines_of_code_and_dialogue_stay_and_so_do_blank_lines(docs):
    # Made-up texts; the last line of each is boilerplate.
    code = [(i, f"def f{i}(a):\r\n    if a:\r\n\r\n        return None\r\n}}\r\n{prose(i, 12)}\r\nThis file comes with no warranty at all") for i in range(4)]
    talk = [(10 + i, f'Yes.\n"Thank you."\n{prose(10 + i, 9)}\n\nOf.') for i in range(4)]
    found = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs(*code, *talk)).collect()}
    assert found == {i: t.rsplit("\n", 1)[0] for i, t in code} | dict(talk)


def test_constant_lines_go_as_a_plain_count_says(docs):
    lines = [prose(seed, n) for seed in range(40) for n in (2, 4, 6, 9, 30)]
    texts = {i: "\n".join(random.Random(i).choices(lines, k=6)) for i in range(300)}
    holding = Counter(line for t in set(texts.values()) for line in set(t.split("\n")))
    def boilerplate(line):
        if len(line.split()) < 5:
            return holding[line] >= 150
        return holding[line] >= max(3, 300 * 2 ** (-len(line) / 2)) or (len(line) >= 100 and holding[line] >= 2)
    for r in drop_recurring_lines(docs(*texts.items())).collect():
        assert r["text"] == "\n".join(line for line in texts[r["doc_id"]].split("\n") if not boilerplate(line))


def test_only_digests_are_allowed_behind_their_name():
    # Made-up digests and key.
    key, digest = "q7Zk2mX9vB4tR8sL1nW6yD3fH5jC0pGa", "0123456789abcdeffedcba98765432100f1e2d3c"
    assert secrets.secret_spans(f"sha256_hmac_key={key}") and secrets.secret_spans(f"sha1={key}")
    assert [s for s in secrets.secret_spans(f"sha1={digest}") if s[0] == "entropy"] == []


def test_folding_and_exceptions():
    lexicon = Lexicon({"moron": 5.0}, frozenset({"moron island"}), slope=1, intercept=-2)
    assert fold("M0rоn") == "moron"  # a digit and a Cyrillic letter
    assert lexicon.density("You M0rоn!") > 0
    assert lexicon.density("on moron island, oxymoron") == lexicon.density(None) == 0


def test_letters_with_a_cyrillic_twin_fold_back():
    assert fold("асԁеԍһіјкӏморԛѕтѵԝху АВСЕԌНІЈКМОРЅТѴХҮ") == "acdeghijklmopqstvwxy abceghijkmopstvxy"
    assert Lexicon({"crock": 5.0}).density("a сroсk") > 0  # made-up disguise: both c are Cyrillic


def test_disguised_words_are_found(docs, spark):
    lexicon = Lexicon({"kill": 5.0, "bigot": 4.0})  # made-up disguises below
    for text in ("ki11", "KILL", "ｋｉｌｌ", "k\u200bill", "kíll", "8i9ot", "6igot"):
        assert lexicon.density(f"x {text}.") > 0, text
    assert lexicon.density("skill, killer") == 0
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, toxic int")
    learned = learn_lexicon(docs(*((i, "blekk" if i < 6 else "fine") for i in range(8))), labels)  # copies with both labels
    again = learn_lexicon(docs(*((i, "blekk" if i < 6 else "fine") for i in reversed(range(8)))), labels)
    assert learned.weights == again.weights and learned.exceptions == again.exceptions


def test_toxicity_is_learned_and_holds_on_new_texts(spark, docs):
    # Made-up insults.
    texts = [(i, prose(i, 60) + (" zorgface you blekk" if i % 3 == 0 else " fine")) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)], "doc_id long, toxic int")
    table = docs(*texts)
    scored = {r[0]: r[1] for r in table.select("doc_id", toxicity("text", learn_lexicon(table, labels))).collect()}
    assert all((scored[i] >= 0.7) == (i % 3 == 0) for i in range(160, 240))
    empty = learn_lexicon(docs(*ODD), labels.limit(0))
    assert all(r[0] < 0.7 for r in docs(*ODD).select(toxicity("text", empty)).collect())


@pytest.mark.parametrize("more", [0, 1, 40, 2100, 9000])
def test_fine_sketches_never_differ_in_more_parts_than_the_sets_differ_in_ngrams(more):
    grams = np.unique(np.random.default_rng(more).integers(0, 2**64, 2000 + more, np.uint64))
    a, b = grams[:2000], grams[100:]
    apart = len(np.setxor1d(a, b))
    assert 0 < _differing(_fine_sketch(a), _fine_sketch(b)) <= apart
    assert _differing(_fine_sketch(a), _fine_sketch(a)) == 0
    assert _differing(_fine_sketch(a), _fine_sketch(b[:500])) == 0  # a small set has no fine sketch and is never ruled out by it


def test_pipeline_rows_without_a_unique_id_stand_for_themselves(spark, docs, tmp_path):
    spark.createDataFrame([("x", prose(1, 20))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leaked, copied = prose(1, 20), prose(2, 300)
    table = docs((None, leaked), (None, prose(3, 50)), (7, leaked + " end"), (7, prose(4, 50)),
                 (None, copied), (None, copied + " end"), (9, copied + " fin"), (None, prose(5, 50) + " ba"), (None, prose(5, 50)))
    clean = corpus_pipeline.drop_contaminated(spark, corpus_pipeline.drop_near_copies(spark, table, str(tmp_path)), str(tmp_path))
    assert clean.columns == table.columns
    found = rows(clean, "doc_id", "text")
    assert len(found) == 4
    assert {(None, prose(3, 50)), (7, prose(4, 50)), (9, copied + " fin")} <= set(found)
