"""Boilerplate lines, found as log templates that recur across documents.

A fixed-depth tree sends a line to a leaf by its number of words and its first
ones. Within a leaf, a line joins the template with which it shares most of the
other words, and the words that differ become variable fields. Words with
digits are variable from the start. Where too few words stay constant to tell a
template from chance, only the same line again counts as recurring.

Short lines recur in clean texts too, such as a closing bracket or a "Yes.", and
the more so the larger the corpus. How many texts make a template boilerplate
therefore depends on its length and on the number of texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import plain_text, stored, whole_groups

FIELD = "<*>"
LEADING_WORDS = 3
SIMILAR = 0.6      # share of the constant words after the leading ones that a line has to have in common with its template
CONSTANT = 0.5     # share of constant words, two at least, that makes a template
RECURRING = 3      # different texts from which a template can be boilerplate
WORDS = 5          # constant words below which half of all texts, and SHORT_RECURRING at least, have to share it
SHORT_RECURRING = 8
BITS = 0.5         # by which each constant character lowers the share of texts that have a line by chance
LONG = 100         # characters from which the same line in two texts is no chance
LONG_RECURRING = 2
SPLITS = 16        # a leaf's lines are first generalised in so many parts, in parallel


def generalise(template: list[str], words: list[str]) -> list[str] | None:
    """The template with differing words as fields, or None if too few agree. The leading words and common fields don't count."""
    constant = [a == b for a, b in zip(template[LEADING_WORDS:], words[LEADING_WORDS:]) if not a == b == FIELD]
    return [a if a == b else FIELD for a, b in zip(template, words)] if sum(constant) >= SIMILAR * len(constant) else None


def leaf_templates(lines: list[str]) -> list[str]:
    """For each of the different lines of one leaf, in order, the final template that it joined."""
    templates: list[list[str]] = []
    having: dict[tuple[int, str], set[int]] = defaultdict(set)  # templates by place and constant word
    joined = []
    for line in lines:
        words = line.split(" ")
        places = [(i, w) for i, w in enumerate(words) if i >= LEADING_WORDS and w != FIELD]
        shared: Counter[int] = Counter()
        for place in places:
            shared.update(having.get(place, ()))
        best = max(shared, key=lambda i: (shared[i], -i), default=None)
        wider = None if best is None else generalise(templates[best], words)
        if wider is None:
            best = len(templates)
            templates.append(words)
            for place in places:
                having[place].add(best)
        else:
            for i, (old, new) in enumerate(zip(templates[best], wider)):
                if old != new:
                    having[i, old].discard(best)
            templates[best] = wider
        joined.append(best)
    return [" ".join(templates[i]) for i in joined]


def _templates(lines: DataFrame, *parts: str) -> DataFrame:
    """Add the ``template`` of every row (``leaf``, ``line``), leaf by leaf within ``parts``."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for done in whole_groups(batches, list(parts)):
            yield pd.concat([g.assign(template=leaf_templates(list(g["line"]))) for _, g in done.groupby(list(parts), sort=False)])
    ordered = lines.repartition(*parts).sortWithinPartitions(*parts, "line")
    return ordered.mapInPandas(parse, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema) + ", template string")


def _leaf(line: Column) -> Column:
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.xxhash64(spaces, F.substring_index(line, " ", LEADING_WORDS))


def _masked(line: Column) -> Column:
    """The line with a field for each word that has a digit; most lines have none and skip the replacement."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", FIELD)).otherwise(line)


def _shared(lines: DataFrame, key: str, texts: int) -> DataFrame:
    """The keys whose lines stand in so many different texts or more."""
    return lines.select(key, "source").distinct().groupBy(key).count().filter(F.col("count") >= texts).select(key)


def _telling(template: Column) -> Column:
    """True if enough words of a template are constant."""
    words = F.split(template, " ")
    constant = F.size(F.filter(words, lambda w: w != FIELD))
    return (constant >= 2) & (constant >= CONSTANT * F.size(words))


def _texts_needed(words: Column, letters: Column, texts: int) -> Column:
    """Different texts, out of all, from which a line with so many constant words and characters is boilerplate."""
    by_chance = F.ceil(texts * F.pow(F.lit(2.0), -BITS * letters))
    return F.when(words < WORDS, max(SHORT_RECURRING, -(-texts // 2))).otherwise(F.greatest(F.lit(RECURRING), by_chance)).cast("long")


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Every document without the lines whose template recurs in different texts more often than by chance.

    Three texts suffice for a template of 30 characters among 100,000 texts; two
    more characters for twice as many. Templates of fewer
    than five constant words go only if half of all texts have them. Lines of
    100 characters or more also go if two texts share them, but for words with
    digits. Lines with too few constant words, such as rows of numbers, go only
    if they recur unchanged.

    Returns ``doc_id``, ``text``, ``n_lines``, ``n_dropped``. All occurrences
    go, so near copies should be removed before; exact copies count as one
    text. Lines end at a newline; blank ones stay, also those of texts with
    carriage returns. A NULL text stays NULL. Rows are told apart by id and text.
    """
    source = docs.select("doc_id", "text")
    lines = source.select("doc_id", F.xxhash64("text").alias("source"), F.posexplode(F.split(plain_text(), "\n")).alias("at", "line")).withColumn(
        "line", F.btrim("line", F.lit(" \t\r\f\v"))).filter("line != ''")
    masked = lines.select("doc_id", "source", "at", F.xxhash64("line").alias("exact"), (F.length("line") >= LONG).alias("long"),
                          F.size(F.split("line", " ")).alias("words"), F.length("line").alias("letters"),
                          _masked(F.col("line")).alias("line"))
    keyed = masked.select("*", _leaf(F.col("line")).alias("leaf"), F.xxhash64("line").alias("key"))
    same = F.when(F.contains("line", F.lit(FIELD)) & ~_telling(F.col("line")), F.col("exact")).otherwise(F.col("key"))
    places = stored(keyed.select("doc_id", "source", "at", "exact", "words", "letters", "leaf", "key", F.when(F.col("long"), same).alias("same")), "line-places")
    busy = stored(_shared(places, "leaf", RECURRING), "busy-leaves")
    different = keyed.join(busy, "leaf", "left_semi").select("leaf", "key", "line").distinct()
    part = F.pmod("key", F.lit(SPLITS)).alias("part")
    first = stored(_templates(different.select("leaf", "key", "line", part), "leaf", "part"), "part-templates")
    whole = _templates(first.select("leaf", F.col("template").alias("line")).distinct(), "leaf")
    texts = places.select("source").distinct().count()
    constant = F.filter(F.split("template", " "), lambda w: w != FIELD)
    telling = _telling(F.col("template"))
    template = first.select("leaf", "key", F.col("template").alias("line")).join(whole, ["leaf", "line"]).select(
        "key", F.when(telling, F.xxhash64("leaf", "template")).alias("template"),
        F.when(telling, _texts_needed(F.size(constant), F.length(F.array_join(constant, " ")), texts)).alias("needed"))
    exact = _texts_needed(F.col("words"), F.col("letters"), texts)
    used = stored(places.join(template, "key").select(
        "doc_id", "source", "at", F.coalesce("template", "exact").alias("template"), F.coalesce("needed", exact).alias("needed")), "line-templates")
    recurring = used.select("template", "source", "needed").distinct().groupBy("template").agg(
        F.count("*").alias("count"), F.max("needed").alias("needed")).filter("count >= needed")
    long = places.filter("same IS NOT NULL").select("doc_id", "source", "at", "same")
    found = used.join(recurring, "template", "left_semi").select("doc_id", "source", "at").union(
        long.join(_shared(long, "same", LONG_RECURRING), "same", "left_semi").select("doc_id", "source", "at"))
    drops = found.groupBy(F.col("doc_id").alias("drop_id"), F.col("source").alias("drop_source")).agg(F.collect_set("at").alias("gone"))
    kept = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains("gone", at))
    same = F.col("doc_id").eqNullSafe(F.col("drop_id")) & (F.xxhash64("text") == F.col("drop_source"))
    return source.join(drops, same, "left").select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(F.split(plain_text(), "\n")).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"))
