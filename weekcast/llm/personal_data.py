"""Personal data in texts: known formats, and identifiers found by the words before them.

E-mail and IP addresses, card and phone numbers have formats of their own. They
are the seeds of a search for identifiers that have none, such as passport or
customer numbers. The words before seeds are patterns; patterns score the
numbers that follow them, and those score further patterns. What follows a
pattern of high confidence is personal data as well.

Everything is a DataFrame or SQL function; texts are read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.common import plain_text, stored

KINDS = ("email", "ip", "card", "phone", "id")
# A match starts where its run of characters does, or right behind the match before (\G), so that long runs are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9]){15,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Up to three capitals and at least five digits or capitals, a digit first, in groups joined by a space or sign.
NUMBER = r"(?<![A-Za-z0-9])(?:[A-Z]{1,3}[ -]?)?[0-9](?:[0-9A-Z](?![a-z])|[ ./-][0-9]){4,}+"
MENTION = "|".join((EMAIL, PHONE, IP, NUMBER))

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_ADDRESS = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"
#: Letters of the text before a mention in which its pattern, the last two words, is sought.
REACH = 40
#: Different identifiers that a pattern has to precede, rounds of scoring, and the confidence from which it discovers more.
SUPPORT, ROUNDS, CONFIDENT = 3, 3, 0.6


def _pattern(before: Column) -> Column:
    """The last two words before a mention, in lower case and with digits as 0; NULL if there are none."""
    near = F.regexp_extract(F.substring(before, -REACH, REACH), r"(?:\S+\s+)?\S+\s*\z", 0)
    return F.nullif(F.trim(F.regexp_replace(F.regexp_replace(F.lower(near), r"\s+", " "), "[0-9]+", "0")), F.lit(""))


def _matches(text: Column, kind: int, regex: str) -> Column:
    """Every match of a kind with its number, the length of the text since the match before, and its pattern."""
    last = F.lit(None).cast("string")
    pairs = F.zip_with(F.split(text, regex, -1), F.regexp_extract_all(text, F.lit(regex), F.lit(0)), lambda gap, match: F.struct(
        F.length(gap).alias("gap"), match.alias("match"), (_pattern(gap) if kind == 4 else last).alias("pattern")))
    numbered = F.transform(F.filter(pairs, lambda p: p["match"].isNotNull()), lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), p["gap"].alias("gap"), p["match"].alias("match"), p["pattern"].alias("pattern")))
    none = F.array().cast("array<struct<kind:int,i:int,gap:int,match:string,pattern:string>>")
    return F.when(text.rlike(regex), numbered).otherwise(none)


def _valid(kind: int, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return (F.lit(True), match.rlike(_ADDRESS), F.length(digits).between(16, 19) & F.call_function("luhn_check", digits), F.length(digits).between(8, 15))[kind]


def _is_seed(match: Column) -> Column:
    """True for a mention that has one of the known formats."""
    return (match.contains("@") | (match.startswith("+") & _valid(3, match)) | match.rlike(_ADDRESS)
            | (match.rlike("^[0-9](?:[ -]?[0-9])++$") & _valid(2, match)))


def confident_patterns(mentions: DataFrame) -> DataFrame:
    """Patterns that mostly precede identifiers: ``pattern``, ``confidence``.

    ``mentions``: ``pattern``, ``match``, ``seed``. A pattern's confidence is
    the mean score of the different strings behind it, counting one more of
    score 0. A seed scores 1, another string as much as its best pattern.
    """
    links = mentions.filter("pattern IS NOT NULL").groupBy("pattern", "match").agg(F.max("seed").alias("seed"))
    links = stored(links, "pattern-links")
    common = links.groupBy("pattern").count().filter(F.col("count") >= SUPPORT)
    links = stored(links.join(common, "pattern", "left_semi").withColumn("score", F.col("seed").cast("double")), "pattern-scores")
    confidence = (F.sum("score") / (F.count("*") + 1)).alias("confidence")
    for _ in range(ROUNDS):
        best = links.join(links.groupBy("pattern").agg(confidence), "pattern").groupBy("match").agg(F.max("confidence").alias("best"))
        score = F.when(F.col("seed"), 1.0).otherwise(F.col("best"))
        links = stored(links.drop("score").join(best, "match").select("pattern", "match", "seed", score.alias("score")), "pattern-scores")
    return links.groupBy("pattern").agg(confidence).filter(F.col("confidence") >= CONFIDENT)


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every whole text: ``doc_id`` and ``spans``, an array of struct(kind, start, end).

    Spans are sorted by kind, in the order of ``KINDS``, and then by start.
    Places are code points, the end exclusive. Spans of one kind never overlap.
    NULL and empty texts have none. Each row has its own spans, also if its
    ``doc_id`` is NULL or repeated; repeated strings count once in the scores of
    patterns. Other columns are ignored.
    """
    text = plain_text()
    found = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(
        *(_matches(text, kind, regex) for kind, regex in enumerate((EMAIL, IP, CARD, PHONE, MENTION)))).alias("found")), "mentions")
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far).cast("int")
    placed = found.select("row", F.inline("found")).select("row", "kind", "match", "pattern", end.alias("end")).withColumn("start", F.col("end") - F.length("match"))
    placed = stored(placed, "places")
    known = reduce(lambda a, b: a | b, ((F.col("kind") == kind) & _valid(kind, F.col("match")) for kind in range(4)))
    others = placed.filter("kind = 4").withColumn("seed", _is_seed(F.col("match")))
    more = others.filter("NOT seed").join(confident_patterns(others), "pattern", "left_semi")
    spans = placed.filter(known).select("row", "kind", "start", "end").unionByName(more.select("row", "kind", "start", "end"))
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("spans"))
    named = F.transform("spans", lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce(named, none).alias("spans"))
