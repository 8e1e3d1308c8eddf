"""Chat template by Spark expressions only: turns to one training string, and back.

A block holds the turns that one role takes in a row::

    <|role|>user<|text|>first turn<|next|>second turn<|end|>

Inside roles and texts ``<|`` is written ``<||``, so no text can forge a control string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import let

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
_BLOCKS = "array<struct<role:string,texts:array<string>>>"
_SPANS = "struct<at:int,spans:array<struct<start:int,end:int>>>"


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _merged(turns: Column) -> Column:
    """Turns as blocks: neighbours of the same role share one."""
    def add(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        joined = F.struct(turn["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        same = (F.size(blocks) > 0) & F.get(F.transform(F.slice(F.reverse(blocks), 1, 1), lambda b: b["role"] == turn["role"]), F.lit(0))
        return F.when(same, F.concat(F.slice(blocks, F.lit(1), F.size(blocks) - 1), F.array(joined))).otherwise(
            F.concat(blocks, F.array(new))).cast(_BLOCKS)
    return F.aggregate(turns, F.array().cast(_BLOCKS), add)


def _pieces(block: Column) -> Column:
    """A block as struct(s, loss) pieces: control strings, and texts under the loss where the assistant speaks."""
    def piece(s: Column, loss: Column) -> Column:
        return F.struct(s.alias("s"), loss.alias("loss"))
    no = F.lit(False)
    texts = F.flatten(F.transform(block["texts"], lambda t: F.array(
        piece(F.lit(NEXT), no), piece(escaped(t), block["role"] == "assistant"))))
    head = piece(F.concat(F.lit(ROLE), escaped(block["role"]), F.lit(TEXT)), no)
    return F.concat(F.array(head), F.slice(texts, F.lit(2), F.size(texts)), F.array(piece(F.lit(END), no)))


def _loss_spans(pieces: Column) -> Column:
    def step(acc: Column, p: Column) -> Column:
        end = acc["at"] + F.length(p["s"])
        span = F.struct(acc["at"].alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(p["loss"], F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans")).cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")).cast(_SPANS)
    return F.aggregate(pieces, start, step, lambda acc: acc["spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training string per conversation: ``conv_id``, ``formatted``, ``loss_spans``.

    ``turns`` holds ``conv_id``, ``turn``, ``role``, ``text``. Turns are sorted
    by number, then role and text; repeated rows stay. A NULL role or text
    counts as empty, a NULL turn comes first. ``loss_spans`` are the places
    (code points, end exclusive) of what the assistant says. Other columns are
    ignored. A conversation has to fit one row.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns")).select(
        "conv_id", F.flatten(F.transform(_merged(F.col("turns")), _pieces)).alias("pieces"))
    return pieces.select("conv_id", let(F.col("pieces"), lambda p: F.struct(
        F.array_join(F.transform(p, lambda x: x["s"]), "").alias("formatted"), _loss_spans(p).alias("loss_spans"))).alias("out")
    ).select("conv_id", "out.*")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of struct(role, text)."""
    def literal(control: str) -> str:
        return control.replace("|", "\\|")
    blocks = F.split(formatted, literal(END))
    def turns(block: Column) -> Column:
        return let(F.split(block, literal(TEXT)), lambda halves: F.transform(
            F.split(F.get(halves, F.lit(1)), literal(NEXT)),
            lambda t: F.struct(unescaped(F.substring(F.get(halves, F.lit(0)), len(ROLE) + 1, 2**31 - 1)).alias("role"), unescaped(t).alias("text"))))
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns))


def loss_text(formatted: Column, spans: Column) -> Column:
    """What the model learns to say: the texts at the spans, unescaped, in order."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
