"""Formats conversations for training, with a loss mask over what the assistant says.

The template is a black box that turns a list of turns into text. Where each
turn lies in the text is found by rendering the conversation turn by turn: what
the output has more than the one before belongs to the new turn. A template that
changes earlier text when a turn is added is found out the same way.

``marked_turns`` is the template that comes with the module. Its marks can't
occur in what is said: control strings in texts are escaped, reversibly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscore.llm.common import python_workers

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that this template or other common ones give a meaning.
CONTROL = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
#: Stands for a turn's text while its place is looked for; a code point that no text may use.
PROBE = "\ufdd1"
_ESCAPED = re.compile("|".join([r"\\", *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL)]))
_ROLE = re.compile(r"((?:[^\\\n]|\\[\s\S])*)\n")
SPANS = "array<struct<role: string, start: long, end: long, text_start: long, text_end: long>>"


@lru_cache(maxsize=256)  # the turns of a conversation come up again with every longer prefix
def escaped(text: str) -> str:
    """``text`` with a backslash before each backslash and inside each control string, after its first character."""
    return _ESCAPED.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text)


def unescaped(text: str) -> str:
    return re.sub(r"\\([\s\S])", r"\1", text) if "\\" in text else text


def marked_turns(turns: list[Turn]) -> str:
    """Each turn between marks, its role on the first line."""
    lines = [(escaped(role).replace("\n", "\\\n"), escaped(text)) for role, text in turns]
    return "".join(f"{START}{role}\n{text}{END}\n" for role, text in lines)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` has written."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role = _ROLE.match(turn)
        turns.append((unescaped(role[1]), unescaped(turn[role.end() : turn.rindex(END)])))
    return turns


def located_turns(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int, int, int]], int | None]:
    """The formatted conversation, the span of each turn and of its text, and the turn that changed earlier output.

    No spans are given if there is such a turn. A text that the template leaves
    out, or shows more than once, has an empty span.
    """
    before, spans = "", []
    for i, (role, _) in enumerate(turns):
        now = template(turns[: i + 1])
        if not now.startswith(before):
            return template(turns), [], i
        probe = template([*turns[:i], (role, PROBE)])
        at = probe.find(PROBE, len(before))
        end = len(now) - (len(probe) - at - 1)
        shown = at >= 0 and probe.count(PROBE, len(before)) == 1 and at <= end
        spans.append((len(before), len(now), at if shown else len(now), end if shown else len(now)))
        before = now
    return before, spans, None


def formatted_conversation(turns: Column, template: Template = marked_turns) -> Column:
    """``turns``, an array of (turn, role, text), as a struct of ``formatted``, ``spans`` and ``rewritten``.

    ``spans`` counts code points, ends exclusive. ``rewritten`` is the number of
    the first turn, from 0, at which the template changed what it had written
    before; null for templates that only append.
    """

    @F.pandas_udf(f"formatted string, spans {SPANS}, rewritten int")
    def render(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ("role", "start", "end", "text_start", "text_end")
        for batch in batches:
            rows = []
            for conversation in batch:
                said = [(t["role"], t["text"]) for t in conversation]
                text, spans, rewritten = located_turns(said, template)
                rows.append((text, [dict(zip(names, (role, *span), strict=True)) for (role, _), span in zip(said, spans)], rewritten))
            yield pd.DataFrame(rows, columns=["formatted", "spans", "rewritten"]).astype({"rewritten": "Int32"})

    return render(turns)


def format_conversations(rows: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): conv_id, formatted, spans and rewritten.

    Turns go by number; those with equal numbers, repeated rows among them, all
    stay, in order of role and text. Null roles and texts are empty. Rows without
    a conv_id form one conversation.
    """
    python_workers(rows.sparkSession)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return conversations.select("conv_id", formatted_conversation(F.col("turns"), template).alias("chat")).select("conv_id", "chat.*")


def read_back(formatted: Column, spans: Column) -> Column:
    """What ``marked_turns`` has written, as a struct of ``n_turns``, ``turns`` and ``loss``.

    ``turns`` has each turn's role and text, each followed by a line end;
    ``loss`` is all text that the assistant's spans cover.
    """

    @F.pandas_udf("n_turns long, turns string, loss string")
    def read(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places in zip(formatted, spans, strict=True):
            turns = read_turns(text)
            learnt = [unescaped(text[p["text_start"] : p["text_end"]]) for p in places if p["role"] == "assistant"]
            rows.append((len(turns), "".join(f"{role}\n{said}\n" for role, said in turns), "".join(learnt)))
        return pd.DataFrame(rows, columns=["n_turns", "turns", "loss"])

    return read(formatted, spans)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Turns and text under the loss mask of each conversation, in numbers and digests, read back from its formatted text."""
    chats = format_conversations(rows)
    read = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), read_back(F.col("formatted"), F.col("spans")).alias("r"))
    return read.select(
        "conv_id",
        "r.n_turns",
        F.sha2("r.turns", 256).alias("turns_sha256"),
        F.length("r.loss").cast("long").alias("loss_chars"),
        F.sha2("r.loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
