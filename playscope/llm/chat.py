"""Format conversations for training with any chat template, and find each turn in the result.

A template is a function from turns to text. It is rendered for every prefix of
a conversation: what the next turn adds is that turn's span, and a template
that changes what it wrote before is caught. A rendering with a marker in place
of the text shows which part of the span is the text itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playscope.sources.tables import read_table

Template = Callable[[list[tuple[str, str]]], str]

#: Strings with which the template marks turns; none is left inside a text.
CONTROL = ["<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[TURN]", "[/TURN]"]
_PLAIN = re.compile(r"([<\[])(\\*/?(?:(?:INST|SYS|TURN)\]|s>))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:(?:INST|SYS|TURN)\]|s>))")
_MARKER = "\uf8ff"  # a character for private use
#: Roles whose texts are learned.
LEARNED = frozenset({"assistant"})


def escape(text: str) -> str:
    """Break control strings by a backslash after their first character; ones already broken get one more."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def instruction_template(turns: list[tuple[str, str]]) -> str:
    """User turns between instruction marks, answers up to an end mark, other roles named."""
    out = []
    for role, text in turns:
        text = escape(text)
        if role == "user":
            out.append(f"<s>[INST] {text} [/INST]")
        elif role == "assistant":
            out.append(f" {text} </s>")
        elif role == "system":
            out.append(f"[SYS] {text} [/SYS]")
        else:
            out.append(f"[TURN] {escape(role)}\n{text} [/TURN]")
    return "".join(out)


class RewritesHistory(ValueError):
    """A template changed its earlier output when a turn was added."""


def render(turns: list[tuple[str, str]], template: Template) -> tuple[str, list[dict]]:
    """The whole conversation and, for each turn, where its span and its text lie in it (in characters)."""
    before, spans = template([]), []
    for k, (role, text) in enumerate(turns):
        now = template(turns[:k + 1])
        if not now.startswith(before):
            raise RewritesHistory(f"turn {k} changes the text before it")
        marked = template([*turns[:k], (role, _MARKER)])
        head = marked.find(_MARKER, len(before))
        if head < 0 or not marked.startswith(before):
            raise RewritesHistory(f"turn {k} changes the text before it or leaves its own text out")
        spans.append({"role": role, "start": len(before), "text_start": head,
                      "text_end": len(now) - (len(marked) - head - 1), "end": len(now), "learned": role in LEARNED})
        before = now
    return before, spans


_TURN = T.StructType([T.StructField("role", T.StringType()), *[T.StructField(name, T.LongType()) for name in
                      ("start", "text_start", "text_end", "end")], T.StructField("learned", T.BooleanType())])
_CHAT = T.StructType([T.StructField("formatted", T.StringType()), T.StructField("turns", T.ArrayType(_TURN))])
_CHAT_ARROW = pa.struct([("formatted", pa.string()), ("turns", pa.list_(pa.struct(
    [("role", pa.string()), *[(name, pa.int64()) for name in ("start", "text_start", "text_end", "end")],
     ("learned", pa.bool_())])))])


def format_conversations(rows: DataFrame, template: Template = instruction_template) -> DataFrame:
    """One row ``conv_id, formatted, turns`` for each conversation of ``conv_id, turn, role, text``.

    Turns are ordered by number, equal numbers by role and text; repeated rows
    stay, null roles and texts are empty, rows without a conversation form one.
    Learned turns are masked in by their ``text_start`` and ``text_end``. Other
    columns aren't read. A template that rewrites history fails the job.
    """
    @F.arrow_udf(_CHAT)
    def form(conversations: pa.Array) -> pa.Array:
        out = []
        for turns in conversations.to_pylist():
            formatted, spans = render([(turn["role"], turn["text"]) for turn in turns], template)
            out.append({"formatted": formatted, "turns": spans})
        return pa.array(out, _CHAT_ARROW)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
            .select("conv_id", form("rows").alias("chat")).select("conv_id", "chat.*"))


@F.arrow_udf(T.StructType().add("turns_sha256", "string").add("loss_chars", "long").add("loss_sha256", "string"))
def _digests(formatted: pa.Array, turns: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(formatted.to_pylist(), turns.to_pylist()):
        parts = [(turn, unescape(text[turn["text_start"]:turn["text_end"]])) for turn in spans]
        learned = "".join(part for turn, part in parts if turn["learned"])
        whole = "".join(f"{turn['role']}\n{part}\n" for turn, part in parts)
        out.append({"turns_sha256": hashlib.sha256(whole.encode()).hexdigest(), "loss_chars": len(learned),
                    "loss_sha256": hashlib.sha256(learned.encode()).hexdigest()})
    return pa.array(out, pa.struct([("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: digests of all turns and of the learned text, without escapes."""
    return (formatted.select("conv_id", F.size("turns").cast("long").alias("n_turns"), _digests("formatted", "turns").alias("d"),
                             F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", "d.*", "formatted_chars"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations in the instruction template."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
