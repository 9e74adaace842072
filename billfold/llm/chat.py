"""Format conversations of typed parts for training, and read them back.

A message is an array of parts: text, image, audio or document.  A visitor turns
each part into text or a placeholder, and notes the attachment behind it with the
number of tokens that it will take.  Control strings start with ``<|``; where a text
has ``<|``, ``<\\|``, ``<\\\\|`` and so on, one backslash is added, so reading takes it off.
"""

from __future__ import annotations

import re
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "type string, text string, ref string, width int, height int, seconds double, pages int"
FORMATTED = ("formatted string, loss_spans array<struct<start: bigint, end: bigint>>, attachments "
             "array<struct<kind: string, ref: string, at: bigint, tokens: bigint>>, media_tokens bigint")
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class PartVisitor:
    """Collects a conversation's text piece by piece; lengths are in code points."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def write(self, text: str, loss: bool = False) -> None:
        if loss and text:
            self.loss.append({"start": self.length, "end": self.length + len(text)})
        self.pieces.append(text)
        self.length += len(text)

    def visit(self, part: dict, loss: bool) -> None:
        visit = {"image": self.image, "audio": self.audio, "document": self.document}.get(part["type"])
        if visit:
            visit(part)
        else:
            self.write(escape(part["text"] or ""), loss)

    def image(self, part: dict) -> None:
        """One token for each 28 x 28 pixels, and at least one."""
        self.attach(part, ceil((part["width"] or 1) / 28) * ceil((part["height"] or 1) / 28))

    def audio(self, part: dict) -> None:
        """25 tokens a second."""
        self.attach(part, max(1, ceil(25 * (part["seconds"] or 0))))

    def document(self, part: dict) -> None:
        """256 tokens a page."""
        self.attach(part, 256 * max(1, part["pages"] or 1))

    def attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["type"], "ref": part["ref"], "at": self.length, "tokens": tokens})
        self.write(f"<|{part['type']}|>")

    def result(self) -> dict:
        return {"formatted": "".join(self.pieces), "loss_spans": self.loss, "attachments": self.attachments,
                "media_tokens": sum(a["tokens"] for a in self.attachments)}


def format_turns(turns: list[dict], trained_role: str = "assistant") -> dict:
    """One conversation: its text, the spans that training learns from, and its attachments."""
    visitor = PartVisitor()
    for turn in turns:
        visitor.write(TURN + escape(turn["role"] or "") + SAYS)
        for part in turn["content"] or []:
            visitor.visit(part, loss=turn["role"] == trained_role)
        visitor.write(END)
    return visitor.result()


def _format_batch(conversations: pa.Array) -> pa.Array:
    names = ["formatted", "loss_spans", "attachments", "media_tokens"]
    rows = [format_turns(c.as_py()) for c in conversations]
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    attachment = pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int64()), ("tokens", pa.int64())])
    types = [pa.string(), pa.list_(span), pa.list_(attachment), pa.int64()]
    return pa.StructArray.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row for each conv_id of ``messages`` (conv_id, turn, role, content), formatted.

    Messages go by turn, nulls first; those of equal turn by role and content.  A null
    role, text or content is empty, a part of unknown type is text.  A conversation is
    one training example, so its messages meet in one row.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "content")))
    return (messages.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.arrow_udf(_format_batch, FORMATTED)("turns").alias("f")).select("conv_id", "f.*"))


def _read_batch(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        turns = [t.removesuffix(END).split(SAYS) for t in text.as_py().split(TURN)[1:]]
        out.append([{"role": unescape(role), "text": unescape(said)} for role, said in turns])
    return pa.array(out, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))


def _loss_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(["".join(unescape(t[s["start"]:s["end"]]) for s in found)
                     for t, found in zip(texts.to_pylist(), spans.to_pylist())], pa.string())


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a formatted conversation, attachments as placeholders."""
    return F.arrow_udf(_read_batch, "array<struct<role: string, text: string>>")(formatted)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that training learns from, as it was before formatting."""
    return F.arrow_udf(_loss_batch, "string")(formatted, loss_spans)


def text_messages(turns: DataFrame) -> DataFrame:
    """Messages of one text part each, from rows of conv_id, turn, role and text."""
    content = F.array(F.struct(F.lit("text").alias("type"), F.col("text"),
                               *(F.lit(None).cast(t).alias(n) for n, t in (x.split() for x in PART.split(", ")[2:]))))
    return turns.select("conv_id", "turn", "role", content.alias("content"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text, read them back, and digest what was read."""
    said = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (format_conversations(text_messages(turns))
            .withColumns({"read": read_turns(F.col("formatted")),
                          "loss": read_loss_text(F.col("formatted"), F.col("loss_spans"))})
            .select("conv_id", F.size("read").cast("bigint").alias("n_turns"),
                    F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
