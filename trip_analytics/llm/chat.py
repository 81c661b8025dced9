"""Chat turns of typed parts as training text, reversibly.

A turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. Where a text itself holds
``<|``, a backslash is put between the two characters (and one more where there
are some already), so no text can pass for a control string and every text can
be read back.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

START, END, LINE_END = "<|im_start|>", "<|im_end|>", "<|line|>"
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
FORMATTED = """formatted string, loss_start int, loss_end int, n_media_tokens long,
    attachments array<struct<placeholder:string,kind:string,ref:string,tokens:long>>"""


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Flattener:
    """Visits a turn's parts in order; each kind of part has its own method.

    An image takes a token per patch of 28 x 28 pixels, audio 25 a second and a
    document 1,000 a page, at least one each. A missing size counts as nothing.
    A part of another kind is an attachment of one token.
    """

    def __init__(self):
        self.text: list[str] = []
        #: Texts that follow one another. They are escaped as one, or two of them could make up a control string.
        self.plain: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        kind = part["kind"] or "text"
        getattr(self, f"visit_{kind}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.plain.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self._attach("image", part, math.ceil((part["width"] or 0) / 28) * math.ceil((part["height"] or 0) / 28))

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil(25 * (part["seconds"] or 0)))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, 1000 * (part["pages"] or 0))

    def visit_other(self, part: dict) -> None:
        self._attach("other", part, 1)

    def _attach(self, name: str, part: dict, tokens: int) -> None:
        placeholder = f"<|{name}:{len(self.attachments)}|>"
        self._end_text()
        self.text.append(placeholder)
        self.attachments.append({"placeholder": placeholder, "kind": part["kind"], "ref": part["ref"], "tokens": max(tokens, 1)})

    def _end_text(self) -> None:
        self.text.append(escape("".join(self.plain)))
        self.plain = []

    def body(self) -> str:
        """All parts visited, as one text."""
        self._end_text()
        return "".join(self.text)


def _format(roles: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for role_column, part_column in roles:
        rows = []
        for role, parts in zip(role_column.to_pylist(), part_column.to_pylist(), strict=True):
            flat = Flattener()
            for part in parts or []:
                if part:
                    flat.visit(part)
            head, body = f"{START}{escape(role or '').replace('\n', LINE_END)}\n", flat.body()
            learnt = role == "assistant"
            rows.append(
                {
                    "formatted": f"{head}{body}{END}\n",
                    "loss_start": len(head) if learnt else None,
                    "loss_end": len(head) + len(body) if learnt else None,
                    "n_media_tokens": sum(a["tokens"] for a in flat.attachments),
                    "attachments": flat.attachments,
                }
            )
        yield pa.array(rows, _format_type())


def _format_type() -> pa.DataType:
    attachment = pa.struct([("placeholder", pa.string()), ("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])
    return pa.struct(
        [("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32()), ("n_media_tokens", pa.int64()), ("attachments", pa.list_(attachment))]
    )


def text_part(text: Column) -> Column:
    """A turn's parts where the turn is one text."""
    missing = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    rest = [F.lit(None).cast(kind).alias(name) for name, kind in missing.items()]
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"), *rest))


def format_turns(turns: DataFrame, role: str = "role", parts: str = "parts") -> DataFrame:
    """``turns`` with ``chat``: the formatted turn, the span of it to learn from, and its attachments.

    ``parts`` is an array of ``PART``. A conversation's training text is its turns'
    ``formatted`` in order. Only an assistant's content is learnt from. Null roles,
    parts and texts count as empty. An existing column ``chat`` is replaced.
    """
    return turns.withColumn("chat", F.arrow_udf(_format, FORMATTED)(F.col(role), F.col(parts)))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; attachments stay as their placeholders."""
    head, _, body = formatted.removeprefix(START).partition("\n")
    return unescape(head.replace(LINE_END, "\n")), unescape(body.removesuffix(f"{END}\n"))


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """What each conversation says and what is learnt from it, read back from its formatted turns.

    Turns with equal numbers are taken by their formatted text. Rows stream
    through in order, so a conversation may have any number of turns.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        now, open_row = None, False
        for batch in batches:
            done = []
            for conv_id, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not open_row or conv_id != now:
                    if open_row:
                        done.append((now, n, said.hexdigest(), loss, learnt.hexdigest(), size))
                    now, open_row = conv_id, True
                    n, loss, size, said, learnt = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                role, content = read_turn(text)
                said.update(f"{role}\n{content}\n".encode())
                n, size = n + 1, size + len(text)
                if start is not None:
                    part = unescape(text[start:end])
                    learnt.update(part.encode())
                    loss += len(part)
            yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*done, strict=True) if done else [[]] * 6, kinds, strict=True)], names)
        if open_row:
            yield pa.record_batch([pa.array([x], k) for x, k in zip((now, n, said.hexdigest(), loss, learnt.hexdigest(), size), kinds, strict=True)], names)

    ordered = formatted.select(F.col(conversation).cast("long").alias("conv_id"), turn, "chat").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", turn, "chat.formatted")
    return ordered.select("conv_id", "chat.formatted", "chat.loss_start", "chat.loss_end").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
