"""Chat transcripts as training text, from messages with typed content parts.

A message is a list of parts: text, image, audio or document. A visitor walks over
the parts of a conversation in order and writes text as it is and every attachment
as a numbered placeholder, noting its reference and the tokens it will take up once
it is expanded. Turns are set off by tags. Tags and placeholders inside message text
are escaped, so reading the transcript back gives the messages unchanged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}
PART_TYPE = "struct<type:string,text:string,reference:string,units:double>"

_ATTACHMENT = "struct<place:int,type:string,reference:string,tokens:long>"
_TRANSCRIPT = f"conv_id long, n_turns long, transcript string, loss array<struct<start:int,end:int>>, attachments array<{_ATTACHMENT}>, expanded_tokens long"
_TURN = re.compile(r"<turn ((?:[^<>\\]|\\.)*)>\n((?:[^<\\]|\\.|<(?!/turn>))*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before every backslash and angle bracket."""
    return re.sub(r"[\\<>]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass
class TranscriptWriter:
    """Visits the parts of one conversation and collects transcript, loss mask and attachments."""

    learn_from: str = "assistant"
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[dict[str, int]] = field(default_factory=list)
    attachments: list[dict[str, Any]] = field(default_factory=list)

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def turn(self, role: str, parts: Iterable[dict[str, Any]]) -> None:
        self._write(f"<turn {escape(role)}>\n")
        start = self.length
        for part in parts:
            if part is not None:
                self.part(part)
        if role == self.learn_from:
            self.loss.append({"start": start, "end": self.length})
        self._write("</turn>\n")

    def part(self, part: dict[str, Any]) -> None:
        if part["type"] in UNIT_TOKENS:
            self.attachment(part)
        else:
            self._write(escape(part["text"] or ""))

    def attachment(self, part: dict[str, Any]) -> None:
        units = part["units"] if part["units"] is not None and part["units"] > 0 else 1
        place = len(self.attachments) + 1
        tokens = math.ceil(units * UNIT_TOKENS[part["type"]])
        self.attachments.append({"place": place, "type": part["type"], "reference": part["reference"], "tokens": tokens})
        self._write(f"<{part['type']} {place}>")


def _transcript_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation in batch.to_pylist():
            writer = TranscriptWriter()
            for turn in conversation["turns"]:
                writer.turn(turn["role"] or "", turn["parts"] or [])
            rows.append(
                {
                    "conv_id": conversation["conv_id"],
                    "n_turns": len(conversation["turns"]),
                    "transcript": "".join(writer.pieces),
                    "loss": writer.loss,
                    "attachments": writer.attachments,
                    "expanded_tokens": sum(a["tokens"] for a in writer.attachments),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("transcript", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("attachments", pa.list_(pa.struct([("place", pa.int32()), ("type", pa.string()), ("reference", pa.string()), ("tokens", pa.int64())]))),
        ("expanded_tokens", pa.int64()),
    ]
)


def text_part(text: Column) -> Column:
    """A message of plain text as a list of one part; null text is empty."""
    missing = F.lit(None).cast("string")
    part = F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), missing.alias("reference"), missing.cast("double").alias("units"))
    return F.array(part)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One transcript per conversation.

    messages has conv_id, turn, role and parts (an array of PART_TYPE); other columns are
    ignored. Turns follow turn; equal turns follow role and then content, missing ones come
    first. Repeated rows are repeated turns. A missing role is an empty one; a part of
    unknown type is written as text. Rows without conv_id form one conversation without id.

    Returns conv_id, n_turns, transcript, loss (start and end of the assistant's messages in
    the transcript, end exclusive), attachments (numbered as in the transcript, with their
    references and tokens) and expanded_tokens, their sum.
    """
    turn = F.struct("turn", "role", F.col("parts").cast(f"array<{PART_TYPE}>").alias("parts"))
    gathered = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.mapInArrow(_transcript_rows, _TRANSCRIPT)


def read_transcript(transcript: str, loss: Iterable[tuple[int, int]]) -> tuple[list[tuple[str, str]], str]:
    """Roles and texts of a transcript, and all text under the loss mask, without escapes."""
    turns = [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(transcript)]
    return turns, "".join(unescape(transcript[start:end]) for start, end in loss)
