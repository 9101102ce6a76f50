r"""Format conversations for training, with a template whose output can always be parsed back.

A turn is written between the marks of its role: `[INST] ... [/INST]` for the user, `<s>...</s>` for the assistant,
`[SYS] ... [/SYS]` for the system, `[ROLE] name [AS] ... [/ROLE]` for any other role. Each rendered turn is parsed
again and compared with its source; where they differ, the marks that the text itself holds get a backslash after
their bracket (`[\INST]`), and one more if they have some already, which the parser takes off.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>"), "system": ("[SYS] ", " [/SYS]")}
OTHER = ("[ROLE] ", " [AS] ", " [/ROLE]")
TRAINED_ROLE = "assistant"

_NAMES = r"/?(?:INST|SYS|ROLE|AS|s)[\]>]"
_MARK = re.compile(r"[\[<]" + _NAMES)
_MARK_LIKE = re.compile(r"([\[<])(\\*" + _NAMES + ")")
_ESCAPED = re.compile(r"([\[<])\\(\\*" + _NAMES + ")")


def escape(text: str) -> str:
    return _MARK_LIKE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _body(text: str, start: int, close: str) -> int:
    """Where the text that starts here ends; ValueError unless the next mark is its own closing one."""
    mark = _MARK.search(text, start)
    if not mark:
        raise ValueError("a turn is not closed")
    end = mark.end() - len(close)
    if end < start or text[end:mark.end()] != close:
        raise ValueError("a mark inside a turn")
    return end


def parse(text: str) -> list[tuple[str, int, int]]:
    """The turns of a formatted text: role, and where its still escaped text starts and ends."""
    turns, at = [], 0
    while at < len(text):
        role = next((r for r, (opening, _) in MARKS.items() if text.startswith(opening, at)), None)
        if role is not None:
            opening, closing = MARKS[role]
            start = at + len(opening)
        else:
            opening, between, closing = OTHER
            if not text.startswith(opening, at):
                raise ValueError("text between turns")
            name_end = _body(text, at + len(opening), between.rstrip())
            role, start = unescape(text[at + len(opening):name_end]), name_end + len(between)
        end = _body(text, start, closing)
        turns.append((role, start, end))
        at = end + len(closing)
    return turns


def _render(role: str, text: str) -> str:
    if role in MARKS:
        return text.join(MARKS[role])
    return f"{OTHER[0]}{escape(role)}{OTHER[1]}{text}{OTHER[2]}"


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as the template writes it, and the part of it that holds the text."""
    for body in (text, escape(text)):
        rendered = _render(role, body)
        try:
            turns = parse(rendered)
        except ValueError:
            continue
        if len(turns) == 1 and turns[0][0] == role and unescape(rendered[turns[0][1]:turns[0][2]]) == text:
            return rendered, turns[0][1], turns[0][2]
    raise ValueError(f"a turn of role {role!r} cannot be written so that it reads back")


def _format(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [render_turn(r, t) for r, t in zip(batch["role"].fillna(""), batch["text"].fillna(""))]
        formatted = pd.DataFrame(rows, columns=["formatted", "start", "end"], index=batch.index)
        trained = batch["role"] == TRAINED_ROLE
        yield pd.DataFrame({
            "conv_id": batch["conv_id"], "turn": batch["turn"], "role": batch["role"].fillna(""),
            "formatted": formatted["formatted"], "loss_start": formatted["start"].where(trained, 0),
            "loss_end": formatted["end"].where(trained, 0)})


def format_turns(conversations: DataFrame) -> DataFrame:
    """Every turn as the template writes it; a conversation's text is its turns' `formatted` in order, joined by nothing.

    `loss_start` and `loss_end` bound the characters to train on, both 0 where there are none. A null role or text is
    an empty one. Repeated rows are turns of their own.
    """
    return conversations.select("conv_id", "turn", "role", "text").mapInPandas(
        _format, "conv_id long, turn long, role string, formatted string, loss_start long, loss_end long")


class _Digest:
    """What one conversation's formatted turns say when they are read back."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.chars, self.loss_chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        for role, start, end in parse(formatted):
            self.all.update(f"{role}\n{unescape(formatted[start:end])}\n".encode("utf-8", "surrogatepass"))
            self.turns += 1
        trained = unescape(formatted[loss_start:loss_end])
        self.loss.update(trained.encode("utf-8", "surrogatepass"))
        self.loss_chars += len(trained)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Takes rows in order of conversation and turn; a conversation may run over any number of batches."""
    columns = [c.split()[0] for c in DIGESTS.split(", ")]
    current = None
    for batch in batches:
        done = []
        for conv_id, formatted, start, end in zip(batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None),
                                                  batch["formatted"], batch["loss_start"], batch["loss_end"]):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.row())
                current = _Digest(conv_id)
            current.add(formatted, start, end)
        yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
    if current:
        yield pd.DataFrame([current.row()], columns=columns).astype({"conv_id": "Int64"})


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation: its turns and the text under the loss mask, recovered from the formatted turns, as digests.

    Turns of equal number come in order of role and text. Rows stream through in order, so that a conversation
    of any length takes little memory. Rows without a conv_id are one conversation.
    """
    ordered = formatted.repartition(F.col("conv_id")).sortWithinPartitions(
        "conv_id", "turn", "role", "formatted")
    return ordered.mapInPandas(_read_back, DIGESTS)


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format all conversations and report what their formatted texts say when parsed back."""
    return read_back(format_turns(conversations))
