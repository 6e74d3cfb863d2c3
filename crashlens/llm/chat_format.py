"""Chat transcripts as training text, with marks around turns and a loss flag per segment.

A :class:`Template` declares, per role, the marks before and after a turn, whether its text
counts for the loss, and which roles may come next. A small state machine walks over each
conversation, checks the order of turns against the template and emits three segments a turn: the
opening mark, the text and the closing mark. A conversation's training text is its segments put
together.

A text may hold a mark itself. It is then escaped: one backslash is put behind the first character
of every mark, backslashes already standing there counted as part of it, so that taking one away
gives the text back and no escaped text holds a mark.

Conversations are written and read one turn at a time, so a single one may be larger than memory.
Turns are ordered by number, then role, then text, NULL first; rows that occur twice are two turns.
A NULL text is empty. A turn that is out of order, or has a role that the template does not know, is
written all the same with ``in_order = false``; a NULL role is written as an empty name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.text_spans import row_slices


class Role(NamedTuple):
    """The marks around a role's turns, whether their text counts for the loss, and who may speak next."""

    opening: str
    closing: str
    in_loss: bool
    next_roles: tuple[str, ...]


class Template(NamedTuple):
    """Roles by name, who may begin, and the marks of any other role: around its name and after its turn."""

    roles: Mapping[str, Role]
    first_roles: tuple[str, ...]
    other: tuple[str, str, str]


INSTRUCTION_CHAT = Template(
    roles={
        "system": Role("[SYSTEM]", "[/SYSTEM]", False, ("user",)),
        "user": Role("[INST]", "[/INST]", False, ("assistant",)),
        "assistant": Role("<s>", "</s>", True, ("user",)),
    },
    first_roles=("system", "user"),
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
)


class Segment(NamedTuple):
    text: str
    in_loss: bool
    in_order: bool


class Writer:
    """Writes and reads single turns; :meth:`begin` starts a conversation."""

    def __init__(self, template: Template):
        self.template = template
        marks = [*(m for r in template.roles.values() for m in (r.opening, r.closing)), *template.other]
        first = {m[:1] for m in marks}
        if "" in first or len(set(marks)) < len(marks) or any("\\" in m or first & set(m[1:]) for m in marks):
            raise ValueError("marks must differ, hold no backslash, and begin with characters found nowhere else in a mark")
        if any(a != b and a.startswith(b) for a in marks for b in marks):
            raise ValueError("no mark may begin with another mark")
        rest = {c: "|".join(re.escape(m[1:]) for m in marks if m[0] == c) for c in sorted(first)}
        either = "|".join(rf"{re.escape(c)}(?=\\*(?:{r}))" for c, r in rest.items())
        self.shown, self.hidden = re.compile(either), re.compile(rf"({either})\\")
        self.openings = {r.opening: (name, r.closing) for name, r in template.roles.items()}
        self.begin()

    def begin(self) -> None:
        self.allowed = self.template.first_roles

    def hide(self, text: str) -> str:
        return self.shown.sub(r"\g<0>\\", text)

    def show(self, text: str) -> str:
        return self.hidden.sub(r"\1", text)

    def write(self, name: str | None, text: str | None) -> tuple[Segment, Segment, Segment]:
        """The opening, text and closing segments of the next turn."""
        role, in_order = self.template.roles.get(name), name in self.allowed
        if role:
            self.allowed = role.next_roles
            opening, closing, in_loss = role.opening, role.closing, role.in_loss
        else:
            before, after, closing = self.template.other
            opening, in_loss = before + self.hide(name or "") + after, False
        return Segment(opening, False, in_order), Segment(self.hide(text or ""), in_loss, in_order), Segment(closing, False, in_order)

    def read(self, opening: str, text: str, closing: str) -> tuple[str, str]:
        """The role and text of a turn from the texts of its three segments."""
        before, after, end = self.template.other
        if opening in self.openings:
            name, end = self.openings[opening]
        elif opening.startswith(before) and opening.endswith(after):
            name = self.show(opening[len(before) : -len(after)])
        else:
            raise ValueError(f"a turn begins with {opening[:40]!r}")
        if closing != end:
            raise ValueError(f"a turn of {name!r} ends with {closing[:40]!r}")
        return name, self.show(text)


def format_conversations(conversations: DataFrame, template: Template = INSTRUCTION_CHAT) -> DataFrame:
    """The segments of every conversation (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``position`` (of the segment, from 0), ``text``, ``in_loss`` and
    ``in_order``. A conversation's rows stand together and in order within one partition.
    """
    Writer(template)  # fails early on an ambiguous template

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, last, position = Writer(template), object(), 0
        for batch in batches:
            for rows, _, _ in row_slices(batch):
                ids, out = [], []
                for conv_id, name, text in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                    if conv_id != last:
                        writer.begin()
                        last, position = conv_id, 0
                    for segment in writer.write(name, text):
                        ids.append((conv_id, position))
                        out.append(segment)
                        position += 1
                columns = [*zip(*ids), *zip(*out)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [rows.schema.field("conv_id").type, pa.int64(), pa.string(), pa.bool_(), pa.bool_()])], names=names)

    names = ["conv_id", "position", "text", "in_loss", "in_order"]
    kind = conversations.schema["conv_id"].dataType.simpleString()
    turns = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.mapInArrow(segments, f"conv_id {kind}, position long, text string, in_loss boolean, in_order boolean")


class Digest:
    """What is known of a conversation after some of its turns were read back."""

    def __init__(self):
        self.turns = self.loss_chars = self.chars = 0
        self.all_text, self.loss_text, self.in_order = hashlib.sha256(), hashlib.sha256(), True

    def add(self, name: str, text: str, segments: list[Segment]) -> None:
        self.turns += 1
        self.chars += sum(len(s.text) for s in segments)
        self.in_order &= all(s.in_order for s in segments)
        self.all_text.update(f"{name}\n{text}\n".encode())
        if segments[1].in_loss:
            self.loss_chars += len(text)
            self.loss_text.update(text.encode())

    def row(self) -> tuple:
        return self.turns, self.all_text.hexdigest(), self.loss_chars, self.loss_text.hexdigest(), self.chars, self.in_order


def conversation_digests(segments: DataFrame, template: Template = INSTRUCTION_CHAT) -> DataFrame:
    """Read formatted conversations back, and describe each in one row.

    ``segments`` are those of :func:`format_conversations`, in the order it gives. Returns
    ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text and line break of every
    turn), ``loss_chars`` and ``loss_sha256`` (of the text that counts for the loss),
    ``formatted_chars`` and ``in_order``, whether all turns followed the template's order.
    """

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, last, digest, held = Writer(template), None, None, []
        kind = None

        def done(rows: list[tuple]) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            out, kind = [], batch.schema.field("conv_id").type
            for conv_id, *segment in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "in_loss", "in_order"))):
                if digest is None or conv_id != last:
                    if digest:
                        out.append((last, *digest.row()))
                    last, digest = conv_id, Digest()
                held.append(Segment(*segment))
                if len(held) == 3:
                    digest.add(*reader.read(*(s.text for s in held)), held)
                    held = []
            if out:
                yield done(out)
        if digest:
            yield done([(last, *digest.row())])

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    kind = segments.schema["conv_id"].dataType.simpleString()
    return segments.mapInArrow(
        digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    )


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations as instruction chats and describe what was written."""
    return conversation_digests(format_conversations(conversations))
