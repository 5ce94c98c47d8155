"""Repair of conversations whose turns break the order of speakers.

A conversation is an opening by the system or none, then questions and answers in turn. A parser
for this grammar reads the turns and tries every edit: keep a turn, delete it, give it another
role, or insert an empty one. Its stacks share what they have in common. After an answer a pair is
closed, so a stack's top alone decides how it goes on; of stacks with equal tops only the cheapest
stays, and at equal cost the one whose edits come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"
_DELETE, _INSERT, _REROLE, _UNFINISHED = 4, 3, 3, 3

# Tops of the stack, and the roles (by their first letters) that may follow each.
_START, _OPENED, _ASKED, _ANSWERED = range(4)
_NEXT = {
    _START: {"s": _OPENED, "u": _ASKED},
    _OPENED: {"u": _ASKED},
    _ASKED: {"a": _ANSWERED},
    _ANSWERED: {"u": _ASKED},
}
_ROLES = {"u": "user", "a": "assistant"}
_CLOSING = {_START: "", _OPENED: "II", _ASKED: "I", _ANSWERED: ""}
# No stack can catch up on one that is cheaper by more than this: the other could delete an
# opening and insert a turn, or insert two, to go on in the same way.
_LEAD = 7


class _Move(NamedTuple):
    """Edits for one turn, from one top to another."""

    edits: str
    source: int
    target: int


def _spoken(top: int) -> str:
    """The role that an inserted turn or one with a new role has after this top."""
    return "a" if top == _ASKED else "u"


def _moves(code: str) -> list[tuple[_Move, int]]:
    """All moves for a turn and their costs.

    A turn is coded by the first letter of its role (x: another one), as a capital if its text is
    not finished, or by a hyphen if it has to go. A turn is inserted right before one that stays.
    """
    out = []
    for top in _NEXT:
        out.append((_Move("D", top, top), _DELETE))
        if code == "-":
            continue
        extra = _UNFINISHED if code.isupper() else 0
        follow = _NEXT[top][_spoken(top)]
        for inserted, state in (("", top), ("I", follow)):
            cost = extra + _INSERT * len(inserted)
            if (target := _NEXT[state].get(code.lower())) is not None:
                out.append((_Move(inserted + "K", top, target), cost))
            out.append((_Move(inserted + "R", top, _NEXT[state][_spoken(state)]), cost + _REROLE))
    return out


_BY_CODE = {code: _moves(code) for code in "suaxSUAX-"}
_ALL = sorted({move for moves in _BY_CODE.values() for move, _ in moves})
_BY_CODE = {
    code: [[(move.target, cost, move.edits, _ALL.index(move)) for move, cost in moves if move.source == top] for top in _NEXT]
    for code, moves in _BY_CODE.items()
}


def cheapest_edits(codes: str) -> tuple[bytes, str]:
    """The move for each turn, as places in ``_ALL``, and the edits after the last turn.

    Stacks are compared by cost, then by their edits. As every stack has edited the same turns and
    ends with an edit of the last one, no stack's edits begin another's. Their order thus never
    changes later, and a number for it replaces the edits themselves.
    """
    tops: dict[int, tuple[int, int]] = {_START: (0, 0)}  # top: cost, place in the order of edits
    links = [bytearray(len(codes)) for _ in _NEXT]
    for i, code in enumerate(codes):
        moves, found = _BY_CODE[code], {}
        for top, (cost, order) in tops.items():
            for target, more, edits, number in moves[top]:
                new = (cost + more, order, edits, number)
                if target not in found or new < found[target]:
                    found[target] = new
        limit = min(found.values())[0] + _LEAD
        tops = {}
        for place, (order, edits, number, target, cost) in enumerate(
            sorted((order, edits, number, target, cost) for target, (cost, order, edits, number) in found.items())
        ):
            if cost <= limit:
                tops[target] = (cost, place)
                links[target][i] = number
    _, _, top = min((cost + _INSERT * len(_CLOSING[top]), order, top) for top, (cost, order) in tops.items())
    closing, out = _CLOSING[top], bytearray(len(codes))
    for i in range(len(codes) - 1, -1, -1):
        out[i] = links[top][i]
        top = _ALL[out[i]].source
    return bytes(out), closing


_short_edits = lru_cache(maxsize=10_000)(cheapest_edits)

_EDITS = "turn long, given_role string, role string, text string, fault string, edit string"


def repair(conversations: DataFrame) -> DataFrame:
    """One row per edit that makes the conversations follow the grammar at the lowest cost.

    Takes conv_id, turn, role and text; other columns are ignored. Returns conv_id, turn,
    given_role, role, text, fault and edit, with a conversation's rows together and in order:

    - edit K keeps a turn, R gives it the ``role`` user or assistant (3), D deletes it (4), and I
      inserts an empty turn (3), which has no ``turn`` and no ``given_role``
    - fault is the first that a turn has: ``blank``, ``duplicate`` (role and text were there
      before) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end). The first two have to go;
      a truncated turn that stays costs 3.

    Turns are taken in ascending order, NULL first, those with equal numbers by role and text. A
    NULL role or text counts as one space. An empty table stays empty.

    One task reads a conversation, however long, but holds only a few bytes per turn: all turns
    come twice, first in outline and then with their texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    end = F.substring(F.rtrim(text, F.lit(_SPACE)), -1, 1)
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), end.alias("end")
    ).withColumn("key", F.xxhash64("role", "text"))
    seen = Window.partitionBy("conv_id", "key", "role", "text").orderBy("turn")
    first = F.substring("role", 1, 1)
    first = F.when(first.isin("s", "u", "a"), first).otherwise("x")
    fault = (
        F.when(F.col("end") == "", "blank")
        .when(F.col("repeat") > 1, "duplicate")
        .when(~F.col("end").isin(".", "!", "?"), "truncated")
    )
    code = F.when(F.col("fault") == "truncated", F.upper(first)).when(F.col("fault").isNull(), first).otherwise("-")
    ordered = (
        turns.repartition("conv_id")
        .withColumn("repeat", F.row_number().over(seen))
        .withColumn("fault", fault)
        .withColumn("code", code)
        .withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True))))
        .sortWithinPartitions("conv_id", "whole", "turn", "role", "text", "repeat")
        .select("conv_id", "whole", "code", "turn", F.when(F.col("whole"), F.col("role")), F.when(F.col("whole"), F.col("text")), "fault")
    )
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_edited, f"conv_id {kind}, {_EDITS}")


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    outline: list[str] = []
    moves, closing, top, at = b"", "", _START, 0
    for batch in batches:
        rows: list[tuple] = []
        for name, whole, code, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not whole:
                outline.append(code)
                continue
            if outline:
                codes, outline = "".join(outline), []
                moves, closing = (_short_edits if len(codes) <= 64 else cheapest_edits)(codes)
                top, at = _START, 0
            edits, at = _ALL[moves[at]].edits, at + 1
            for edit in edits + (closing if at == len(moves) else ""):
                if edit == "D":
                    rows.append((name, turn, role, role, text, fault, edit))
                    continue
                letter = role[0] if edit == "K" else _spoken(top)
                top = _NEXT[top][letter]
                if edit == "K":
                    rows.append((name, turn, role, role, text, fault, edit))
                elif edit == "R":
                    rows.append((name, turn, role, _ROLES[letter], text, fault, edit))
                else:
                    rows.append((name, None, None, _ROLES[letter], "", None, edit))
        yield _batch(rows, batch.schema.field(0).type, _EDITS)


def _batch(rows: list[tuple], key: pa.DataType, schema: str) -> pa.RecordBatch:
    """Rows of a conv_id of type ``key`` and the columns of ``schema``, all long or string."""
    names, kinds = zip(*(column.split() for column in schema.split(", ")), strict=True)
    types = [key, *(pa.int64() if kind == "long" else pa.string() for kind in kinds)]
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", *names]
    )


_SUMMARY = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class _Summary:
    """What is known of one conversation after some of its edits."""

    def __init__(self, name: object):
        self.name = name
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = None
        self.turns = self.illegal = self.cost = 0
        self.before: str | None = None
        self.audit: list[str] = []
        self.text, self.joint = hashlib.sha256(), b""

    def add(self, turn: int | None, given: str | None, role: str, text: str, fault: str | None, edit: str) -> None:
        self.audit.append(edit)
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            if self.before is not None:
                self.illegal += self.before + given[:1] not in ("su", "ua", "au")
            self.before = given[:1]
        self.cost += {"K": 0, "R": _REROLE, "D": _DELETE, "I": _INSERT}[edit]
        if edit != "D":
            self.cost += _UNFINISHED if fault == "truncated" else 0
            self.text.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (
            self.name, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()
        )


def summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation, from the result of ``repair`` as it came.

    - gaps: turns missing between the first and the last
    - blank, duplicate, truncated: turns by fault; illegal: neighbours that may not follow each other
    - cost and audit: the cost of the edits, and their letters in order
    - repaired_sha256: checksum of the repaired turns as ``role:text``, one per line
    """

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, key = None, None
        for batch in batches:
            key, rows = batch.schema.field(0).type, []
            for name, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or name != now.name:
                    if now is not None:
                        rows.append(now.row())
                    now = _Summary(name)
                now.add(*edit)
            yield _batch(rows, key, _SUMMARY)
        if now is not None:
            yield _batch([now.row()], key, _SUMMARY)

    kind = edits.schema["conv_id"].dataType.simpleString()
    return edits.mapInArrow(summarize, f"conv_id {kind}, {_SUMMARY}")
