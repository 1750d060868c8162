"""Repair of conversations whose turns are damaged or out of order, at the least cost.

A sound conversation has turns of user and assistant in turn, after at most one of the
system. Turns may be kept, given another role or deleted, and empty ones inserted.

Conversations come to tasks whole and sorted by turn, last turn first, and stream through
them row by row: the state is the cost to go on from each place in the pattern of roles.
Which edit is best from there is noted in two bytes a turn, on disk for very long
conversations. At a conversation's first turn the notes, read backwards, give the cheapest
edits. A second stream, first turn first, applies them to the texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlane.session import materialize

SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
# Edits by their letters; where costs are equal, the one that comes first is made.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
# Places in the pattern: at the start, after the system, a user and an assistant. Of each: the
# place after the role that is to come, where kept roles lead, and the cost to end there.
AFTER_USER, AFTER_ASSISTANT = 2, 3
COMING = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
KEPT = ({"s": 1, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER})
AT_END = (0, 2 * COST[INSERT], COST[INSERT], 0)
# Notes that are held in memory for a conversation.
HELD = 1 << 20


@lru_cache(maxsize=65536)
def _step(later: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int, int]:
    """Costs from each place on before a turn, given those after it; the least of them is taken
    off and returned. Also the note: for each place, the edit and (a bit) if a system is kept."""
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    ways = []
    for place, cost in enumerate(later):
        way = {DELETE: cost + COST[DELETE]}
        if fault in (SOUND, TRUNCATED):
            way[REROLE] = later[COMING[place]] + COST[REROLE] + extra
            if initial in KEPT[place]:
                way[KEEP] = later[KEPT[place][initial]] + extra
        ways.append(way)
    for place in (AFTER_USER, AFTER_ASSISTANT, 0, 1):
        ways[place][INSERT] = min(ways[COMING[place]].values()) + COST[INSERT]
    costs, note = [min(way.values()) for way in ways], 0
    for place, way in enumerate(ways):
        edit = min(e for e in way if way[e] == costs[place])
        note |= ("DIKR".index(edit) + (4 if edit == KEEP and initial == "s" else 0)) << 3 * place
    least = min(costs)
    return tuple(c - least for c in costs), least, note


class _Notes:
    """Notes of a conversation, written from its last turn to its first and read backwards."""

    def __init__(self):
        self.held, self.file, self.blocks = array("H"), None, 0

    def add(self, note: int) -> None:
        self.held.append(note)
        if len(self.held) == HELD:
            self.file = self.file or TemporaryFile()
            self.held.tofile(self.file)
            self.held, self.blocks = array("H"), self.blocks + 1

    def backwards(self) -> Iterator[int]:
        yield from reversed(self.held)
        for block in reversed(range(self.blocks)):
            self.file.seek(block * HELD * self.held.itemsize)
            notes = array("H")
            notes.fromfile(self.file, HELD)
            yield from reversed(notes)


def _edits(notes: Iterator[int]) -> str:
    place, out = 0, bytearray()
    for note in notes:
        while (edit := "DIKR"[(code := note >> 3 * place & 7) & 3]) == INSERT:
            out += b"I"
            place = COMING[place]
        out += edit.encode()
        if edit != DELETE:
            place = 1 if code & 4 else COMING[place]
    return out.decode() + "I" * (AT_END[place] // COST[INSERT])


class _Conversation:
    def __init__(self, conv_id: int):
        self.conv_id, self.costs, self.cost, self.notes = conv_id, AT_END, 0, _Notes()
        self.faults, self.illegal, self.next = [0, 0, 0, 0], 0, None
        self.last = self.turn = None
        self.turns = 0

    def add(self, turn: int, numbered: bool, initial: str, fault: int) -> None:
        self.costs, least, note = _step(self.costs, initial, fault)
        self.cost += least
        self.notes.add(note)
        self.faults[fault] += 1
        self.illegal += self.next is not None and initial + self.next not in ("su", "ua", "au")
        self.next = initial
        if numbered and turn != self.turn:
            self.last = turn if self.last is None else self.last
            self.turn, self.turns = turn, self.turns + 1

    def result(self) -> tuple:
        gaps = self.last - self.turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED],
                self.illegal, self.cost + self.costs[0], _edits(self.notes.backwards()))


REPAIRS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
           "cost long, audit string")


def _repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Faults and cheapest edits of conversations, whose turns come one after another."""
    names = [c.split()[0] for c in REPAIRS.split(", ")]
    current = None
    for frame in frames:
        done = []
        for conv_id, *turn in zip(*(frame[c].tolist() for c in (
                "conv_id", "turn", "numbered", "initial", "fault"))):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.result())
                current = _Conversation(conv_id)
            current.add(*turn)
        yield pd.DataFrame(done, columns=names)
    if current is not None:
        yield pd.DataFrame([current.result()], columns=names)


class _Editor:
    """Applies the edits of one conversation to its turns, which come in order."""

    def __init__(self, conv_id: int, edits: str):
        self.conv_id, self.edits, self.at, self.place, self.turns = conv_id, edits, 0, 0, 0

    def _write(self, role: str, text: str, out: list) -> None:
        self.turns += 1
        out.append((self.conv_id, self.turns, role, text))

    def _coming(self) -> str:
        self.place = COMING[self.place]
        return "user" if self.place == AFTER_USER else "assistant"

    def insert(self, out: list) -> None:
        while self.edits[self.at : self.at + 1] == INSERT:
            self._write(self._coming(), "", out)
            self.at += 1

    def turn(self, role: str, text: str, out: list) -> None:
        self.insert(out)
        edit, self.at = self.edits[self.at], self.at + 1
        if edit == REROLE:
            self._write(self._coming(), text, out)
        elif edit == KEEP:
            self.place = KEPT[self.place][role[0]]
            self._write(role, text, out)


def _apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repaired turns; a row with the edits comes before the turns of each conversation."""
    editor = _Editor(0, "")
    for frame in frames:
        out = []
        for conv_id, edits, role, text in zip(*(frame[c].tolist() for c in ("conv_id", "audit", "role", "text"))):
            if edits is None:
                editor.turn(role, text, out)
            else:
                editor.insert(out)
                editor = _Editor(conv_id, edits)
        yield pd.DataFrame(out, columns=["conv_id", "turn", "role", "text"])
    out = []
    editor.insert(out)
    yield pd.DataFrame(out, columns=["conv_id", "turn", "role", "text"])


def _hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the lines ``role:text`` of each conversation, whose turns follow one another."""
    conv_id, digest = None, None
    for frame in frames:
        done = []
        for conv, turn, role, text in zip(*(frame[c].tolist() for c in ("conv_id", "turn", "role", "text"))):
            if turn == 1:
                if digest:
                    done.append((conv_id, digest.hexdigest()))
                conv_id, digest = conv, sha256()
            digest.update(f"{'' if turn == 1 else chr(10)}{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["repaired", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(conv_id, digest.hexdigest())], columns=["repaired", "repaired_sha256"])


def _turns(turns: DataFrame) -> DataFrame:
    """Rows that are turns, with texts for nulls, and hashes that order turns of equal number."""
    known = turns.where("conv_id is not null and (role is not null or text is not null)").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    return known.withColumns({"a": F.xxhash64("role", "text"), "b": F.xxhash64(F.lit(1), "text", "role")})


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """Faults of each conversation in ``turns`` (conv_id, turn, role, text), and its cheapest repair.

    Returns conv_id; gaps (numbers missing between its first and last turn); how many turns are
    blank, a duplicate of an earlier one or else truncated (without a mark at their end); how
    many neighbours have roles that don't follow one another (illegal); the cost of its repair
    and the edits as letters in order (audit): K keeps a turn, R gives it the role that is to
    come, D deletes it, I inserts an empty one. Of equally cheap repairs the first by letters is
    taken. Blank and duplicate turns are deleted; truncated ones cost extra if they stay.

    Turns are in the order of their numbers, nulls first, then by a hash. A null role or text
    counts as empty; a row with neither is no turn, and a conversation of such rows alone is
    left out, as are rows without a conv_id. Other columns are ignored.
    """
    bare = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    copies = Window.partitionBy("conv_id", "a", "b").orderBy("turn")
    fault = (F.when(F.col("blank"), BLANK).when(F.row_number().over(copies) > 1, DUPLICATE)
             .when(F.col("cut"), TRUNCATED).otherwise(SOUND))
    marked = _turns(turns).select(
        "conv_id", "turn", "a", "b", F.substring("role", 1, 1).alias("initial"), (bare == "").alias("blank"),
        (~F.right(bare, F.lit(1)).isin(*".!?")).alias("cut")).withColumn("fault", fault)
    return marked.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc_nulls_last("turn"), F.desc("a"), F.desc("b"), F.desc("fault")).select(
        "conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("numbered"),
        "initial", "fault").mapInPandas(_repair, REPAIRS)


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The ``turns`` of each conversation after its ``edits`` (see ``cheapest_edits``), numbered
    from 1. The turns of a conversation stand together and in order."""
    columns = ["conv_id", "turn", "role", "text", "a", "b"]
    rows = _turns(turns).select(*columns, F.lit(None).cast("string").alias("audit")).unionByName(
        edits.select("conv_id", "audit"), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "a", "b").select(
        "conv_id", "audit", "role", "text").mapInPandas(_apply, "conv_id long, turn long, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``cheapest_edits`` for every conv_id of ``turns``, those without turns included, with the
    SHA-256 of the repaired turns (lines ``role:text``) as repaired_sha256."""
    edits = materialize(cheapest_edits(turns), "edits")
    repaired = apply_edits(turns, edits).mapInPandas(_hashed, "repaired long, repaired_sha256 string")
    every = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    joined = every.join(edits, "conv_id", "left").join(repaired, F.col("conv_id") == F.col("repaired"), "left")
    return joined.drop("repaired").fillna(0).fillna({"audit": "", "repaired_sha256": sha256(b"").hexdigest()})
