"""Repair of damaged conversations by the cheapest edits.

Turns get lost, repeated, emptied, cut short or given to the wrong speaker. A
whole conversation is empty or an optional system turn followed by one or more
pairs of a user's and an assistant's turn. Edits that lead there have a cost, and
an audit names the cheapest ones in order, one letter each:

* ``K`` keeps a turn;
* ``R`` gives it to the user or assistant (3);
* ``D`` deletes it (4); blank and repeated turns have to go;
* ``I`` inserts an empty turn of the user or assistant (3).

A turn that stays although its text is cut short adds 3. Of equally cheap audits,
the first in ASCII order is taken.

Audits are found in one pass over a conversation. There is one best audit for each
place in the pattern, and each extends an earlier one by a letter: they are linked
nodes that share their beginnings, so that a step costs the same however long the
conversation is. Only flags pass through this search, not the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: White space that doesn't count as text.
BLANKS = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3

#: Places in the pattern, and for each the speaker that is next, with the place
#: after that. A system turn fits only at the start.
START, OPENED, ASKED, ANSWERED = range(4)
NEXT = {START: ("user", ASKED), OPENED: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}
WHOLE = (START, ANSWERED)
LEGAL_PAIRS = {"su", "ua", "au"}

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Audit:
    """An audit as a linked node: its last letter and the audit before it.

    ``up[k]`` is the audit ``2 ** k`` letters shorter and ``hash`` a rolling hash
    of all letters, so that two audits are compared in a logarithmic number of
    steps.
    """

    __slots__ = ("letter", "size", "hash", "up")

    def __init__(self, letter: str = "", before: Audit | None = None):
        self.letter, self.size, self.hash, self.up = letter, 0, 0, []
        if before is not None:
            self.size, self.hash = before.size + 1, (before.hash * _BASE + ord(letter)) % _PRIME
            while before is not None:
                self.up.append(before)
                k = len(self.up) - 1
                before = before.up[k] if k < len(before.up) else None

    def __str__(self) -> str:
        letters, node = [], self
        while node.up:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))

    def first(self, size: int) -> Audit:
        """The audit of its first ``size`` letters."""
        node, extra = self, self.size - size
        while extra:
            k = extra.bit_length() - 1
            node, extra = node.up[k], extra - (1 << k)
        return node

    def equals(self, other: Audit) -> bool:
        """Whether two audits of one size have the same letters. Equal hashes are
        verified letter by letter, up to where both share their nodes."""
        if self is other or self.hash != other.hash:
            return self is other
        a, b = self, other
        while a is not b and a.letter == b.letter:
            a, b = a.up[0], b.up[0]
        return a is b

    def __lt__(self, other: Audit) -> bool:
        """ASCII order; the longest common beginning is found by halving steps."""
        size = min(self.size, other.size)
        a, b = self.first(size), other.first(size)
        if a.equals(b):
            return self.size < other.size
        for k in reversed(range(len(a.up))):
            if k < len(a.up) and not a.up[k].equals(b.up[k]):
                a, b = a.up[k], b.up[k]
        return a.letter < b.letter


class Search:
    """The cheapest audits of the turns added so far."""

    def __init__(self) -> None:
        self.best: list[tuple[int, Audit] | None] = [(0, Audit()), None, None, None]
        self._insert()

    @staticmethod
    def _offer(best: list, place: int, cost: int, before: Audit, letter: str) -> None:
        known = best[place]
        if known is None or cost <= known[0]:
            audit = Audit(letter, before)
            if known is None or cost < known[0] or audit < known[1]:
                best[place] = (cost, audit)

    def _insert(self) -> None:
        for place in (START, OPENED, ANSWERED, ASKED):  # a later insertion never helps an earlier place
            if known := self.best[place]:
                self._offer(self.best, NEXT[place][1], known[0] + COSTS["I"], known[1], "I")

    def add(self, initial: str, fault: int) -> None:
        """One more turn: the first letter of its role, and its fault or 0."""
        best: list[tuple[int, Audit] | None] = [None] * 4
        for place, known in enumerate(self.best):
            if known is None:
                continue
            cost, audit = known
            self._offer(best, place, cost + COSTS["D"], audit, "D")
            if fault in (BLANK, DUPLICATE):
                continue
            cost += TRUNCATED_COST if fault == TRUNCATED else 0
            role, after = NEXT[place]
            self._offer(best, after, cost + COSTS["R"], audit, "R")
            if initial == role[0]:
                self._offer(best, after, cost, audit, "K")
            elif initial == "s" and place == START:
                self._offer(best, OPENED, cost, audit, "K")
        self.best = best
        self._insert()

    def cheapest(self) -> tuple[int, str]:
        cost, audit = min(self.best[place] for place in WHOLE if self.best[place])
        return cost, str(audit)


class _Conversation:
    """What is known of a conversation after its turns so far."""

    def __init__(self, name) -> None:
        self.name, self.search, self.faults = name, Search(), [0] * 4
        self.turns, self.least, self.last, self.illegal, self.initial = 0, None, None, 0, None

    def add(self, turn, initial: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.least = turn if self.least is None else self.least
            self.turns, self.last = self.turns + 1, turn
        if self.initial is not None:
            self.illegal += self.initial + initial not in LEGAL_PAIRS
        self.initial = initial
        self.faults[fault] += 1
        self.search.add(initial, fault)

    def row(self) -> tuple:
        gaps = self.last - self.least + 1 - self.turns if self.turns else 0
        return (self.name, gaps, *self.faults[1:], self.illegal, *self.search.cheapest())


def _audited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    now, done = None, []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)

    for batch in batches:
        for name, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("id", "turn", "initial", "fault"))):
            if now is None or name != now.name:
                if now is not None:
                    done.append(now.row())
                now = _Conversation(name)
            now.add(turn, initial, fault)
        if done:
            yield packed()
            done.clear()
    if now is not None:
        done.append(now.row())
        yield packed()


def _turns(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, order: list[str]) -> DataFrame:
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return rows.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"),
        F.struct(F.col(turn_col).cast("long").alias("turn"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)]).alias("at"),
    )


def find_repairs(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", order: list[str] = ()
) -> DataFrame:
    """Per conversation: ``id, gaps, blank, duplicate, truncated, illegal, cost,
    audit``.

    Turns are taken by number, null ones first, and equal numbers by the columns
    ``order``. ``gaps`` counts the numbers missing between the first and the last.
    A turn has one fault at most: it is blank, repeats the role and text of an
    earlier turn, or its text doesn't end in one of ``.!?``. ``illegal`` counts
    neighbours whose roles can't follow each other. Null roles and texts count as
    empty, a null id as one conversation; no rows give no conversation, and other
    columns are ignored.

    Repeats are found by a shuffle of their own, so that a conversation's texts
    never meet in one task.
    """
    turns = _turns(rows, id_col, turn_col, role_col, text_col, list(order))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    same = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    flagged = turns.select("id", "turn", "at", F.left("role", F.lit(1)).alias("initial"), end.alias("end"), same.alias("same"))
    earlier = F.row_number().over(Window.partitionBy("id", "same").orderBy("at")) > 1
    fault = F.when(F.col("end") == "", BLANK).when(earlier, DUPLICATE).when(~F.col("end").isin(*".!?"), TRUNCATED).otherwise(0)
    flagged = flagged.select("id", "turn", "at", "initial", fault.alias("fault"))
    id_type = turns.schema["id"].dataType.simpleString()
    out = f"id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    schema = _arrow_schema(rows.sparkSession, out)
    by_turn = flagged.repartition("id").sortWithinPartitions("id", "at").select("id", "turn", "initial", "fault")
    return by_turn.mapInArrow(lambda batches: _audited(batches, schema), out)


def _arrow_schema(spark, ddl: str) -> pa.Schema:
    return spark.createDataFrame([], ddl).toArrow().schema


def repaired_turns(
    rows: DataFrame, repairs: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", order: list[str] = ()
) -> DataFrame:
    """The turns of the repaired conversations: ``id, place, role, text``, with
    ``place`` counted from 1.

    ``repairs`` comes from :func:`find_repairs` over the same rows and columns. An
    audit is sorted before its conversation's turns, which then pass by one after
    another. The result keeps that order: a conversation's turns stand together
    in one partition, by place.
    """
    turns = _turns(rows, id_col, turn_col, role_col, text_col, list(order)).select("id", "at", F.lit(None).cast("string").alias("audit"), "role", "text")
    nothing = F.lit(None).cast("string")
    audits = repairs.select("id", F.lit(None).cast(turns.schema["at"].dataType).alias("at"), "audit", nothing.alias("role"), nothing.alias("text"))
    both = turns.unionByName(audits).repartition("id").sortWithinPartitions("id", "at").drop("at")
    out = f"id {turns.schema['id'].dataType.simpleString()}, place long, role string, text string"
    schema = _arrow_schema(rows.sparkSession, out)
    return both.mapInArrow(lambda batches: _repaired(batches, schema), out)


def _repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    name, audit, at, where, place, out = None, "", 0, START, 0, []

    def put(role: str, text: str) -> None:
        nonlocal place
        place += 1
        out.append((name, place, role, text))

    def insert() -> None:
        nonlocal at, where
        while audit[at : at + 1] == "I":
            role, where = NEXT[where]
            put(role, "")
            at += 1

    for batch in batches:
        for new, letters, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "audit", "role", "text"))):
            if letters is not None:
                insert()
                name, audit, at, where, place = new, letters, 0, START, 0
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            if edit == "K" and role[0] == "s":
                where = OPENED
            else:
                speaker, where = NEXT[where]
                role = speaker if edit == "R" else role
            put(role, text)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 4, schema.types)], schema=schema)
        out.clear()
    insert()
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 4, schema.types)], schema=schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``id, sha256``: the hash of each conversation's ``role:text`` lines.

    ``turns`` must be what :func:`repaired_turns` returns, as its order is used:
    the lines are hashed as they pass by. Conversations without turns give no row.
    """
    out = f"id {turns.schema['id'].dataType.simpleString()}, sha256 string"
    schema = _arrow_schema(turns.sparkSession, out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            done = []
            for new, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "place", "role", "text"))):
                if place == 1:
                    if digest:
                        done.append({"id": name, "sha256": digest.hexdigest()})
                    name, digest = new, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"id": name, "sha256": digest.hexdigest()}], schema)

    return turns.mapInArrow(run, out)
