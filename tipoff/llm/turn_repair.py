"""Repair of conversations whose turns are out of structure.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Turns are kept, given the other role, deleted or inserted at the least
total cost.  The search is a Viterbi pass with four states over the turns in order.  Its
backpointers form a tree; as soon as all paths that can still win share an ancestor, the
edits up to it are final and leave memory, so a long conversation is never held whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters that count as blank: space, tab, line breaks, vertical tab and form feed.
BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: What a path has written last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: State after a kept turn with that initial, by state before it.
ACCEPTS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: State after an inserted turn or a turn with a new role; the roles alternate.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Insertions that complete a conversation that ends in a state.
MISSING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: The most it can cost a path in the first state to continue like one in the second; a path
#: that costs more than another one plus this can't win, nor tie.
BRIDGE = {(SYSTEM, NOTHING): 4, (USER, NOTHING): 5, (ASSISTANT, NOTHING): 3,
          (NOTHING, SYSTEM): 0, (USER, SYSTEM): 2, (ASSISTANT, SYSTEM): 0,
          (NOTHING, USER): 2, (SYSTEM, USER): 2, (ASSISTANT, USER): 2,
          (NOTHING, ASSISTANT): 0, (SYSTEM, ASSISTANT): 4, (USER, ASSISTANT): 2}
EDIT = "conv_id long, step long, edit string, role string, old_role string, text string, turn long, fault string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
BATCH_BYTES = 4 << 20


class Node:
    """One edit of a path: the turn it takes (none for an insertion) and the role that it writes."""

    __slots__ = ("parent", "edit", "role", "turn", "branches")

    def __init__(self, parent: Node | None, edit: str, role: str | None, turn: tuple | None):
        self.parent, self.edit, self.role, self.turn = parent, edit, role, turn
        self.branches: set[Node] = set()
        if parent:
            parent.branches.add(self)


class Repairer:
    """Cheapest edits of one conversation; among equally cheap ones, those whose initials sort first."""

    def __init__(self):
        self._root = Node(None, "", None, None)
        #: By state: cost, place of the path's initials among those of all paths, last edit.
        self._paths: dict[int, tuple[int, int, Node]] = {NOTHING: (0, 0, self._root)}

    def add(self, role: str, text: str, turn: int | None, fault: str | None) -> Iterator[Node]:
        """Take the next turn; gives the edits that have become final.

        All paths have used up the same turns and end in one of them, so none's initials begin
        another one's.  Their order then follows from the order before and the new initials.
        """
        offers: dict[int, tuple] = {}

        def offer(state: int, cost: int, place: int, edits: str, before: int, role: str | None) -> None:
            if state not in offers or (cost, place, edits) < offers[state][:3]:
                offers[state] = cost, place, edits, before, role

        due = TRUNCATED if fault == "truncated" else 0
        for before, (cost, place, _) in self._paths.items():
            offer(before, cost + DELETE, place, "D", before, None)
            if fault in ("blank", "duplicate"):
                continue
            for inserted, at in enumerate((before, NEXT[before])):
                so_far, lead = cost + due + INSERT * inserted, "I" * inserted
                kept = ACCEPTS[at].get(role[:1])
                if kept is not None:
                    offer(kept, so_far, place, lead + "K", before, role)
                offer(NEXT[at], so_far + REROLE, place, lead + "R", before, ROLE[NEXT[at]])
        offers = {state: found for state, found in offers.items()
                  if not any(other[0] + BRIDGE[rival, state] < found[0] for rival, other in offers.items() if rival != state)}
        order = {found: place for place, found in enumerate(sorted({o[1:3] for o in offers.values()}))}
        row, paths = (role, text, turn, fault), {}
        for state, (cost, place, edits, before, new_role) in offers.items():
            node = self._paths[before][2]
            if len(edits) > 1:
                node = Node(node, "I", ROLE[NEXT[before]], None)
            paths[state] = cost, order[place, edits], Node(node, edits[-1], new_role, row)
        for _, _, last in self._paths.values():
            self._drop(last)
        self._paths = paths
        return self._final()

    def close(self) -> Iterator[Node]:
        """The remaining edits of the cheapest path."""
        state, (_, _, node) = min(self._paths.items(), key=lambda path: (path[1][0] + INSERT * MISSING[path[0]], path[1][1]))
        for _ in range(MISSING[state]):
            state = NEXT[state]
            node = Node(node, "I", ROLE[state], None)
        rest = []
        while node is not self._root:
            rest.append(node)
            node = node.parent
        return reversed(rest)

    def _drop(self, node: Node) -> None:
        """Forget an edit that no path goes on from, and those before it that only it followed."""
        while not node.branches and node.parent:
            node.parent.branches.discard(node)
            node = node.parent

    def _final(self) -> Iterator[Node]:
        while len(self._root.branches) == 1:
            self._root = next(iter(self._root.branches))
            self._root.parent = None
            yield self._root


def with_faults(conversations: DataFrame) -> DataFrame:
    """Turns with their first ``fault``: blank, duplicate (of an earlier turn), truncated, or null."""
    def held(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit("")).alias(column)

    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), held("role"), held("text"))
    said = F.rtrim(F.col("text"), F.lit(BLANKS))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    return (turns.withColumn("copy", copy)
            .withColumn("fault", F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")))


def repair(conversations: DataFrame) -> DataFrame:
    """Edits that bring every conversation into structure, one row each.

    ``step`` counts the edits of a conversation; ``edit`` is K (keep), R (new role), D (delete)
    or I (insert an empty turn).  ``role`` is the role in the repaired conversation (null if
    deleted), ``old_role``, ``text``, ``turn`` and ``fault`` come from the turn taken.  The rows
    that aren't deleted, by ``step``, are the repaired conversation.

    Only a role's initial counts (s, u or a).  Turns go by ``turn`` (nulls first), then role and
    text.  Null roles and texts count as empty, rows with a null ``conv_id`` form one
    conversation.  Blank turns and repetitions of a turn are always deleted.  A conversation is
    read as a sorted stream and keeps only undecided edits in memory; columns other than
    ``conv_id``, ``turn``, ``role`` and ``text`` are left out.
    """
    def edits(batches):
        repairer, conv_id, step, rows, held = None, None, 0, [], 0
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("conv_id", "role", "text", "turn", "fault")]
            for own, role, text, turn, fault in zip(*columns):
                if repairer is None or own != conv_id:
                    rest = repairer.close() if repairer else ()
                    rows += [as_row(conv_id, number, node) for number, node in enumerate(rest, step)]
                    repairer, conv_id, step = Repairer(), own, 0
                for node in repairer.add(role, text, turn, fault):
                    rows.append(as_row(conv_id, step, node))
                    step += 1
                held += len(text)
                if held > BATCH_BYTES and rows:
                    yield as_batch(rows)
                    rows, held = [], 0
        if repairer:
            rows += [as_row(conv_id, number, node) for number, node in enumerate(repairer.close(), step)]
        if rows:
            yield as_batch(rows)

    return (with_faults(conversations).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text", "copy").mapInArrow(edits, EDIT))


def as_row(conv_id: int | None, step: int, node: Node) -> tuple:
    old_role, text, turn, fault = node.turn or (None, "", None, None)
    return conv_id, step, node.edit, node.role, old_role, text, turn, fault


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                      [field.split()[0] for field in EDIT.split(", ")])


class Report:
    """Running summary of one conversation's edits."""

    def __init__(self, conv_id: int | None):
        self._conv_id, self._faults, self._illegal, self._cost = conv_id, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self._initial = self._first = self._last = None
        self._numbers, self._audit, self._digest, self._started = 0, [], hashlib.sha256(), False

    def add(self, edit: str, role: str | None, old_role: str | None, text: str, turn: int | None, fault: str | None) -> None:
        self._audit.append(edit)
        self._cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (fault == "truncated" and edit != "D")
        if edit != "D":
            self._digest.update(f"{chr(10) if self._started else ''}{role}:{text}".encode())
            self._started = True
        if edit == "I":
            return
        if fault:
            self._faults[fault] += 1
        if self._initial is not None and self._initial + old_role[:1] not in ("su", "ua", "au"):
            self._illegal += 1
        self._initial = old_role[:1]
        if turn is not None and turn != self._last:
            self._first = turn if self._first is None else self._first
            self._last, self._numbers = turn, self._numbers + 1

    def row(self) -> dict:
        gaps = self._last - self._first + 1 - self._numbers if self._numbers else 0
        return {"conv_id": self._conv_id, "gaps": gaps, **self._faults, "illegal": self._illegal, "cost": self._cost,
                "audit": "".join(self._audit), "repaired_sha256": self._digest.hexdigest()}


def report(edits: DataFrame) -> DataFrame:
    """One row per repaired conversation, from the rows of ``repair``.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours
    whose roles don't follow each other, both before the repair.  ``audit`` holds the initials
    of all edits; ``repaired_sha256`` digests the lines ``role:text`` of what is left.
    """
    def summaries(batches):
        own, conv_id = None, None
        for batch in batches:
            rows = []
            for number, *edit in zip(*(batch.column(name).to_pylist() for name in
                                       ("conv_id", "edit", "role", "old_role", "text", "turn", "fault"))):
                if own is None or number != conv_id:
                    rows += [own.row()] if own else []
                    own, conv_id = Report(number), number
                own.add(*edit)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
        if own:
            yield pa.RecordBatch.from_pylist([own.row()], schema)

    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                        for name, kind in (field.split() for field in REPORT.split(", "))])
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(summaries, REPORT)
