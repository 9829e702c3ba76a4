"""Conversation repair against a search through all edits, on made-up turns."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from tipoff.llm.turn_repair import Repairer, repair, report

SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(turns):
    """Every way to edit short conversations with at most two insertions before each turn: cost, initials, result."""
    def steps(role, fault):
        due = 1 if fault == "truncated" else 0
        yield 3, "D", None
        if fault not in ("blank", "duplicate"):
            yield due, "K", role
            yield 2 + due, "R", "user"
            yield 2 + due, "R", "assistant"

    inserts = [()] + [(a,) for a in ("user", "assistant")] + list(itertools.product(("user", "assistant"), repeat=2))
    partial = [(0, "", ())]
    for role, fault in turns:
        partial = [(cost + 2 * len(new) + more, audit + "I" * len(new) + edit, roles + new + ((kept,) if kept else ()))
                   for cost, audit, roles in partial for new in inserts for more, edit, kept in steps(role, fault)]
    final = [(cost + 2 * len(new), audit + "I" * len(new), roles + new) for cost, audit, roles in partial for new in inserts]
    return min(f for f in final if SOUND.fullmatch("".join(role[0] for role in f[2])))


def repaired(turns):
    repairer, nodes = Repairer(), []
    for number, (role, fault) in enumerate(turns):
        nodes += repairer.add(role, "x", number, fault)
    nodes += repairer.close()
    cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[n.edit] + (n.edit != "D" and n.turn is not None and n.turn[3] == "truncated")
               for n in nodes)
    return cost, "".join(n.edit for n in nodes), tuple(n.role for n in nodes if n.edit != "D")


def test_cheapest_and_first_of_all_edits():
    draw = np.random.default_rng(4)
    roles, faults = ["system", "user", "assistant", "tool"], [None, None, None, "truncated", "blank", "duplicate"]
    cases = [[]] + [[(r, f)] for r in roles for f in faults[2:]]
    cases += [[(str(draw.choice(roles)), faults[draw.integers(len(faults))]) for _ in range(size)]
              for size in (2, 3, 3) for _ in range(60)]
    for turns in cases:
        assert repaired(turns) == all_repairs(turns), turns


def test_longer_conversations_against_full_strings():
    """The same costs and initials as a table of whole edit strings per place and state."""
    following = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    def plain(turns):
        def insert(table):
            for _ in range(4):
                for state, (cost, audit) in list(table.items()):
                    for role in "ua":
                        after = following.get((state, role))
                        if after and (cost + 2, audit + "I") < table.get(after, (1 << 30, "")):
                            table[after] = cost + 2, audit + "I"
            return table

        table = insert({"": (0, "")})
        for role, fault in turns:
            new = {}
            for state, (cost, audit) in table.items():
                ways = [(state, 3, "D")]
                if fault not in ("blank", "duplicate"):
                    due = int(fault == "truncated")
                    ways += [(following.get((state, role[:1])), due, "K")] + [(following.get((state, r)), 2 + due, "R") for r in "ua"]
                for after, more, edit in ways:
                    if after is not None and (cost + more, audit + edit) < new.get(after, (1 << 30, "")):
                        new[after] = cost + more, audit + edit
            table = insert(new)
        return min(table[state] for state in ("", "a") if state in table)

    draw = np.random.default_rng(8)
    for roles in (["system", "user", "assistant"], ["tool", "user"], ["tool"], ["assistant"], ["user", "assistant"]):
        for _ in range(40):
            turns = [(str(draw.choice(roles)), [None, None, "truncated", "blank"][draw.integers(4)]) for _ in range(40)]
            assert repaired(turns)[:2] == plain(turns), turns


def test_memory_stays_small_on_a_long_conversation():
    repairer, final = Repairer(), 0
    for number in range(20_000):
        final += sum(1 for _ in repairer.add("user" if number % 7 else "assistant", "x", number, None))
        assert number - final < 40


@pytest.fixture(scope="module")
def found(spark):
    # Made-up turns: a repeated one, a gap, a blank one, nulls and unusual roles.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Bye"),
            (2, None, None, None), (2, None, "system", "Be kind."), (3, 0, "assistant", "Well!"), (None, 0, "user", " \t\n"),
            (4, 0, "user", "Long. " * 300_000)]
    turns = spark.createDataFrame([(*row, 7) for row in rows], "conv_id long, turn int, role string, text string, step int")
    edits = repair(turns)
    return {row.conv_id: row for row in report(edits).collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports(found):
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (6, "KKDD")
    assert one.repaired_sha256 == digest("user:Hi.", "assistant:Hello.")
    assert (found[2].gaps, found[2].blank, found[2].illegal, found[2].audit) == (0, 1, 1, "DD")
    assert (found[3].cost, found[3].audit) == (2, "IK")
    assert found[3].repaired_sha256 == digest("user:", "assistant:Well!")
    assert (found[None].blank, found[None].cost, found[None].repaired_sha256) == (1, 3, digest())
    assert found[4].audit == "KI"


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert report(repair(empty)).count() == 0
