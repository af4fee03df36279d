"""Conversation repair against a search over all edits, on invented chat turns."""

import hashlib
import itertools
import random

import pytest

from roadpulse.llm import conversations as cv

LEGAL_AFTER = {"": "us", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Every way to edit ``turns`` (role, blank or repeated, truncated), tried one by one."""
    best = None

    def tried(i, last, cost, audit, row):
        nonlocal best
        if best is not None and cost > best[0]:
            return
        if i == len(turns) and last in ("", "a"):
            best = min(best or (cost, audit, row), (cost, audit, row))
        if audit[-2:] != "II":
            for initial in LEGAL_AFTER[last].replace("s", ""):
                tried(i, initial, cost + 5, audit + "I", [*row, (initial, None)])
        if i < len(turns):
            role, gone, cut = turns[i]
            tried(i + 1, last, cost + 2, audit + "D", row)
            if not gone:
                for initial in LEGAL_AFTER[last]:
                    if initial == role:
                        tried(i + 1, initial, cost + 5 * cut, audit + "K", [*row, (initial, i)])
                    elif initial != "s":
                        tried(i + 1, initial, cost + 1 + 5 * cut, audit + "R", [*row, (initial, i)])

    tried(0, "", 0, "", [])
    return best


def test_cheapest_edits_match_a_full_search():
    kinds = [(role, gone, cut) for role in "suax" for gone, cut in ((0, 0), (1, 0), (0, 1))]
    pick = random.Random(4)
    cases = [list(c) for n in range(3) for c in itertools.product(kinds, repeat=n)]
    cases += [[pick.choice(kinds) for _ in range(pick.randint(3, 7))] for _ in range(300)]
    for turns in cases:
        repair = cv.Repair()
        for role, gone, cut in turns:
            repair.turn(role, bool(gone), bool(cut))
        assert repair.result() == cheapest(turns)[:2], turns


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 3])
def test_order_of_edit_sequences_survives_colliding_hashes(modulus):
    edits, pick = cv.Edits(modulus=modulus), random.Random(2)
    written = [""]
    for _ in range(400):
        parent = pick.randrange(len(written))
        edit = pick.choice("DIKR")
        edits.add(parent, edit)
        written.append(written[parent] + edit)
    for _ in range(3000):
        a, b = pick.randrange(401), pick.randrange(401)
        if written[a] != written[b]:
            assert edits.before(a, b) == (written[a] < written[b])


def test_trimming_changes_nothing(monkeypatch):
    pick = random.Random(9)
    turns = [(pick.choice("uuaas"), pick.random() < 0.1, pick.random() < 0.1) for _ in range(3000)]

    def result():
        repair = cv.Repair()
        for turn in turns:
            repair.turn(*turn)
        return repair.result()

    whole = result()
    monkeypatch.setattr(cv, "COMPACT", 50)
    assert result() == whole


def test_report_of_whole_conversations(spark):
    """Invented turns with nulls, copies, a missing number and a role that no conversation may hold."""
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 3, "assistant", "Hello!"), (1, 4, "user", "and then"),
        (2, None, None, None), (3, 0, "tool", "Done."), (3, 1, "assistant", "Yes. \n"), (None, 5, "user", "Who?"), (None, 6, "assistant", ""),
        (4, 0, "system", "Be kind."), (4, 0, "system", "Be kind."), (4, 1, "assistant", "Fine."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in cv.repair_report(turns).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(found[1])[1:] == (1, 0, 1, 1, 1, 4, "KKDD", sha("user:Hi.\nassistant:Hello!"))
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 0, 2, "D", sha(""))
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 1, 1, "RK", sha("user:Done.\nassistant:Yes. \n"))
    assert tuple(found[None])[1:] == (0, 1, 0, 0, 0, 4, "DD", sha(""))
    assert tuple(found[4])[1:] == (0, 0, 1, 0, 2, 3, "RDK", sha("user:Be kind.\nassistant:Fine."))
    turns = cv.repaired_turns(turns, cv.plan_repairs(turns)).where("conv_id = 1").collect()
    assert [(t.position, t.role, t.text) for t in turns] == [(0, "user", "Hi."), (1, "assistant", "Hello!")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cv.repair_report(empty).collect() == []
