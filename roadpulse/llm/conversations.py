"""Conversation repair: the cheapest edits that give each conversation a legal order of roles.

A legal conversation may open with a system turn and then alternates between user and assistant, ending with the
assistant.  The search walks the turns once and holds, for each role that may have spoken last, the cheapest edits
so far.  Edit sequences share their beginnings as linked nodes, so no sequence is ever copied; of equally cheap
ones the first in ASCII order wins, which is found by a search for their longest common beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5
"""What a truncated turn that stays adds to the cost."""
COMPACT = 1 << 16
"""Edit sequences are trimmed to those still in use whenever they have grown to so many nodes."""
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
"""Who spoke last in the repaired conversation."""
_WHITE = "\\x20\\x09-\\x0D"
_FAULTS = ["blank", "duplicate", "truncated"]


class Edits:
    """Sequences of edits as nodes of one tree: a node adds one edit to the sequence of its parent.

    Ancestors 1, 2, 4, ... steps up and a rolling hash of the whole sequence let two sequences be compared in
    logarithmic time.  Equal hashes are verified edit by edit; ``twin`` remembers what was found equal, so no
    stretch is verified twice.
    """

    def __init__(self, base: int = 1_000_003, modulus: int = (1 << 61) - 1):
        self.base, self.modulus = base, modulus
        self.edit, self.depth, self.hash = [""], [0], [0]
        self.above: list[tuple[int, ...]] = [()]
        self.twin: dict[int, int] = {}

    def add(self, parent: int, edit: str) -> int:
        """A new node below ``parent``."""
        lifts, at, level = [parent], parent, 0
        while len(self.above[at]) > level:
            at = self.above[at][level]
            lifts.append(at)
            level += 1
        self.edit.append(edit)
        self.depth.append(self.depth[parent] + 1)
        self.hash.append((self.hash[parent] * self.base + ord(edit)) % self.modulus)
        self.above.append(tuple(lifts))
        return len(self.edit) - 1

    def at_depth(self, node: int, depth: int) -> int:
        """The ancestor with a sequence of ``depth`` edits."""
        left = self.depth[node] - depth
        while left:
            level = left.bit_length() - 1
            node = self.above[node][level]
            left -= 1 << level
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether the sequence of ``a`` comes before that of ``b`` in ASCII order."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.at_depth(a, depth), self.at_depth(b, depth)
        if self.hash[x] != self.hash[y]:
            for level in range(len(self.above[x]) - 1, -1, -1):
                if level < len(self.above[x]) and self.hash[self.above[x][level]] != self.hash[self.above[y][level]]:
                    x, y = self.above[x][level], self.above[y][level]
            if self._same(self.above[x][0], self.above[y][0]):
                return self.edit[x] < self.edit[y]
        elif self._same(x, y):
            return self.depth[a] < self.depth[b]
        return self.written(a) < self.written(b)

    def _same(self, a: int, b: int) -> bool:
        """Whether two sequences of equal length and hash are the same."""
        met = []
        while a != b:
            if self.edit[a] != self.edit[b]:
                return False
            met.append((max(a, b), min(a, b)))
            a, b = (self.twin.get(self.above[n][0], self.above[n][0]) for n in (a, b))
        self.twin.update(met)
        return True

    def written(self, node: int, top: int = 0) -> str:
        """The edits from below ``top`` down to ``node``."""
        found = []
        while node != top:
            found.append(self.edit[node])
            node = self.above[node][0]
        return "".join(reversed(found))


@cache
def _steps(role: str, deleted: bool, truncated: bool) -> tuple[tuple[int, int, int, str], ...]:
    """The ways over one turn: who spoke last before and after it, the cost, and the edits.

    At most one turn is inserted before another: two would cost more than leaving both out.
    """
    after = {(_NONE, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT, (_NONE, "s"): _SYSTEM}
    ways = [(last, last, COST[DELETE], DELETE) for last in range(4)]
    if not deleted:
        more = TRUNCATED * truncated
        for last in range(4):
            inserted = after[last, "a" if last == _USER else "u"]
            for start, cost, edits in ((last, 0, ""), (inserted, COST[INSERT], INSERT)):
                for to in "sua":
                    if (start, to) in after and (to != "s" or role == "s"):
                        edit = KEEP if role == to else REROLE
                        ways.append((last, after[start, to], cost + COST[edit] + more, edits + edit))
    return tuple(ways)


class Repair:
    """The cheapest repair of one conversation, fed turn by turn."""

    def __init__(self):
        self.edits, self.settled, self.most = Edits(), [], COMPACT
        self.best: dict[int, tuple[int, int]] = {_NONE: (0, 0)}

    def turn(self, role: str, deleted: bool, truncated: bool) -> None:
        """Take the next turn: its role's initial, and whether it must go or lacks its end."""
        ways: dict[int, list[tuple[int, str]]] = {}
        least: dict[int, int] = {}
        for last, to, cost, edits in _steps(role, deleted, truncated):
            if last in self.best:
                cost += self.best[last][0]
                if cost <= least.get(to, cost):
                    if cost < least.get(to, cost + 1):
                        least[to], ways[to] = cost, []
                    ways[to].append((self.best[last][1], edits))
        self.best = {to: (least[to], self._first(found)) for to, found in ways.items()}
        if len(self.edits.edit) > self.most:
            self._compact()

    def _first(self, ways: list[tuple[int, str]]) -> int:
        """The node of the first of equally cheap ways."""
        found = None
        for node, edits in ways:
            for edit in edits:
                node = self.edits.add(node, edit)
            if found is None or self.edits.before(node, found):
                found = node
        return found

    def _compact(self) -> None:
        """Write out the edits that all sequences still in use share, and copy the rest to a new tree."""
        old, live = self.edits, [node for _, node in self.best.values()]
        top = [old.at_depth(n, min(old.depth[m] for m in live)) for n in live]
        while len(set(top)) > 1:
            top = [old.above[n][0] for n in top]
        self.settled.append(old.written(top[0]))
        self.edits, copied = Edits(old.base, old.modulus), {top[0]: 0}
        for node in live:
            path = []
            while node not in copied:
                path.append(node)
                node = old.above[node][0]
            for n in reversed(path):
                copied[n] = self.edits.add(copied[old.above[n][0]], old.edit[n])
        self.best = {to: (cost, copied[node]) for to, (cost, node) in self.best.items()}
        self.most = COMPACT + 2 * len(self.edits.edit)

    def result(self) -> tuple[int, str]:
        """The cost and the edits of the whole repair."""
        ends = [self.best[last] for last in (_NONE, _ASSISTANT) if last in self.best]
        if _USER in self.best:
            cost, node = self.best[_USER]
            ends.append((cost + COST[INSERT], self.edits.add(node, INSERT)))
        least = min(cost for cost, _ in ends)
        node = self._first([(node, "") for cost, node in ends if cost == least])
        return least, "".join([*self.settled, self.edits.written(node)])


def _judged(turns: DataFrame) -> DataFrame:
    """Each turn without its text: what its place follows from, and its first fault (-1 for none)."""
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), *_keys(text),
        (~text.rlike(f"[^{_WHITE}]")).alias("blank"), (~text.rlike(f"[.!?][{_WHITE}]*\\z")).alias("open"))
    copies = Window.partitionBy("conv_id", "role", "key", "other").orderBy("turn")
    fault = F.when(F.col("blank"), 0).when(F.row_number().over(copies) > 1, 1).when(F.col("open"), 2).otherwise(-1)
    return rows.select("conv_id", "turn", "role", "key", "other", fault.alias("fault"))


def _keys(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("other")]


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order to one row per conversation."""
    done: list[tuple] = []
    now, repair, faults, illegal, turns, before, ids = None, None, [0, 0, 0], 0, [], "", None

    def row() -> tuple:
        cost, audit = repair.result()
        return ids, (turns[1] - turns[0] + 1 - turns[2]) if turns else 0, *faults, illegal, cost, audit

    def written() -> pa.RecordBatch:
        columns = [pa.concat_arrays([r[0] for r in done]), *(pa.array([r[i] for r in done], pa.int64()) for i in range(1, 7)), pa.array([r[7] for r in done], pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "gaps", *_FAULTS, "illegal", "cost", "audit"])

    for batch in batches:
        conv_ids = batch.column(0)
        for i, (conv, turn, role, fault) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True)):
            if repair is None or conv != now:
                if repair is not None:
                    done.append(row())
                now, repair, faults, illegal, turns, before, ids = conv, Repair(), [0, 0, 0], 0, [], "", conv_ids.slice(i, 1)
            if turn is not None:
                turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
            if fault >= 0:
                faults[fault] += 1
            initial = role[:1]
            illegal += bool(before) and before + initial not in ("su", "ua", "au")
            before = initial or " "
            repair.turn(initial, fault in (0, 1), fault == 2)
        if len(done) >= 1000:
            yield written()
            done = []
    if repair is not None:
        done.append(row())
    if done:
        yield written()


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation, and what is wrong with it.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts as one space.  Turns are taken by
    number, nulls first; those of one number by role, then by a hash of their text.  A blank turn, or one whose role
    and text stood in the conversation before, must go; one that does not end in ``.``, ``!`` or ``?`` costs more if
    it stays.

    Returns one row per ``conv_id``: ``gaps`` (numbers missing between the first and the last turn), ``blank``,
    ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles may not follow
    each other), ``cost`` and ``audit``, the edits in order: K keeps a turn, R gives it the other role, D deletes it
    and I inserts an empty one.  An empty table gives no rows.
    """
    dealt = _judged(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "key", "other")
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in ("gaps", *_FAULTS, "illegal", "cost"))
    return dealt.select("conv_id", F.col("turn").cast("long"), "role", "fault").mapInArrow(_planned, f"conv_id {kind}, {counts}, audit string")


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation, followed by its turns, to its repaired turns."""
    audit, at, last, position = "", 0, "", 0
    found: list[tuple] = []

    def insert() -> None:
        nonlocal at, last, position
        while audit[at : at + 1] == INSERT:
            last = "assistant" if last[:1] == "u" else "user"
            found.append((source, position, last, ""))
            at, position = at + 1, position + 1

    source = 0
    for batch in batches:
        ids, found, held = batch.column(0), [], []
        for row, (planned, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(1, 4)), strict=True)):
            source = row
            if planned:
                audit, at, last, position = text, 0, "", 0
            else:
                edit, at = audit[at], at + 1
                if edit != DELETE:
                    last = role if edit == KEEP else "assistant" if last[:1] == "u" else "user"
                    found.append((row, position, last, text))
                    position += 1
            insert()
        if found:
            rows, *others = zip(*found, strict=True)
            held = [ids.take(pa.array(rows, pa.int64())), pa.array(others[0], pa.int64()), pa.array(others[1], pa.string()), pa.array(others[2], pa.string())]
            yield pa.RecordBatch.from_arrays(held, ["conv_id", "position", "role", "text"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after its repair: ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    ``plans`` is the result of :func:`plan_repairs` for the same turns.  The rows of a conversation follow each other
    in one partition, in order; a conversation of which nothing is left has none.  Texts stream through the tasks, so
    a long conversation takes no more memory than a short one.
    """
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", F.lit(False).alias("planned"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), *_keys(text), text.alias("text"))
    edits = plans.select("conv_id", F.lit(True).alias("planned"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"),
                         F.lit(0).alias("key"), F.lit(0).alias("other"), F.col("audit").alias("text"))
    dealt = edits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("planned"), "turn", "role", "key", "other")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return dealt.select("conv_id", "planned", "role", "text").mapInArrow(_applied, f"conv_id {kind}, position long, role string, text string")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = conv = None
    for batch in batches:
        done = []
        for row, (position, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(1, 4)), strict=True)):
            if position == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                digest, conv = hashlib.sha256(), batch.column(0).slice(row, 1)
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if done:
            yield _digests(done)
    if digest:
        yield _digests([(conv, digest.hexdigest())])


def _digests(done: list[tuple]) -> pa.RecordBatch:
    ids, digests = zip(*done, strict=True)
    return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.array(digests)], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """The result of :func:`plan_repairs` with ``repaired_sha256``, a digest of the repaired ``role:text`` lines."""
    plans = materialize(plan_repairs(turns))
    repaired = repaired_turns(turns, plans)
    digests = repaired.mapInArrow(_digested, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    digests = digests.withColumnRenamed("conv_id", "repaired_id")
    return (plans.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
