"""Repair of damaged conversations by their cheapest edits.

A sound conversation has an optional system turn and then user and assistant
turns in pairs.  Each turn is kept, gets another role or is deleted, and empty
turns can be inserted; a Viterbi search over the four states of that pattern
finds the cheapest edits.  Of equally cheap ones, the edits whose initials come
first in ASCII order win.

The search keeps one survivor per state in a tree of back pointers.  Branches
that no survivor needs go away by reference counts.  As soon as all survivors
share their first edits, these are certain and leave the tree, so memory follows
the part still undecided, not the conversation.  Survivors of equal cost are
compared by all their undecided edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.session import ship_package

BLANKS = " \t\n\v\f\r"
FULL_STOPS = ".!?"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# State -> the role initials it takes next; a conversation may end in START or PAIRED.
START, OPENED, ASKED, PAIRED = range(4)
NEXT = {START: {"s": OPENED, "u": ASKED}, OPENED: {"u": ASKED}, ASKED: {"a": PAIRED}, PAIRED: {"u": ASKED}}
ROLES = {"u": "user", "a": "assistant"}

EDITS = "conv_id long, step long, edit string, cost long, fault string, turn long, old_role string, role string, text string"
_ARROW = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
                    ("fault", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()), ("role", pa.string()),
                    ("text", pa.string())])


class Edit:
    """A node of the back-pointer tree; ``users`` counts its children and the survivors that end in it."""

    __slots__ = ("before", "letter", "cost", "role", "row", "users")

    def __init__(self, before: Edit | None, letter: str = "", cost: int = 0, role: str | None = None, row: tuple | None = None):
        self.before, self.letter, self.cost, self.role, self.row, self.users = before, letter, cost, role, row, 0
        if before is not None:
            before.users += 1


def release(edit: Edit | None) -> None:
    """Give up one use of an edit, and of those before it that nothing else uses."""
    while edit is not None:
        edit.users -= 1
        if edit.users:
            return
        edit = edit.before


class Repairer:
    """Finds the edits of one conversation while its rows of (turn, role, text, fault) come in."""

    def __init__(self) -> None:
        self.root = Edit(None)
        self.survivors = {START: (0, self.root)}
        self.root.users = 1
        self._insert()

    def _undecided(self, edit: Edit) -> str:
        letters = []
        while edit is not self.root:
            letters.append(edit.letter)
            edit = edit.before
        return "".join(reversed(letters))

    def _offer(self, found: dict, state: int, total: int, edit: Edit) -> bool:
        """Let ``edit`` survive in ``state`` if it is cheaper than the one there, or as cheap and first in order."""
        edit.users += 1
        held = found.get(state)
        if held is not None and (held[0] < total or (
                held[0] == total and self._undecided(held[1]) <= self._undecided(edit))):
            release(edit)
            return False
        found[state] = (total, edit)
        if held is not None:
            release(held[1])
        return True

    def _insert(self) -> None:
        """Reach further states by inserted turns."""
        open_states = list(self.survivors)
        while open_states:
            state = open_states.pop()
            total, edit = self.survivors[state]
            for initial, after in NEXT[state].items():
                if initial in ROLES:
                    new = Edit(edit, INSERT, COSTS[INSERT], ROLES[initial])
                    if self._offer(self.survivors, after, total + COSTS[INSERT], new):
                        open_states.append(after)

    def take(self, row: tuple) -> list[Edit]:
        """Read a row; the edits that have become certain, in order."""
        _, role, _, fault = row
        late = TRUNCATED_COST if fault == "truncated" else 0
        found: dict[int, tuple[int, Edit]] = {}
        for state, (total, edit) in self.survivors.items():
            self._offer(found, state, total + COSTS[DELETE], Edit(edit, DELETE, COSTS[DELETE], None, row))
            if fault in ("blank", "duplicate"):
                continue
            for initial, after in NEXT[state].items():
                if role[:1] == initial:
                    self._offer(found, after, total + late, Edit(edit, KEEP, late, role, row))
                elif initial in ROLES:
                    cost = COSTS[REROLE] + late
                    self._offer(found, after, total + cost, Edit(edit, REROLE, cost, ROLES[initial], row))
        for _, edit in self.survivors.values():
            release(edit)
        self.survivors = found
        self._insert()
        self._drop_hopeless()
        return self._certain(next(iter(found.values()))[1])

    def _drop_hopeless(self) -> None:
        """Drop survivors that cannot end up cheaper than, or as cheap as, the one in PAIRED.

        Whatever follows them can follow PAIRED too, where at worst a system turn
        is deleted instead of kept.  Without this, deleting everything would survive
        for ever and keep all edits undecided.
        """
        if PAIRED in self.survivors:
            least = self.survivors[PAIRED][0]
            for state, more in ((START, COSTS[DELETE]), (OPENED, 0)):
                if state in self.survivors and self.survivors[state][0] > least + more:
                    release(self.survivors.pop(state)[1])

    def _certain(self, survivor: Edit) -> list[Edit]:
        """Cut off the edits that all survivors share."""
        path = []
        while survivor is not self.root:
            path.append(survivor)
            survivor = survivor.before
        done = []
        while path and self.root.users == 1:
            self.root = path.pop()
            self.root.before = None
            done.append(self.root)
        return done

    def finish(self) -> list[Edit]:
        """The remaining edits of the cheapest sound conversation."""
        ends = [self.survivors[s] for s in (START, PAIRED) if s in self.survivors]
        _, edit = min(ends, key=lambda x: (x[0], self._undecided(x[1])))
        path = []
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        return path[::-1]


def fault_of(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn: blank, duplicate of an earlier one or truncated."""
    mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    again = mark in seen
    seen.add(mark)
    said = text.rstrip(BLANKS)
    if not said:
        return "blank"
    if again:
        return "duplicate"
    return None if said[-1] in FULL_STOPS else "truncated"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make conversations sound, for rows of conv_id, turn, role and text.

    One row per edit, numbered by ``step``: its initial (Keep, Rerole, Delete,
    Insert), cost and fault, the turn's number and old role (null for inserted
    turns), and the new ``role`` and ``text`` (null for deleted turns).

    Turns follow their number, null first; equal numbers follow role and text,
    so repeated rows are neighbours and count as duplicates.  A null role or text
    counts as one blank.  A null conv_id is a conversation of its own.  One task
    reads a conversation row by row and keeps 16 bytes for each of its different
    turns.
    """
    ship_package(turns.sparkSession)
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    ordered = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text")).repartition(
        "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        current, step, repairer, seen = None, 0, None, set()

        def write(edits: list[Edit]) -> None:
            nonlocal step
            for e in edits:
                turn, old, said, fault = e.row or (None, None, "", None)
                out.append((current, step, e.letter, e.cost, fault, turn, old, e.role, None if e.letter == DELETE else said))
                step += 1

        def rows() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(list(zip(*out)) or [[]] * len(_ARROW), _ARROW)], schema=_ARROW)
            out.clear()
            return made

        for batch in batches:
            for conv_id, turn, role, said in zip(*[c.to_pylist() for c in batch.columns]):
                if repairer is None or conv_id != current:
                    if repairer is not None:
                        write(repairer.finish())
                    current, step, repairer, seen = conv_id, 0, Repairer(), set()
                write(repairer.take((turn, role, said, fault_of(role, said, seen))))
            yield rows()
        if repairer is not None:
            write(repairer.finish())
        yield rows()

    return ordered.mapInArrow(repair, EDITS)


def repair_report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair looks like.

    ``edits`` comes from ``repair_conversations``; a conv_id of ``conversations``
    without edits has no turns left and gets zeros and empty texts.  ``gaps``
    counts missing turn numbers, ``illegal`` neighbours whose roles may not
    follow each other, ``audit`` holds the initials of the edits.
    """
    one = edits.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("step", "edit", "cost", "fault", "turn", "old_role", "role", "text"))).alias("edits"))
    rows = F.filter("edits", lambda e: e["edit"] != INSERT)
    numbers = F.array_compact(F.transform("old", lambda e: e["turn"]))
    starts = F.transform("old", lambda e: F.substring(e["old_role"], 1, 1))
    pairs = F.zip_with(starts, F.slice(starts, F.lit(2), F.greatest(F.size("old") - 1, F.lit(0))), lambda a, b: F.concat(a, b))
    faults = lambda name: F.size(F.filter("edits", lambda e: e["fault"] == name)).cast("long")
    kept = F.filter("edits", lambda e: e["edit"] != DELETE)
    told: dict[str, Column] = {
        "gaps": F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long"),
        "blank": faults("blank"), "duplicate": faults("duplicate"), "truncated": faults("truncated"),
        "illegal": F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au"))).cast("long"),
        "cost": F.aggregate("edits", F.lit(0).cast("long"), lambda total, e: total + e["cost"]),
        "audit": F.array_join(F.transform("edits", lambda e: e["edit"]), ""),
        "repaired_sha256": F.sha2(F.array_join(F.transform(kept, lambda e: F.concat(e["role"], F.lit(":"), e["text"])), "\n"), 256),
    }
    report = one.withColumn("old", rows).select("conv_id", *[c.alias(name) for name, c in told.items()])
    nothing = {**dict.fromkeys(told, F.lit(0).cast("long")), "audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    every = conversations.select(F.col("conv_id").cast("long")).distinct().alias("every")
    return every.join(report.alias("report"), F.col("every.conv_id").eqNullSafe(F.col("report.conv_id")), "left").select(
        "every.conv_id", *[F.coalesce(f"report.{name}", nothing[name]).alias(name) for name in told])
