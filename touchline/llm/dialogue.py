"""Repair of conversation structure with the fewest edits.

A sound conversation is an optional system turn and then user and assistant turns
by turns.  Turns can be kept, deleted, given to the user or the assistant, and
empty turns can be inserted; a Viterbi search over the last speaker finds the
cheapest edits.  Its survivors, the best way to each speaker so far, are leaves of
one tree of backpointers.  Branches that no survivor needs are dropped by their
reference counts, and once all survivors share an ancestor the edits up to it are
final and leave the task.  So memory follows the undecided turns, not the
conversation.  Equally cheap ways are compared by all their undecided edits.

A conversation streams through one task, because its edits depend on all turns
before; the task sorts on disk if it must.

Defined results: turns are taken in order of `turn` (NULL first), then role and
text.  NULL roles and texts count as empty, and turns without a conv_id are one
conversation.  An empty table gives no conversations.  Only `conv_id`, `turn`,
`role` and `text` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.common import in_small_parts

WHITE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPEAKERS = {"u": "user", "a": "assistant"}
# Initials of the speakers that can follow each one; "" is the start.
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
DELETE, INSERT, REROLE, KEEP_TRUNCATED = 4, 3, 3, 3
# From any state the rest of a conversation costs at most this much more than from another.
LEAD = 7
SETTLE_EVERY = 64
ROWS_OUT = 1_000


class Edit:
    """A node of the backpointer tree: an edit, the speaker after it and its turn."""

    __slots__ = ("parent", "letter", "speaker", "turn", "refs")

    def __init__(self, parent: Edit | None, letter: str, speaker: str, turn: tuple | None):
        self.parent, self.letter, self.speaker, self.turn, self.refs = parent, letter, speaker, turn, 0
        if parent:
            parent.refs += 1


class Survivors:
    """The cheapest edits that lead to each last speaker."""

    def __init__(self):
        root = Edit(None, "", "", None)
        root.refs = 1
        self.best: dict[str, tuple[int, Edit]] = {"": (0, root)}

    @staticmethod
    def _path(leaf: Edit) -> list[Edit]:
        """The undecided edits that end in a leaf, in order."""
        path = []
        while leaf.parent:
            path.append(leaf)
            leaf = leaf.parent
        return path[::-1]

    def _letters(self, leaf: Edit) -> str:
        return "".join(e.letter for e in self._path(leaf))

    def _better(self, new: tuple[int, Edit, str], old: tuple[int, Edit, str] | None) -> bool:
        if old is None or new[0] != old[0]:
            return old is None or new[0] < old[0]
        return self._letters(new[1]) + new[2] < self._letters(old[1]) + old[2]

    @staticmethod
    def _release(leaf: Edit) -> None:
        leaf.refs -= 1
        while not leaf.refs and leaf.parent:
            leaf.parent.refs -= 1
            leaf = leaf.parent

    def _hold(self, speaker: str, cost: int, leaf: Edit) -> None:
        leaf.refs += 1
        old = self.best.get(speaker)
        self.best[speaker] = cost, leaf
        if old:
            self._release(old[1])

    def insert(self) -> None:
        """Let empty turns be inserted here, wherever that is the cheapest way."""
        changed = True
        while changed:
            changed = False
            for cost, leaf in list(self.best.values()):
                for speaker in FOLLOW[leaf.speaker]:
                    old = self.best.get(speaker)
                    if speaker in SPEAKERS and self._better((cost + INSERT, leaf, "I"), old and (*old, "")):
                        self._hold(speaker, cost + INSERT, Edit(leaf, "I", speaker, None))
                        changed = True

    def add(self, turn: tuple, initial: str, fault: str | None) -> None:
        """Take in the next turn; `initial` is that of its role."""
        self.insert()
        found: dict[str, tuple[int, Edit, str]] = {}
        for before, (cost, leaf) in self.best.items():
            ways = [(before, cost + DELETE, "D")]
            if fault not in (BLANK, DUPLICATE):
                kept = cost + KEEP_TRUNCATED * (fault == TRUNCATED)
                ways += [(s, kept, "K") if s == initial else (s, kept + REROLE, "R") for s in FOLLOW[before] if s == initial or s in SPEAKERS]
            for speaker, total, letter in ways:
                if self._better((total, leaf, letter), found.get(speaker)):
                    found[speaker] = total, leaf, letter
        bound = min(total for total, _, _ in found.values()) + LEAD
        old, self.best = self.best, {}
        for speaker, (total, leaf, letter) in found.items():
            if total <= bound:
                self._hold(speaker, total, Edit(leaf, letter, speaker, turn))
        for _, leaf in old.values():
            self._release(leaf)

    def settled(self) -> list[Edit]:
        """Take out the edits that all survivors share."""
        path = self._path(next(iter(self.best.values()))[1])
        shared = 0
        while shared < len(path) and path[shared].parent.refs == 1 and (shared + 1 < len(path) or len(self.best) == 1):
            shared += 1
        if shared:
            path[shared - 1].parent = None  # the new root
        return path[:shared]

    def finish(self) -> list[Edit]:
        """The rest of the cheapest edits that end soundly."""
        self.insert()
        _, _, leaf = min((self.best[s][0], self._letters(self.best[s][1]), self.best[s][1]) for s in ENDS if s in self.best)
        return self._path(leaf)


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns with the first fault of each, in order within partitions and with
    each conversation in one of them."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # rows dealt by conversation are dealt well enough for this window too
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    shown = F.rtrim("text", F.lit(WHITE))
    fault = F.when(shown == "", BLANK).when(F.col("seen") > 1, DUPLICATE).when(~F.substring(shown, -1, 1).isin(".", "!", "?"), TRUNCATED)
    return rows.repartition("conv_id").withColumn("seen", seen).withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", "seen").drop("seen")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """Rows as tuples, each with whether it begins a conversation."""
    first, before = True, None
    for b in batches:
        for row in zip(*[c.to_pylist() for c in b.columns]):
            yield first or row[0] != before, row
            first, before = False, row[0]


def _id_type(turns: DataFrame) -> pa.DataType:
    return turns.select("conv_id").limit(0).toArrow().schema.field("conv_id").type


def repair(turns: DataFrame) -> DataFrame:
    """One row per edit, in order within each partition: Keep, Delete, Rerole or
    Insert, the turn it concerns with its role and fault, and the role and text
    that stand there now (NULL where deleted)."""
    schema = T.StructType([turns.schema["conv_id"]]).add("edit", "string").add("turn", "long").add("old_role", "string").add("fault", "string").add("role", "string").add("text", "string")

    kind = _id_type(turns)

    def edits(batches):
        out, conv_id, survivors, waiting = [], None, None, 0

        def write(done: list[Edit]) -> None:
            for e in done:
                turn, role, text, fault = e.turn or (None, None, "", None)
                new = None if e.letter == "D" else role if e.letter == "K" else SPEAKERS[e.speaker]
                out.append((conv_id, e.letter, turn, role, fault, new, None if new is None else text))

        def packed() -> pa.RecordBatch:
            columns = zip(*out)
            types = [kind, pa.string(), pa.int64(), *[pa.string()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        for new, (this, *turn) in _conversations(batches):
            if new:
                if survivors:
                    write(survivors.finish())
                conv_id, survivors, waiting = this, Survivors(), 0
            survivors.add(tuple(turn), turn[1][:1], turn[3])
            waiting += 1
            if waiting % SETTLE_EVERY == 0:
                write(survivors.settled())
            if len(out) >= ROWS_OUT:
                yield packed()
                out.clear()
        if survivors:
            write(survivors.finish())
            yield packed()

    return with_faults(turns).select("conv_id", "turn", "role", "text", "fault").mapInArrow(in_small_parts(edits), schema)


class Report:
    """What was wrong with a conversation and what its repair cost."""

    NAMES = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256")
    TYPES = (*["long"] * 6, "string", "string")

    def __init__(self):
        self.first = self.last = self.speaker = None
        self.turns = self.illegal = self.cost = self.kept = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.letters, self.digest = bytearray(), hashlib.sha256()

    def add(self, edit: str, turn: int | None, old_role: str | None, fault: str | None, role: str | None, text: str | None) -> None:
        self.letters += edit.encode()
        self.cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[edit] + KEEP_TRUNCATED * (fault == TRUNCATED and edit != "D")
        if edit != "I":
            if self.speaker is not None:
                self.illegal += self.speaker + old_role[:1] not in ("su", "ua", "au")
            self.speaker = old_role[:1]
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
        if edit != "D":
            self.digest.update(f"{chr(10) * (self.kept > 0)}{role}:{text}".encode())
            self.kept += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.letters.decode(), self.digest.hexdigest()


def reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of `conversations`, also for those without turns:
    the gaps in its turn numbers, its faults, neighbours that may not follow each
    other, the edits with their cost, and the SHA-256 of the repaired turns, each as
    `role:text`, joined by line breaks."""
    schema = T.StructType([turns.schema["conv_id"]])
    for name, kind in zip(Report.NAMES, Report.TYPES):
        schema = schema.add(name, kind)

    kind = _id_type(turns)

    def summarise(batches):
        conv_id, report, done = None, None, []

        def packed() -> pa.RecordBatch:
            types = [kind, *[pa.int64() if t == "long" else pa.string() for t in Report.TYPES]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], schema.names)

        for new, (this, *edit) in _conversations(batches):
            if new:
                if report:
                    done.append((conv_id, *report.row()))
                if len(done) >= ROWS_OUT:
                    yield packed()
                    done.clear()
                conv_id, report = this, Report()
            report.add(*edit)
        if report:
            done.append((conv_id, *report.row()))
            yield packed()

    found = repair(turns).mapInArrow(in_small_parts(summarise), schema)
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    joined = ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    absent = dict(zip(Report.NAMES, Report().row()))
    return joined.select(F.col("_id").alias("conv_id"), *[F.coalesce(n, F.lit(absent[n])).alias(n) for n in Report.NAMES])
