"""Repairs the turn structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Rows are taken by turn (missing ones first), then role and text. Each row has at most one fault: ``blank`` (only
white space), ``duplicate`` (role and text seen earlier in the conversation) or ``truncated`` (does not end in
``.``, ``!`` or ``?``). Edits and their costs:

* ``K`` keep the row: 0; ``R`` give it the role that is due, user or assistant: 3
* ``D`` delete the row: 4, the only edit of blank and duplicate rows
* ``I`` insert an empty turn of the role that is due: 3
* a truncated row that stays adds 3

The audit is the string of these letters; among the cheapest ones the least in ASCII order is taken. It is found
by depth-first branch and bound. The texts never lie in memory together: the search sees one letter and one fault
a row, and the edits are applied to the rows as they stream by.

Missing roles and texts count as one space (so such rows are blank or have an unknown role); a missing ``conv_id``
is a conversation of its own; other columns are ignored; an empty table gives an empty result. A conversation is
handled by one task, whose memory grows by some bytes a turn, whatever the length of the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riskloom.llm.text import slices
from riskloom.session import ship_library

WHITE = " \t\n\x0b\x0c\r"
OK, TRUNCATED, BLANK, DUPLICATE = range(4)
REROLE, DELETE, INSERT, CUT = 3, 4, 3, 3

# what has been said so far: nothing, a system turn, a user turn, a pair
NOTHING, SYSTEM, ASKED, ANSWERED = range(4)
DUE = {NOTHING: "user", SYSTEM: "user", ASKED: "assistant", ANSWERED: "user"}
AFTER_DUE = {NOTHING: ASKED, SYSTEM: ASKED, ASKED: ANSWERED, ANSWERED: ASKED}
COMPLETE = (NOTHING, ANSWERED)
LEGAL_PAIRS = ("su", "ua", "au")
BATCH_ROWS = 2_000
NEVER = 1 << 60


def _after_keeping(state: int, initial: str) -> int | None:
    """The state after a kept row whose role starts with ``initial``; None if the row may not stand here."""
    if state == NOTHING and initial == "s":
        return SYSTEM
    return AFTER_DUE[state] if DUE[state][0] == initial else None


def _row_edits(state: int, initial: str, fault: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of each edit of a row, in ASCII order."""
    yield "D", DELETE, state
    if fault not in (BLANK, DUPLICATE):
        cut = CUT if fault == TRUNCATED else 0
        kept = _after_keeping(state, initial)
        if kept is not None:
            yield "K", cut, kept
        yield "R", REROLE + cut, AFTER_DUE[state]


def _suffix_bounds(initials: Sequence[str], faults: Sequence[int]) -> list[list[int]]:
    """``bounds[i][state]``: no repair of rows i and later that starts in ``state`` costs less."""
    def with_inserts(costs: list[int]) -> list[int]:
        for _ in COMPLETE:  # more than two inserts in a row never pay
            costs = [min(c, INSERT + costs[AFTER_DUE[s]]) for s, c in enumerate(costs)]
        return costs

    bounds = [with_inserts([0 if s in COMPLETE else NEVER for s in DUE])]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        rest = bounds[-1]
        bounds.append(with_inserts([min(cost + rest[to] for _, cost, to in _row_edits(s, initial, fault)) for s in DUE]))
    return bounds[::-1]


def cheapest_repair(initials: Sequence[str], faults: Sequence[int]) -> tuple[int, str]:
    """(cost, audit) of the best repair of a conversation, given the first letter of each role and each fault.

    Edits are tried in ASCII order, so of two prefixes that lead to the same node (row, state) at the same cost,
    the first one wins: the dominance table keeps one cost per node. A prefix is dropped when it is dominated, or
    when its cost and the bound of the rest do not beat the incumbent."""
    rows, bounds = len(initials), _suffix_bounds(initials, faults)
    best_cost, best_audit = bounds[0][NOTHING] + 1, ""
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, NOTHING, 0, 0, "")]  # row, state, cost, length of the audit before this edit, edit
    while stack:
        row, state, cost, length, letter = stack.pop()
        if cost + bounds[row][state] >= best_cost or reached.get((row, state), NEVER) <= cost:
            continue
        reached[row, state] = cost
        del path[length:]
        path.append(letter)
        if row == rows and state in COMPLETE:
            best_cost, best_audit = cost, "".join(path)
            continue
        edits = [("I", row, cost + INSERT, AFTER_DUE[state])]
        if row < rows:
            edits += [(x, row + 1, cost + more, to) for x, more, to in _row_edits(state, initials[row], faults[row])]
        for x, at, total, to in sorted(edits, reverse=True):
            stack.append((at, to, total, len(path), x))
    return best_cost, best_audit


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, position, fault); one shuffle serves the order and the search for duplicates."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.repartition("conv_id")
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    said = F.rtrim("text", F.lit(WHITE))
    fault = (F.when(said == "", BLANK).when(F.row_number().over(copies) > 1, DUPLICATE)
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(OK))
    return rows.withColumn("fault", fault).withColumn("position", F.row_number().over(by_turn).cast("long"))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations in order of (conv_id, position) to (conv_id, position 0, null, audit, counts)."""
    def plan(conv_id, turns, initials, faults):
        known = [t for t in turns if t is not None]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
        cost, audit = cheapest_repair(initials, faults)
        return conv_id, 0, None, audit, [gaps, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, cost]

    schema, done, current = None, [], None
    for batch in batches:
        schema = schema or _sequence_schema(batch.schema.field("conv_id").type)
        for conv_id, turn, initial, fault in zip(*[c.to_pylist() for c in batch.columns]):
            if current is None or current[0] != conv_id:
                if current:
                    done.append(plan(*current))
                current = (conv_id, [], [], bytearray())
            current[1].append(turn)
            current[2].append(initial)
            current[3].append(fault)
            if len(done) >= BATCH_ROWS:
                yield _batch(done, schema)
                done = []
    if current:
        yield _batch([*done, plan(*current)], schema)


def _sequence_schema(conv_type: pa.DataType) -> pa.Schema:
    return pa.schema([("conv_id", conv_type), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                      ("counts", pa.list_(pa.int64()))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, edit, role, text, counts) of every repaired turn; each conversation starts with a row without an
    edit that holds its audit as text and its counts."""
    conv_id, audit, at, state = None, "", 0, NOTHING

    def inserts():
        nonlocal at, state
        while audit[at : at + 1] == "I":
            yield conv_id, "I", DUE[state], "", None
            at, state = at + 1, AFTER_DUE[state]

    for batch in batches:
        for part in slices(batch):
            for key, position, role, text, counts in zip(*[c.to_pylist() for c in part.columns]):
                if position == 0:
                    yield from inserts()
                    conv_id, audit, at, state = key, text, 0, NOTHING
                    yield conv_id, None, None, audit, counts
                    continue
                yield from inserts()
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = _after_keeping(state, role[:1])
                elif edit == "R":
                    role, state = DUE[state], AFTER_DUE[state]
                if edit != "D":
                    yield conv_id, edit, role, text, None
    yield from inserts()


def _edit_sequence(turns: DataFrame) -> DataFrame:
    """Each conversation's plan followed by its rows, whole conversations in one partition and in order."""
    ship_library(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = _ordered_turns(turns)
    letters = rows.sortWithinPartitions("conv_id", "position").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.substring("role", 1, 1).alias("initial"), "fault")
    plans = letters.mapInArrow(_plans, f"conv_id {kind}, position long, role string, text string, counts array<long>")
    both = plans.unionByName(rows.select("conv_id", "position", "role", "text", F.lit(None).cast("array<long>").alias("counts")))
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "position")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, position from 1, role, text, edit)."""
    conv_id_type = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(conv_id_type)), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                        ("edit", pa.string())])

    def run(batches):
        rows, size, position = [], 0, 0
        for conv_id, edit, role, text, _ in _edited(batches):
            position = position + 1 if edit else 0
            if edit:
                rows.append((conv_id, position, role, text, edit))
                size += len(text)
            if len(rows) >= BATCH_ROWS or size > 4_000_000:
                yield _batch(rows, schema)
                rows, size = [], 0
        if rows:
            yield _batch(rows, schema)

    return _edit_sequence(turns).mapInArrow(run, f"conv_id {conv_id_type.simpleString()}, position long, role string, text string, edit string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: gaps in the turn numbers, faulty rows of each kind, illegal neighbours, cost and audit of
    the repair, and the SHA-256 of the repaired ``role:text`` lines."""
    conv_id_type = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(conv_id_type)), ("counts", pa.list_(pa.int64())), ("audit", pa.string()), ("sha256", pa.string())])

    def run(batches):
        rows, current = [], None
        for conv_id, edit, role, text, counts in _edited(batches):
            if edit is None:
                if current:
                    rows.append((*current[:3], current[3].hexdigest()))
                current, first = (conv_id, counts, text, hashlib.sha256()), True
            else:
                current[3].update(("" if first else "\n").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                first = False
            if len(rows) >= BATCH_ROWS:
                yield _batch(rows, schema)
                rows = []
        if current:
            yield _batch([*rows, (*current[:3], current[3].hexdigest())], schema)

    report = _edit_sequence(turns).mapInArrow(run, f"conv_id {conv_id_type.simpleString()}, counts array<long>, audit string, sha256 string")
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select("conv_id", *[F.col("counts")[i].alias(n) for i, n in enumerate(names)], "audit",
                         F.col("sha256").alias("repaired_sha256"))
