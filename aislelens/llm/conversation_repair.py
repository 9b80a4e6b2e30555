"""Repair of conversations at the least cost, also of very long ones.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Every turn is kept (free), given to the user or the assistant (2) or
deleted (3), and empty turns can be inserted anywhere (2). Blank turns, and turns whose role
and text were seen earlier, must go; a truncated turn that stays costs 1. Of the cheapest
repairs, the one whose edit letters D, I, K, R come first in the alphabet is taken.

The cheapest repair is a shortest path that is found from the last turn to the first. What
counts at each turn are the costs of finishing from each of four states, and only the
differences between them. All turns are sorted once, so a long conversation lies in several
partitions, and every piece of it is worked on at the same time: a piece first assumes that
the conversation ends with it, then fixes that run for every other cost vector that could
follow. A fix-up ends as soon as its vector differs from the first run's by a constant only,
usually after a few turns. The driver then links the pieces, a few numbers for each partition,
and each piece traces its own edits.

Turns are ordered by ``turn`` (nulls first), then role, then text. A null role or text counts
as one blank; a role other than system, user and assistant (by its first letter) cannot be
kept. Rows with a null conv_id form one conversation. No rows give no rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislelens.llm.corpus import settle

BLANKS = " \t\n\x0b\f\r"
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1

# States of a repaired conversation: nothing yet, after a system, a user, an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
# Costs of ending the conversation from each state.
AT_END = (0, 2 * INSERT, INSERT, 0)
# Kinds of turns: must be deleted, or the first letter of the role and whether the text is truncated.
KINDS = [None, *product(("s", "u", "a", ""), (False, True))]

Costs = tuple[int, ...]


def _options(kind: int, after: Costs, state: int) -> dict[str, tuple[int, int]]:
    """Cost and next state of each way to treat one turn, given the costs that follow it."""
    found = {"D": (DELETE + after[state], state)}
    if KINDS[kind]:
        initial, truncated = KINDS[kind]
        extra = TRUNCATED if truncated else 0
        then = SYSTEM if initial == "s" and state == EMPTY else NEXT[state]
        if initial and initial == ROLE[then][0]:
            found["K"] = extra + after[then], then
        found["R"] = REROLE + extra + after[NEXT[state]], NEXT[state]
    return found


@cache
def costs_before(kind: int, after: Costs) -> Costs:
    """Costs of finishing from each state before a turn, less the smallest of them."""
    costs = _all_costs(kind, after)
    return tuple(c - min(costs) for c in costs)


def _all_costs(kind: int, after: Costs) -> list[int]:
    costs = [min(cost for cost, _ in _options(kind, after, state).values()) for state in range(4)]
    for _ in range(3):
        costs = [min(costs[state], INSERT + costs[NEXT[state]]) for state in range(4)]
    return costs


@cache
def cheapest_edits(kind: int, after: Costs, state: int) -> tuple[tuple[tuple[str, int], ...], int]:
    """The first of the cheapest edits up to and including a turn, each with the state it leads to; the last state."""
    costs, edits = _all_costs(kind, after), []
    while True:
        options = _options(kind, after, state) | {"I": (INSERT + costs[NEXT[state]], NEXT[state])}
        edit = min(letter for letter, (cost, _) in options.items() if cost == costs[state])
        state = options[edit][1]
        edits.append((edit, state))
        if edit != "I":
            return tuple(edits), state


@cache
def possible_costs() -> tuple[Costs, ...]:
    """Every cost vector that can stand between two turns."""
    found = [AT_END]
    for after in found:
        found += {costs_before(kind, after) for kind in range(len(KINDS))} - set(found)
    return tuple(found)


def costs_after(kinds: bytes, last: Costs, known: list[Costs] | None = None) -> list[Costs]:
    """Cost vectors after each turn of a piece and before its first, from the last turn back.

    With the run ``known``, ends where both runs have the same vector, which is left out.
    """
    run = []
    for i, kind in enumerate(reversed(kinds)):
        if known and known[i] == last:
            return run
        run.append(last)
        last = costs_before(kind, last)
    return run if known and known[-1] == last else [*run, last]


def piece_links(kinds: bytes) -> tuple[list[int], list[list[int]]]:
    """For each vector that may follow a piece: the vector before it, and the last state for each first state."""
    vectors, turns = possible_costs(), len(kinds)
    assumed = costs_after(kinds, AT_END)
    fixed = [costs_after(kinds, last, assumed) for last in vectors]
    # The fix-ups change the last turns only; up to there all traces are those of the first run.
    meetings = {turns - min(len(run), turns) for run in fixed}
    reached, states = {}, list(range(4))
    for i, after in enumerate(reversed(assumed)):
        if i in meetings:
            reached[i] = states
        if i < turns:
            states = [cheapest_edits(kinds[i], assumed[turns - 1 - i], s)[1] for s in states]
    before, last_states = [], []
    for run in fixed:
        before.append(vectors.index(run[turns] if len(run) > turns else assumed[turns]))
        start = turns - min(len(run), turns)
        states = reached[start]
        for kind, after in zip(kinds[start:], reversed(run[:turns])):
            states = [cheapest_edits(kind, after, s)[1] for s in states]
        last_states.append(states)
    return before, last_states


def link_pieces(ends: list) -> dict[int, tuple[int, int, bool]]:
    """For each partition: the first state of its first piece, the vector after its last, and whether that goes on.

    ``ends`` holds the first and the last piece of every partition in order, or its only one.
    """
    vector = [possible_costs().index(AT_END)] * len(ends)
    goes_on = [this.piece != then.piece and this.conv_id == then.conv_id for this, then in zip(ends, ends[1:])] + [False]
    for i in reversed(range(len(ends))):
        if goes_on[i]:
            vector[i] = ends[i + 1].before[vector[i + 1]]
    links, state = {}, EMPTY
    for i, end in enumerate(ends):
        first = links[end.piece][0] if end.piece in links else state
        links[end.piece] = first, vector[i], goes_on[i]
        state = end.states[vector[i]][state] if goes_on[i] else EMPTY
    return links


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int], bool]]:
    """Tables of whole conversations with the first row of each; the partition's last one comes alone at the end."""
    waiting, rows, current = [], 0, None
    for batch in batches:
        keys = batch["conv_id"].to_pylist()
        new = [i for i, key in enumerate(keys) if key != (keys[i - 1] if i else current) or not (i or waiting)]
        if new and (waiting or new[-1]):
            starts = [0] * bool(waiting) + [rows + i for i in new[:-1]]
            yield pa.Table.from_batches([*waiting, batch.slice(0, new[-1])]), starts, False
        if new:
            waiting, rows = [], 0
        if keys:
            waiting.append(batch.slice(new[-1] if new else 0))
            rows, current = rows + waiting[-1].num_rows, keys[-1]
    if waiting:
        yield pa.Table.from_batches(waiting), [0], True


def _partition_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a partition's first and last conversation, which may go on in its neighbours."""
    first = True
    for table, starts, is_last in _conversations(batches):
        if first or is_last:
            rows = table.slice(0, [*starts, table.num_rows][1])
            before, states = piece_links(bytes(rows["kind"].to_pylist()))
            one = rows.slice(0, 1).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays(
                [one["piece"], one["conv_id"], pa.array([before], pa.list_(pa.int32())),
                 pa.array([states], pa.list_(pa.list_(pa.int32())))], ["piece", "conv_id", "before", "states"])
        first = False


def _edit(links: dict[int, tuple[int, int, bool]]):
    """All turns with their edits, and the inserted turns, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, first = 0, True
        for table, starts, is_last in _conversations(batches):
            kinds, piece = bytes(table["kind"].to_pylist()), table["piece"][0].as_py()
            first_state, following, goes_on = links[piece]
            turns, owners, letters, roles = [], [], [], []
            for start, end in zip(starts, [*starts[1:], len(kinds)]):
                state, first = first_state if first else EMPTY, False
                after = costs_after(kinds[start:end], possible_costs()[following] if is_last else AT_END)
                for i in range(start, end):
                    edits, state = cheapest_edits(kinds[i], after[end - 1 - i], state)
                    for letter, reached in edits:
                        turns.append(None if letter == "I" else i)
                        letters.append(letter)
                        roles.append(ROLE[reached] if letter in "IR" else None)
                while state in (SYSTEM, USER) and not (is_last and goes_on):
                    state = NEXT[state]
                    turns.append(None)
                    letters.append("I")
                    roles.append(ROLE[state])
                owners += [start] * (len(turns) - len(owners))
            found = table.take(pa.array(turns, pa.int64()))
            places = pa.array(range((piece << 40) + place, (piece << 40) + place + len(turns)), pa.int64())
            place += len(turns)
            yield from pa.table({
                "conv_id": table["conv_id"].take(pa.array(owners, pa.int64())), "place": places, "turn": found["turn"],
                "role": found["role"], "text": found["text"], "fault": found["fault"], "edit": pa.array(letters, pa.string()),
                "new_role": pa.array(roles, pa.string())}).to_batches(max_chunksize=10_000)

    return run


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """All turns with fault and kind, sorted by conversation; each partition holds a run of that order."""
    blank = F.lit(" ")
    rows = settle(turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"),
                               F.coalesce("text", blank).alias("text"), F.monotonically_increasing_id().alias("row"))
                  .withColumn("digest", F.md5("text")))
    # Equal turns of a conversation are in the order of turn and row, so all but the least are repetitions.
    seen = (rows.groupBy(F.col("conv_id").alias("of_conv"), F.col("role").alias("of_role"), F.col("digest").alias("of_text"))
            .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(F.isnotnull("turn"), "turn", "row")).alias("first"))
            .where("copies > 1").select("of_conv", "of_role", "of_text", F.col("first.row").alias("first_row")))
    last_letter = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = (F.when(last_letter == "", "blank").when(F.col("row") != F.col("first_row"), "duplicate")
             .when(~last_letter.isin(".", "!", "?"), "truncated"))
    initial = F.left("role", F.lit(1))
    number = F.when(initial == "s", 1).when(initial == "u", 3).when(initial == "a", 5).otherwise(7)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(number + F.isnotnull("fault").cast("int"))
    order = ["conv_id", "turn", "role", F.left("text", F.lit(64)), "digest", "row"]
    same = F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("role") == F.col("of_role")) & (
        F.col("digest") == F.col("of_text"))
    return settle(rows.join(seen, same, "left").withColumn("fault", fault).withColumn("kind", kind)
                  .repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("conv_id", "turn", "role", "text", "fault", "kind", F.spark_partition_id().alias("piece")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All turns, and the inserted ones, with the ``edit`` of each; sort by ``place`` within a conversation.

    ``fault`` is blank, duplicate, truncated or null. ``new_role`` is the role that a turn is given
    (R) or inserted with (I); inserted turns have no turn, role or text. The repaired conversation
    is made of all rows but those to delete (D).
    """
    rows = _sorted_turns(turns)
    types = dict(rows.dtypes)
    ends = (rows.select("piece", "conv_id", "kind")
            .mapInArrow(_partition_ends, f"piece int, conv_id {types['conv_id']}, before array<int>, states array<array<int>>"))
    links = link_pieces(sorted(ends.collect(), key=lambda end: end.piece))
    return rows.mapInArrow(_edit(links), f"conv_id {types['conv_id']}, place bigint, turn {types['turn']}, role string, "
                                         "text string, fault string, edit string, new_role string")


@dataclass
class Report:
    """What was wrong with one conversation and what its repair does, gathered turn by turn."""

    conv_id: object
    faults: Counter = field(default_factory=Counter)
    span: list = field(default_factory=list)
    numbers: int = 0
    initial: str | None = None
    illegal: int = 0
    cost: int = 0
    audit: list[str] = field(default_factory=list)
    repaired: object = field(default_factory=hashlib.sha256)
    started: bool = False

    def add(self, turn, role, text, fault, edit, new_role) -> None:
        if edit != "I":
            if turn is not None and self.span[1:] != [turn]:
                self.numbers += 1
                self.span = [*self.span[:1], turn] if self.span else [turn, turn]
            self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
        self.cost += {"K": 0, "R": REROLE, "I": INSERT, "D": DELETE}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        self.audit.append(edit)
        if edit != "D":
            self.repaired.update(f"{chr(10) * self.started}{new_role or role}:{text or ''}".encode())
            self.started = True

    def values(self) -> tuple:
        gaps = self.span[1] - self.span[0] + 1 - self.numbers if self.span else 0
        return (self.conv_id, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal,
                self.cost, "".join(self.audit), self.repaired.hexdigest())


def conversation_report(edited: DataFrame) -> DataFrame:
    """Per conversation of ``repair_conversations``: its faults, the cost and letters of the edits, a digest of the result.

    ``gaps`` counts missing numbers between the first and the last turn, ``illegal`` neighbours whose roles may not
    follow each other. The digest reads ``role:text`` lines in order, so each conversation passes one task, as a stream.
    """
    conv = dict(edited.dtypes)["conv_id"]
    schema = (f"conv_id {conv}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
              "audit string, repaired_sha256 string")
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, key_type = None, None
        for batch in batches:
            done, key_type = [], batch["conv_id"].type
            columns = (batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "edit", "new_role"))
            for key, *turn in zip(*columns):
                if report is None or report.conv_id != key:
                    done += [report.values()] if report else []
                    report = Report(key)
                report.add(*turn)
            yield rows(done, key_type)
        if report:
            yield rows([report.values()], key_type)

    def rows(reports: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        types = [key_type, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in reports], t) for i, t in enumerate(types)], names)

    return edited.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, schema)
