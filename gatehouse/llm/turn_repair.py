"""Cheapest repair of broken conversations, with an audit of every edit.

A conversation should run: perhaps a system turn, then user and assistant in turn, ending with an
assistant. Each row is kept, given another role or deleted, and empty turns may be put in. The
cheapest choice is a shortest path over four states. A row's moves form a table of costs between
states, and such tables multiply (sums inside, the smallest outside), so a run of equal rows is
crossed by the binary powers of its table. The same product joins the pieces of a conversation that
is spread over several partitions.

Of equally cheap repairs the one whose audit comes first in ASCII order is taken. Audits of the same
rows never begin with one another (inserts are written before the next row), so it is enough to carry
their order beside their cost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.line_cleaning import SPACE
from gatehouse.llm.sorted_rows import fold_groups, group_starts, sorted_parts, whole_groups

# States: nothing written yet, then the role written last.
START, BRIEFED, ASKED, ANSWERED = range(4)
STEPS = ({"s": BRIEFED, "u": ASKED}, {"u": ASKED}, {"a": ANSWERED}, {"u": ASKED})
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Inserts and their cost that end a conversation properly from each state.
ENDINGS = (("", 0), ("II", 2 * INSERT), ("I", INSERT), ("", 0))
FAULTS = ("", "truncated", "blank", "duplicate")
NEVER = 1 << 40

Table = tuple[tuple[tuple[int, int], ...], ...]


def _spoken(state: int) -> str:
    """The role that an inserted or changed turn takes in this state."""
    return "a" if state == ASKED else "u"


@cache
def moves(symbol: int) -> tuple[tuple[tuple[str, int, int, str], ...], ...]:
    """For each state, the ways past a row, in ASCII order: (edits, cost, next state, roles written)."""
    initial, fault = "sua?"[symbol // 4], symbol % 4
    ways = []
    for state in range(4):
        found, at, written = [], state, ""
        for inserts in range(3):
            edits, cost = "I" * inserts, INSERT * inserts
            found.append((edits + "D", cost + DELETE, at, written + "-"))
            if fault < 2:
                if initial in STEPS[at]:
                    found.append((edits + "K", cost + fault * TRUNCATED, STEPS[at][initial], written + initial))
                found.append((edits + "R", cost + REROLE + fault * TRUNCATED, STEPS[at][_spoken(at)], written + _spoken(at)))
            written, at = written + _spoken(at), STEPS[at][_spoken(at)]
        ways.append(tuple(sorted(found)))
    return tuple(ways)


def product(first: Table, then: Table) -> tuple[Table, list[list[int]]]:
    """(costs and audit order from each state of ``first`` to each of ``then``, the state between)."""
    rows, between = [], []
    for row in first:
        best = [min((row[k][0] + then[k][j][0], row[k][1], then[k][j][1], k) for k in range(4)) for j in range(4)]
        order = sorted(range(4), key=lambda j: best[j][1:3])
        rows.append(tuple((min(best[j][0], NEVER), order.index(j)) for j in range(4)))
        between.append([b[3] for b in best])
    return tuple(rows), between


@cache
def power(symbol: int, exponent: int) -> Table:
    """Table of 2**exponent rows of the same symbol."""
    if exponent:
        half = power(symbol, exponent - 1)
        return product(half, half)[0]
    rows = []
    for ways in moves(symbol):
        best = [min(((cost, edits) for edits, cost, to, _ in ways if to == j), default=(NEVER, "~")) for j in range(4)]
        order = sorted(range(4), key=lambda j: best[j][1])
        rows.append(tuple((best[j][0], order.index(j)) for j in range(4)))
    return tuple(rows)


def runs(symbols: bytes) -> list[tuple[int, int]]:
    """(symbol, length) of each run of equal symbols."""
    values = np.frombuffer(symbols, np.uint8)
    starts = np.concatenate(([0], np.flatnonzero(np.diff(values)) + 1)) if len(values) else np.zeros(0, int)
    return list(zip(values[starts].tolist(), np.diff(np.append(starts, len(values))).tolist()))


def crossing(symbols: bytes) -> Table:
    """Table of a whole piece of a conversation."""
    table = tuple(tuple((0 if i == j else NEVER, j) for j in range(4)) for i in range(4))
    for symbol, length in runs(symbols):
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                table = product(table, power(symbol, exponent))[0]
    return table


def _before(table: Table, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest costs to the end from each state before a table, given those after it."""
    return tuple(min(min(row[j][0] + after[j] for j in range(4)), NEVER) for row in table)


@lru_cache(1 << 16)
def _unrolled(symbol: int, length: int, state: int, after: tuple[int, ...]) -> tuple[str, str, int]:
    """(edits, roles written, last state) over a run; ``after`` holds the costs that follow, from each state."""
    if length == 1:
        return min(((cost + after[to], edits, written, to) for edits, cost, to, written in moves(symbol)[state]), key=lambda m: m[:2])[1:]
    exponent = (length - 1).bit_length() - 1
    edits, written, state = _unrolled(symbol, length - (1 << exponent), state, _level(_before(power(symbol, exponent), after)))
    more, spoken, state = _unrolled(symbol, 1 << exponent, state, after)
    return edits + more, written + spoken, state


def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs less their smallest, which changes no choice and lets equal cases share one answer."""
    least = min(costs)
    return tuple(min(c - least, NEVER) for c in costs)


@lru_cache(1 << 16)
def repair(symbols: bytes, entry: int = START, leave: int | None = None, last: bool = True) -> tuple[str, str]:
    """(edits, role initials written) of a conversation, or of a piece between two known states."""
    after = tuple(c for _, c in ENDINGS) if leave is None else tuple(0 if s == leave else NEVER for s in range(4))
    pieces = runs(symbols)
    costs = [after]
    for symbol, length in reversed(pieces):
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                after = _before(power(symbol, exponent), after)
        after = _level(after)
        costs.append(after)
    state, edits, written = entry, [], []
    for (symbol, length), after in zip(pieces, costs[-2::-1]):
        more, spoken, state = _unrolled(symbol, length, state, after)
        edits.append(more)
        written.append(spoken)
    if last:
        ending = ENDINGS[state][0]
        edits.append(ending)
        written.append("ua"[-len(ending):] if ending else "")
    return "".join(edits), "".join(written)


def with_faults(turns: DataFrame) -> DataFrame:
    """Add ``symbol``: four times the place of the role's initial in ``sua?`` plus the place of the first fault in FAULTS."""
    body = F.btrim("text", F.lit(SPACE))
    # Equal rows share role and text, so copies in one long conversation are spread by their text.
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(body == "", 2).when(seen, 3).when(~F.right(body, F.lit(1)).isin(".", "!", "?"), 1).otherwise(0)
    initial = F.substring("role", 1, 1)
    return turns.withColumn("symbol", (F.when(initial == "s", 0).when(initial == "u", 4).when(initial == "a", 8).otherwise(12) + fault).cast("int"))


def _edge_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tables of the first and the last conversation of a partition, the only ones that may go on elsewhere."""
    kept: list[tuple] = []
    for table in whole_groups(batches, "conv_id"):
        ids = table.column("conv_id").combine_chunks()
        symbols = table.column("symbol").to_numpy().astype(np.uint8)
        starts = np.append(group_starts(ids), len(ids))
        for g in {0, len(starts) - 2} if len(ids) else ():
            kept = [*kept[:1], (table.column("part")[0].as_py(), ids[int(starts[g])].as_py(), symbols[starts[g] : starts[g + 1]].tobytes())]
    if kept:
        tables = [[x for row in crossing(symbols) for cell in row for x in cell] for _, _, symbols in kept]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in kept], pa.int32()), pa.array([k[1] for k in kept]), pa.array(tables, pa.list_(pa.int64()))],
            names=["part", "conv_id", "costs"],
        )


def _crossings(edges: list) -> dict[tuple, tuple[int, int, bool]]:
    """(entry state, exit state, last piece?) for each piece of the conversations that span partitions."""
    pieces: dict = {}
    for part, conv_id, costs in sorted(edges, key=lambda e: e[0]):
        cells = list(zip(costs[::2], costs[1::2]))
        pieces.setdefault(conv_id, {})[part] = tuple(tuple(cells[i : i + 4]) for i in range(0, 16, 4))
    found = {}
    for conv_id, tables in pieces.items():
        if len(tables) < 2:
            continue
        path = (tuple((0 if j == START else NEVER, j) for j in range(4)),)
        back = []
        for table in tables.values():
            path, between = product(path, table)
            back.append(between[0])
        state = min(range(4), key=lambda j: (path[0][j][0] + ENDINGS[j][1], path[0][j][1]))
        for n, part in reversed(list(enumerate(tables))):
            found[part, conv_id] = (back[n][state], state, n == len(tables) - 1)
            state = back[n][state]
    return found


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    One row per turn and per inserted turn, in the order of (conv_id, part, at): turn, edit (K kept, R
    given another role, D deleted, I inserted), fault (blank, duplicate: role and text stood earlier,
    truncated: no closing ``.!?``), old_role (null for inserts), role and text. The repaired conversation is
    the rows whose edit isn't D. Rows are taken by turn, null first, then role and text; null roles and
    texts count as empty, and rows with a null conv_id as one conversation. Other columns are left out.

    Two passes over sorted partitions: one row from each partition's first and last conversation is
    brought together to join the pieces of those that span partitions; then each piece is repaired alone.
    """
    clean = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    ready = sorted_parts(with_faults(clean), *order)
    key = f"conv_id {clean.schema['conv_id'].dataType.simpleString()}"
    edges = ready.select("part", "conv_id", "symbol").mapInArrow(_edge_tables, f"part int, {key}, costs array<long>")
    pieces = _crossings([tuple(e) for e in edges.collect()])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for table in whole_groups(batches, "conv_id"):
            if table.num_rows == 0:
                continue
            rows = table.combine_chunks().to_batches()[0]
            part, ids = rows.column("part")[0].as_py(), rows.column("conv_id")
            symbols = rows.column("symbol").to_numpy().astype(np.uint8)
            starts = np.append(group_starts(ids), len(ids)).tolist()
            edges_of = {g: pieces.get((part, ids[starts[g]].as_py())) for g in (0, len(starts) - 2)} if pieces else {}
            repaired = [repair(symbols[a:b].tobytes(), *(edges_of.get(g) or ())) for g, (a, b) in enumerate(zip(starts, starts[1:]))]
            yield _edit_rows(rows, starts, repaired, at)
            at += sum(len(e) for e, _ in repaired)

    return ready.mapInArrow(edited, f"{key}, part int, at long, turn long, edit string, fault string, old_role string, role string, text string")


def _edit_rows(rows: pa.RecordBatch, starts: list[int], repaired: list[tuple[str, str]], at: int) -> pa.RecordBatch:
    edits = np.frombuffer("".join(e for e, _ in repaired).encode(), np.uint8)
    written = np.frombuffer("".join(w for _, w in repaired).encode(), np.uint8)
    added = edits == ord("I")
    source = pa.array(np.cumsum(~added) - 1, mask=added)
    owner = np.repeat(starts[:-1], [len(e) for e, _ in repaired])
    given = pa.array(np.where(written == ord("a"), "assistant", "user"))
    old = rows.column("role").take(source)
    changed = pa.array(added | (edits == ord("R")))
    fault = rows.column("symbol").to_numpy() % 4
    return pa.RecordBatch.from_pydict({
        "conv_id": rows.column("conv_id").take(pa.array(owner)),
        "part": rows.column("part").take(pa.array(owner)),
        "at": at + np.arange(len(edits)),
        "turn": rows.column("turn").take(source),
        "edit": pa.array(edits.view("S1").astype(str)),
        "fault": pa.array(FAULTS).take(pa.array(fault)).take(source),
        "old_role": old,
        "role": pc.if_else(changed, given, old),
        "text": pc.fill_null(rows.column("text").take(source), ""),
    })


class _Tally:
    def __init__(self, row: tuple):
        self.conv_id, self.turns, self.first, self.last, self.previous = row[0], 0, None, None, None
        self.faults, self.illegal, self.cost = dict.fromkeys(FAULTS, 0), 0, 0
        self.audit, self.digest, self.empty = bytearray(), hashlib.sha256(), True

    def add(self, row: tuple) -> None:
        _, _, _, turn, edit, fault, old_role, role, text = row
        self.audit += edit.encode()
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (fault == "truncated" and edit != "D") * TRUNCATED
        if edit != "I":
            self.faults[fault] += 1
            self.illegal += self.previous is not None and self.previous + old_role[:1] not in ("su", "ua", "au")
            self.previous = old_role[:1]
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
        if edit != "D":
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        counts = [self.faults[f] for f in ("blank", "duplicate", "truncated")]
        return (self.conv_id, gaps, *counts, self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation from the rows of ``repair_turns``.

    gaps: turn numbers missing between the first and the last; blank, duplicate, truncated: rows by
    fault; illegal: neighbouring rows whose roles may not follow each other; cost and audit of the
    repair; repaired_sha256: digest of the repaired ``role:text`` lines.
    """
    key = f"conv_id {edits.schema['conv_id'].dataType.simpleString()}"
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return fold_groups(edits, ["conv_id"], ["part", "at"], _Tally, _Tally.add, _Tally.row, f"{key}, {counts}, audit string, repaired_sha256 string")
