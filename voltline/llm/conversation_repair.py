"""Audit conversations and repair their structure with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. A dynamic program walks over the turns and keeps, for each role a repaired
conversation can end with, the cheapest edits so far. Edits that begin alike share their first steps as
linked nodes. Where two ways cost the same, the one whose audit string comes first wins: ancestors at
distances that are powers of two, and a hash per node, lead to the first difference in few steps.

Long conversations are cut into chunks. Each chunk is solved for every role it can begin after,
and a second walk of the same kind picks one solution per chunk, so no task holds a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from voltline.session import materialize

SPACE = " \t\n\x0b\x0c\r"
#: Turns per chunk, as a power of two.
CHUNK_BITS = 16
ROLES = "sua"
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: The role that an edited or inserted turn gets after each state, and the state it leads to.
NEXT = {START: ("user", AFTER_USER), AFTER_SYSTEM: ("user", AFTER_USER), AFTER_USER: ("assistant", AFTER_ASSISTANT), AFTER_ASSISTANT: ("user", AFTER_USER)}
#: Turns to insert at the end so that a conversation is complete.
MISSING = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
SOLVED = "solved struct<costs: array<bigint>, audits: array<string>, ranks: array<bigint>, ends: string, illegal: bigint>"
PLAN = "plan struct<cost: bigint, illegal: bigint, chosen: array<struct<chunk: bigint, taken: bigint, tail: string>>>"
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}


@dataclass(frozen=True)
class Costs:
    """What each edit costs, and what a truncated turn that stays costs on top."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError("costs must not be negative, and inserting must cost something")


class Strings:
    """Strings that share their beginnings: each node adds one label to its parent. Node 0 is the empty string."""

    PRIME, BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E681

    def __init__(self) -> None:
        self.label, self.depth, self.hash, self.up, self.same = [None], [0], [0], [[0]], [0]

    def add(self, node: int, label: str | int) -> int:
        code = ord(label) if isinstance(label, str) else label
        up = [node]
        while up[-1] and len(up) <= len(self.up[up[-1]]):
            up.append(self.up[up[-1]][len(up) - 1])
        self.label.append(label)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * self.BASE + code + 1) % self.PRIME)
        self.up.append(up)
        self.same.append(len(self.same))
        return len(self.same) - 1

    def spell(self, node: int) -> list:
        labels = []
        while node:
            labels.append(self.label[node])
            node = self.up[node][0]
        return labels[::-1]

    def _first(self, node: int) -> int:
        """The node that stands for all nodes known to spell the same string."""
        while self.same[node] != node:
            self.same[node] = self.same[self.same[node]]
            node = self.same[node]
        return node

    def _equal(self, a: int, b: int) -> bool:
        """Whether two nodes of equal hash spell the same string. Every pair of nodes is checked once at most."""
        pairs = []
        while (a := self._first(a)) != (b := self._first(b)):
            if self.label[a] != self.label[b] or self.depth[a] != self.depth[b]:
                return False
            pairs.append((a, b))
            a, b = self.up[a][0], self.up[b][0]
        for a, b in pairs:
            self.same[b] = a
        return True

    def _ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` sorts before that of ``b``."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._ancestor(a, depth), self._ancestor(b, depth)
        if self.hash[x] == self.hash[y]:
            return self.depth[a] < self.depth[b] if self._equal(x, y) else self.spell(a) < self.spell(b)
        for step in reversed(range(len(self.up[x]))):
            if step < min(len(self.up[x]), len(self.up[y])) and self.hash[self.up[x][step]] != self.hash[self.up[y][step]]:
                x, y = self.up[x][step], self.up[y][step]
        if not self._equal(self.up[x][0], self.up[y][0]):
            return self.spell(a) < self.spell(b)
        return self.label[x] < self.label[y]


def _moves(costs: Costs) -> list[list[tuple[int, int, int, str]]]:
    """For each kind of turn, every way to deal with it: state before, state after, cost, and the audit of its edits."""
    table = []
    for kind in range(16):
        role, fault = divmod(kind, 4)
        moves = []
        for state in range(4):
            at, seen = state, set()
            while at not in seen:
                inserted = len(seen)
                seen.add(at)
                before, paid = "I" * inserted, costs.insert * inserted
                moves.append((state, at, paid + costs.delete, before + "D"))
                if fault < BLANK:
                    paid += costs.truncated * (fault == TRUNCATED)
                    given, after = NEXT[at]
                    moves.append((state, after, paid + costs.rerole, before + "R"))
                    if role < 3 and ROLES[role] == given[0]:
                        moves.append((state, after, paid, before + "K"))
                    if role == 0 and at == START:
                        moves.append((state, AFTER_SYSTEM, paid, before + "K"))
                at = NEXT[at][1]
        table.append(moves)
    return table


def _cheapest(strings: Strings, best: dict[int, tuple[int, int]], moves: list[tuple]) -> dict[int, tuple[int, int]]:
    """One step of the dynamic program: cheapest cost and audit per state, equal costs by audit string."""
    offers: dict[int, list] = {}
    for state, after, cost, labels in moves:
        if state in best:
            total = best[state][0] + cost
            known = offers.get(after)
            if known is None or total < known[0]:
                offers[after] = [total, (state, labels)]
            elif total == known[0]:
                known.append((state, labels))
    found = {}
    for after, (total, *ways) in offers.items():
        least = None
        for state, labels in ways:
            node = best[state][1]
            for label in labels:
                node = strings.add(node, label)
            if least is None or strings.before(node, least):
                least = node
        found[after] = (total, least)
    return found


def solve_chunk(kinds: str, first: bool, moves: list[list[tuple]]) -> tuple[list[int | None], list[str | None]]:
    """Cost and audit for each pair of a state before the chunk and one after it, at ``4 * before + after``."""
    costs, audits = [None] * 16, [None] * 16
    for start in (START,) if first else range(4):
        strings, best = Strings(), {start: (0, 0)}
        for kind in kinds:
            best = _cheapest(strings, best, moves[ord(kind) - 65])
        for after, (cost, node) in best.items():
            costs[4 * start + after], audits[4 * start + after] = cost, "".join(strings.spell(node))
    return costs, audits


def join_chunks(costs: list[list[int | None]], ranks: list[list[int | None]], insert: int) -> tuple[int, list[int], str]:
    """Total cost, the solution taken in each chunk, and the inserts after the last turn."""
    strings, best = Strings(), {START: (0, 0)}
    for cost, rank in zip(costs, ranks):
        # Solutions of one chunk with different ranks have different audits, none of which begins with another.
        moves = [(at // 4, at % 4, cost[at], (16 * rank[at] + at,)) for at in range(16) if cost[at] is not None]
        best = _cheapest(strings, best, moves)
    end = None
    for state, (cost, node) in best.items():
        total = cost + insert * MISSING[state]
        if end is None or total < end[0] or (total == end[0] and strings.before(node, end[1])):
            end = (total, node, state)
    return end[0], [label % 16 for label in strings.spell(end[1])], "I" * MISSING[end[2]]


def edits(audit: str, kinds: str, state: int) -> Iterator[tuple[str, str | None, bool]]:
    """For each edit of a chunk: its initial, the new role (NULL: unchanged or gone), and whether a given turn is used up."""
    turns = iter(kinds)
    for edit in audit:
        given, after = NEXT[state]
        kind = None if edit == "I" else ord(next(turns)) - 65
        if edit == "D":
            yield edit, None, True
            continue
        state = AFTER_SYSTEM if edit == "K" and kind // 4 == 0 else after
        yield edit, None if edit == "K" else given, edit != "I"


class Repair(NamedTuple):
    """``report`` has a row per conversation, ``turns`` the turns that repaired conversations consist of."""

    report: DataFrame
    turns: DataFrame


def _role_number() -> Column:
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    return F.coalesce(*[F.when(initial == role, F.lit(n)) for n, role in enumerate(ROLES)], F.lit(3))


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> Repair:
    """Audit and repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken by ``turn`` (NULL first), then role and text. A turn is faulty if it is blank (NULL too),
    else if an earlier turn has the same role and text, else if its last visible character ends no
    sentence (``.``, ``!``, ``?``). Blank and repeated turns must go. ``report`` has ``conv_id``,
    ``gaps`` (numbers missing between the first and last turn), the number of ``blank``, ``duplicate``
    and ``truncated`` turns and of ``illegal`` neighbours, the ``cost`` of the repair, and ``audit``: the
    initials of its edits in order (Keep, Rerole, Delete, Insert), the first in the alphabet among equally cheap ones.

    ``turns`` has ``conv_id``, ``position`` and ``part`` (its order), ``role`` and ``text``; inserted turns are empty.
    A role counts by its first letter; a turn with another or no role cannot stay as it is. Rows with a NULL
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    spaces = F.lit(SPACE)
    given = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    # Only equal rows are left to their input partition, and their order makes no difference.
    keys = ["conv_id", "turn", "role", F.substring("text", 1, 100), "spread"]
    ordered = materialize(
        given.withColumn("spread", F.spark_partition_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .drop("spread")
        .withColumns({
            "position": F.monotonically_increasing_id(),
            "body": F.rtrim(F.coalesce("text", F.lit("")), spaces),
        })
        .withColumns({
            "role_number": _role_number(),
            "fault": F.when(F.col("body") == "", BLANK).when(F.substring("body", -1, 1).isin(".", "!", "?"), FINE).otherwise(TRUNCATED),
            "content": F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256),
        })
        .drop("body"),
        "ordered-turns",
    )
    slim = ordered.select("conv_id", "position", "role_number", "fault", "content").withColumn("chunk", F.shiftright("position", CHUNK_BITS))
    repeated = (
        slim.where(F.col("fault") != BLANK).groupBy("conv_id", "content").agg(F.min("position").alias("first"), F.count("*").alias("n")).where("n > 1")
        .select(F.col("conv_id").alias("repeated_conv"), F.col("content").alias("repeated_content"), "first")
    )
    marked = slim.join(repeated, F.col("conv_id").eqNullSafe(F.col("repeated_conv")) & (F.col("content") == F.col("repeated_content")), "left")
    fault = F.when(F.col("position") > F.col("first"), DUPLICATE).otherwise(F.col("fault"))
    kind = F.char(F.lit(65) + 4 * F.col("role_number") + fault)
    chunks = (
        marked.groupBy("conv_id", "chunk").agg(F.array_sort(F.collect_list(F.struct("position", kind.alias("kind")))).alias("all"))
        .select("conv_id", "chunk", F.array_join(F.col("all.kind"), "").alias("kinds"), F.col("all")[0]["position"].alias("begin"))
    )
    started = chunks.groupBy("conv_id").agg(F.min("chunk").alias("chunk")).select(F.col("conv_id").alias("started_conv"), F.col("chunk").alias("started"))
    chunks = chunks.join(started, F.col("conv_id").eqNullSafe(F.col("started_conv"))).withColumn("is_first", F.col("chunk") == F.col("started")).drop("started_conv", "started")
    moves = _moves(costs)
    solved_field, plan_field = (T.StructType.fromDDL(ddl)[0] for ddl in (SOLVED, PLAN))
    solved_type, plan_type = to_arrow_type(solved_field.dataType), to_arrow_type(plan_field.dataType)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solved = []
            for kinds, first in zip(batch.column("kinds").to_pylist(), batch.column("is_first").to_pylist()):
                cost, audits = solve_chunk(kinds, first, moves)
                order = {audit: n for n, audit in enumerate(sorted({a for a in audits if a is not None}))}
                roles = [(ROLES + "-")[(ord(k) - 65) // 4] for k in kinds]
                solved.append({"costs": cost, "audits": audits, "ranks": [order.get(a) for a in audits], "ends": roles[0] + roles[-1],
                               "illegal": sum(pair not in LEGAL_PAIRS for pair in zip(roles, roles[1:]))})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(solved, solved_type)], [*batch.schema.names, "solved"])

    solved = materialize(chunks.mapInArrow(solve, T.StructType([*chunks.schema, solved_field])), "solved-chunks")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for parts in batch.column("parts").to_pylist():
                cost, taken, tail = join_chunks([p["costs"] for p in parts], [p["ranks"] for p in parts], costs.insert)
                ends = [p["ends"] for p in parts]
                seams = sum((a[1], b[0]) not in LEGAL_PAIRS for a, b in zip(ends, ends[1:]))
                chosen = [{"chunk": p["chunk"], "taken": t, "tail": ""} for p, t in zip(parts, taken)]
                chosen[-1]["tail"] = tail
                out.append({"cost": cost, "illegal": seams + sum(p["illegal"] for p in parts), "chosen": chosen})
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(out, plan_type)], ["conv_id", "plan"])

    parts = solved.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "solved.costs", "solved.ranks", "solved.ends", "solved.illegal"))).alias("parts")
    )
    plans = materialize(parts.mapInArrow(choose, T.StructType([parts.schema["conv_id"], plan_field])), "repair-plans")
    picked = plans.select(F.col("conv_id").alias("picked_conv"), F.inline("plan.chosen")).withColumnRenamed("chunk", "picked_chunk")
    # A chunk number belongs to one input partition, so it may hold several conversations.
    pieces = solved.join(picked, F.col("conv_id").eqNullSafe(F.col("picked_conv")) & (F.col("chunk") == F.col("picked_chunk"))).select(
        "conv_id", "chunk", "kinds", "begin", F.concat(F.col("solved.audits")[F.col("taken").cast("int")], "tail").alias("audit"),
        F.floor(F.col("taken") / 4).cast("int").alias("state"),
    )
    return Repair(_report(ordered, slim, solved, plans, pieces), _repaired_turns(ordered, pieces))


def _report(ordered: DataFrame, slim: DataFrame, solved: DataFrame, plans: DataFrame, pieces: DataFrame) -> DataFrame:
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = ordered.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"))
    times = lambda fault: F.sum(F.length(F.regexp_replace("kinds", f"[^{''.join(chr(65 + 4 * role + fault) for role in range(4))}]", ""))).cast("bigint")
    counts = solved.groupBy("conv_id").agg(times(BLANK).alias("blank"), times(DUPLICATE).alias("duplicate"), times(TRUNCATED).alias("truncated"))
    audits = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "audit"))).alias("all")).select("conv_id", F.array_join("all.audit", "").alias("audit"))
    joined = gaps
    for n, part in enumerate((counts, plans, audits)):
        part = part.withColumnRenamed("conv_id", f"conv_{n}")
        joined = joined.join(part, F.col("conv_id").eqNullSafe(F.col(f"conv_{n}")))
    return joined.select("conv_id", "gaps", "blank", "duplicate", "truncated", "plan.illegal", "plan.cost", "audit")


def _repaired_turns(ordered: DataFrame, pieces: DataFrame) -> DataFrame:
    columns = T.StructType([pieces.schema["conv_id"], *T.StructType.fromDDL("position bigint, part bigint, edit string, new_role string")])
    schema = to_arrow_schema(columns)

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at, part, rows = row["begin"], 0, []
                for edit, role, used in edits(row["audit"], row["kinds"], row["state"]):
                    if edit != "D":
                        rows.append({"conv_id": row["conv_id"], "position": at, "part": part, "edit": edit, "new_role": role})
                    at, part = (at + 1, 0) if used else (at, part + 1)
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    staying = pieces.mapInArrow(unfold, columns)
    inserted = staying.where("edit = 'I'").select("conv_id", "position", "part", F.col("new_role").alias("role"), F.lit("").alias("text"))
    kept = staying.where("edit <> 'I'").drop("conv_id").join(ordered, "position").select(
        "conv_id", "position", "part", F.coalesce("new_role", "role").alias("role"), "text"
    )
    return kept.unionAll(inserted)
