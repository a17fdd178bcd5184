"""Repair of conversations whose turns are out of order, missing, repeated or cut off.

A good conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Each turn can be kept (free), given the role that
fits (2) or deleted (3); an empty user or assistant turn can be inserted anywhere
(2).  Blank turns and repeats of an earlier turn must go, and a turn that breaks
off costs 1 more unless it is deleted.  Of the cheapest repairs, the one whose
edits come first in the alphabet is taken (D, I, K, R).

The costs of finishing from each state are computed from a conversation's end.
Only every sqrt(n)th of these vectors is stored; walking forward, the vectors of
one stretch at a time are computed again, and the first edit that keeps to the
lowest cost is taken.  The table is sorted over all tasks, so a long conversation
lies in many of them.  The same idea joins its parts: each part is first reduced
to a 4 x 4 table of costs, which gives the vector at its end, and then each part
is walked on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved, with_python, with_row_key

FAULTS = ("", "blank", "duplicate", "truncated")
ROLES = {2: "user", 3: "assistant"}

# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
_NEXT = (2, 2, 3, 2)
_KEPT = {(0, 1): 1, (0, 2): 2, (1, 2): 2, (3, 2): 2, (2, 3): 3}
_NEVER = 99
#: Costs of finishing after the last turn, by state.
_END = (0, 4, 2, 0)

Costs = tuple[int, int, int, int]


@lru_cache(maxsize=None)
def _before(code: int, after: Costs) -> tuple[int, Costs]:
    """Costs of finishing before a turn, from those after it: what all have in common, and the rest.

    ``code`` is 4 x the role (1 system, 2 user, 3 assistant, 0 another) + the fault.
    """
    role, fault = divmod(code, 4)
    costs = []
    for state in range(4):
        options = [3 + after[state]]
        if fault not in (1, 2):
            options.append(2 + (fault == 3) + after[_NEXT[state]])
            if (state, role) in _KEPT:
                options.append((fault == 3) + after[_KEPT[state, role]])
        costs.append(min(options))
    for _ in range(2):
        costs = [min(cost, 2 + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return least, tuple(cost - least if cost < _NEVER else _NEVER for cost in costs)


@lru_cache(maxsize=None)
def _edits(code: int, after: Costs, state: int) -> tuple[str, str, int]:
    """The first cheapest edits up to and with a turn, their roles (u, a or -) and the state they lead to."""
    role, fault = divmod(code, 4)
    least, costs = _before(code, after)
    edits = roles = ""
    while True:
        cost = least + costs[state]
        if 3 + after[state] == cost:
            return edits + "D", roles + "-", state
        if 2 + least + costs[_NEXT[state]] == cost:
            state = _NEXT[state]
            edits, roles = edits + "I", roles + ROLES[state][0]
            continue
        kept = _KEPT.get((state, role))
        if kept is not None and (fault == 3) + after[kept] == cost:
            return edits + "K", roles + "-", kept
        return edits + "R", roles + ROLES[_NEXT[state]][0], _NEXT[state]


def _walk(codes: bytes, after: Costs, state: int) -> Iterator[tuple[str, str, int]]:
    """The edits of each turn of a part of a conversation, given the costs after it and the state before it."""
    size = isqrt(len(codes)) + 1
    stored, costs = [], after
    for first in reversed(range(0, len(codes), size)):
        stored.append(costs)
        for code in reversed(codes[first:first + size]):
            costs = _before(code, costs)[1]
    for first in range(0, len(codes), size):
        part, vectors = codes[first:first + size], [stored.pop()]
        for code in reversed(part[1:]):
            vectors.append(_before(code, vectors[-1])[1])
        for code in part:
            found = _edits(code, vectors.pop(), state)
            state = found[2]
            yield found


def repair(codes: bytes) -> list[tuple[str, str, int]]:
    """Edits and roles of each turn of a whole conversation; those inserted at its end belong to the last turn."""
    found = list(_walk(codes, _END, 0))
    if found:
        found[-1] = _finished(found[-1])
    return found


def _finished(last: tuple[str, str, int]) -> tuple[str, str, int]:
    edits, roles, state = last
    return edits + ("", "II", "I", "")[state], roles + ("", "ua", "a", "")[state], state


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list, bytes]]:
    """Per conversation in a task: its id and the task's number, the keys and the codes of its turns."""
    rows = chain.from_iterable(zip(*[batch.column(c).to_pylist() for c in ("conv_id", "part", "place", "code")],
                                   strict=True) for batch in batches)
    for key, turns in groupby(rows, lambda row: row[:2]):
        places, codes = [], bytearray()
        for turn in turns:
            places.append(turn[2])
            codes.append(turn[3])
        yield key, places, bytes(codes)


def _cost_table(codes: bytes) -> list[int]:
    """Cost of passing a part of a conversation, for each state before it and each one after it."""
    columns = []
    for last in range(4):
        total, costs = 0, tuple(0 if state == last else _NEVER for state in range(4))
        for code in reversed(codes):
            least, costs = _before(code, costs)
            total += least
        columns.append([total + cost if cost < _NEVER else None for cost in costs])
    return [columns[last][first] for first in range(4) for last in range(4)]


def _borders(ordered: DataFrame) -> dict[tuple, tuple[Costs, int, bool]]:
    """For each part of a conversation that lies in several tasks: costs after it, state before it, and if it is the last.

    At most two parts of a task can be such parts, so the driver handles at
    most two small rows per task.
    """

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for key, _, codes in _parts(batches):
            first, last = first or (key, codes), (key, codes)
        for (conv_id, part), codes in [first, last][:0 if first is None else 1 if first[0] == last[0] else 2]:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv_id], pa.int64()), "part": pa.array([part], pa.int32()),
                                              "costs": pa.array([_cost_table(codes)], pa.list_(pa.int64()))})

    found = sorted(ordered.mapInArrow(outer, "conv_id long, part int, costs array<long>").collect(),
                   key=lambda row: row["part"])
    conversations: dict = {}
    for row in found:
        conversations.setdefault(row["conv_id"], []).append(row)
    after: dict[tuple, Costs] = {}
    for conv_id, parts in conversations.items():
        costs = _END
        for row in reversed(parts if len(parts) > 1 else []):
            after[conv_id, row["part"]] = costs
            table = row["costs"]
            totals = [min(table[4 * state + last] + costs[last] for last in range(4) if table[4 * state + last] is not None)
                      for state in range(4)]
            costs = tuple(total - min(totals) for total in totals)
    if not after:
        return {}

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, _, codes in _parts(batches):
            if key in after:
                states = []
                for state in range(4):
                    for _, _, state in _walk(codes, after[key], state):
                        pass
                    states.append(state)
                yield pa.RecordBatch.from_pydict({"conv_id": pa.array([key[0]], pa.int64()), "part": pa.array([key[1]], pa.int32()),
                                                  "states": pa.array([states], pa.list_(pa.int64()))})

    states = {(row["conv_id"], row["part"]): row["states"]
              for row in ordered.mapInArrow(ends, "conv_id long, part int, states array<long>").collect()}
    borders = {}
    for conv_id, parts in conversations.items():
        state = 0
        for row in parts if len(parts) > 1 else []:
            key = (conv_id, row["part"])
            borders[key] = (after[key], state, row is parts[-1])
            state = states[key][state]
    return borders


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edits that repair each conversation of ``turns`` (long ``conv_id``, long ``turn``, ``role``, ``text``).

    Turns are read by ``turn``, those without one first and equal ones in the
    order of the table.  Returns them with ``place`` (their order among equal
    turns), ``fault`` (empty, or the first of blank, duplicate and truncated),
    ``edits`` (what is inserted before the turn, the turn's own edit, and after
    the last turn what is inserted there) and ``roles`` (u or a for each edit
    that sets a role, else -).  A null role is no role and a null text is blank;
    rows without ``conv_id`` form one conversation.  Other columns are left out.
    """
    with_python(turns)
    turns = with_row_key(turns.select("conv_id", "turn", "role", "text"), "place")
    blank = "[ \\x09-\\x0D]*"
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    same = F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length(role), role, text), 256)
    light = turns.select("conv_id", "turn", "place", F.unhex(same).alias("same"),
                         F.instr(F.lit("sua"), F.substring(role, 1, 1)).alias("letter"), (F.length(role) > 0).alias("named"),
                         text.rlike(f"^{blank}\\z").alias("blank"), text.rlike(f"[.!?]{blank}\\z").alias("ended"))
    repeated = (light.groupBy("same").agg(F.min(F.struct("turn", "place")).alias("first"), F.count("*").alias("times"))
                .where("times > 1").select("same", F.col("first.place").alias("first_place")))
    fault = (F.when(F.col("blank"), 1).when(F.col("first_place") != F.col("place"), 2)
             .when(~F.col("ended"), 3).otherwise(0))
    order = ["conv_id", "turn", "place"]
    coded = light.join(repeated, "same", "left").select(
        *order, (F.when(F.col("named"), F.col("letter")).otherwise(0) * 4 + fault).cast("int").alias("code"))
    ordered = saved(coded.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("part", F.spark_partition_id()))
    borders = _borders(ordered)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for key, places, codes in _parts(batches):
            after, state, last = borders.get(key, (_END, 0, True))
            found = list(_walk(codes, after, state))
            if last:
                found[-1] = _finished(found[-1])
            out += [(place, code % 4, edits, roles) for place, code, (edits, roles, _) in zip(places, codes, found, strict=True)]
            if len(out) > 50_000:
                yield edited(out)
                out = []
        if out:
            yield edited(out)

    def edited(rows: list[tuple]) -> pa.RecordBatch:
        place, fault, edits, roles = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array([FAULTS[f] for f in fault]),
                                           pa.array(edits), pa.array(roles)], ["place", "fault", "edits", "roles"])

    return turns.join(ordered.mapInArrow(edit, "place long, fault string, edits string, roles string"), "place")


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, the cost and digest of its repair.

    Returns ``conv_id``; ``gaps`` (numbers missing between the first and the last
    turn); ``blank``, ``duplicate`` and ``truncated`` turns; ``illegal`` (pairs of
    neighbours whose roles can't follow each other); ``cost``; ``audit`` (all
    edits in order) and ``repaired_sha256`` (of the repaired turns as
    ``role:text`` lines).  A digest needs a conversation's texts in order, so one
    task reads them, row by row and without holding them.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    columns = ["conv_id", "turn", "role", "text", "fault", "edits", "roles"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*[batch.column(c).to_pylist() for c in columns], strict=True) for batch in batches)
        for many in _groups(groupby(rows, lambda row: row[0]), 5_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*many, strict=True), [pa.int64()] * 7 + [pa.string()] * 2, strict=True)],
                ["conv_id", *names, "audit", "repaired_sha256"])

    return (repaired.select(*columns, "place").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "place")
            .drop("place").mapInArrow(report, ", ".join(["conv_id long", *[f"{n} long" for n in names],
                                                         "audit string, repaired_sha256 string"])))


def _groups(conversations: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    """Reports of ``size`` conversations at a time."""
    out = []
    for conv_id, turns in conversations:
        out.append((conv_id, *_report(turns)))
        if len(out) == size:
            yield out
            out = []
    if out:
        yield out


def _report(turns: Iterator[tuple]) -> tuple:
    counts = dict.fromkeys(FAULTS, 0)
    digest, audit, first, last, different = hashlib.sha256(), [], None, None, 0
    illegal = cost = lines = 0
    before = None
    for _, turn, role, text, fault, edits, roles in turns:
        counts[fault] += 1
        if turn is not None and turn != last:
            first, last, different = turn if first is None else first, turn, different + 1
        initial = (role or "")[:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        audit.append(edits)
        for edit, new in zip(edits, roles, strict=True):
            cost += {"D": 3, "I": 2, "K": 0, "R": 2}[edit] + (edit in "KR" and fault == "truncated")
            if edit != "D":
                named = role or "" if edit == "K" else ROLES[2 if new == "u" else 3]
                digest.update(f"{chr(10) if lines else ''}{named}:{'' if edit == 'I' else text or ''}".encode())
                lines += 1
    gaps = 0 if first is None else last - first + 1 - different
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, "".join(audit), digest.hexdigest()
